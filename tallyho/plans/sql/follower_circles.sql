WITH ids AS (
  SELECT id FROM social_users UNION SELECT src FROM social_follows UNION SELECT dst FROM social_follows
), names AS (SELECT id, min(name) AS name FROM social_users GROUP BY id),
links AS (
  SELECT src AS a, dst AS b FROM social_follows WHERE src <> dst UNION SELECT dst, src FROM social_follows WHERE src <> dst
), degrees AS (SELECT a AS id, count(*) AS contacts FROM links GROUP BY a),
corners AS (
  SELECT x.a AS id, count(*) AS triangles
  FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
  WHERE x.b < y.b GROUP BY x.a
)
SELECT ids.id, name, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
  CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM ids LEFT JOIN names USING (id) LEFT JOIN degrees USING (id) LEFT JOIN corners USING (id)
