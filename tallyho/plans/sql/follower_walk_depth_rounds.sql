WITH RECURSIVE ids AS (
  SELECT id FROM social_users UNION SELECT src FROM social_follows UNION SELECT dst FROM social_follows
), chosen AS (
  SELECT id, name, nickname FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, nickname ASC NULLS FIRST) AS rn
    FROM social_users
  ) WHERE rn = 1
), v AS (SELECT ids.id, chosen.name, chosen.nickname FROM ids LEFT JOIN chosen USING (id)), pairs AS (SELECT DISTINCT src, dst FROM social_follows),
reach(id, r) AS (
  SELECT DISTINCT dst, 1 FROM pairs
  UNION
  SELECT p.dst, reach.r + 1 FROM reach JOIN pairs p ON p.src = reach.id WHERE reach.r < 6
), depth AS (SELECT id, max(r) AS distance FROM reach GROUP BY id)
SELECT v.id, v.name, v.nickname, coalesce(depth.distance, 0)::INTEGER AS distance FROM v LEFT JOIN depth USING (id)
