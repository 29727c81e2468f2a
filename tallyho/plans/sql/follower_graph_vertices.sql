WITH ids AS (
  SELECT id FROM social_users UNION SELECT src FROM social_follows UNION SELECT dst FROM social_follows
), chosen AS (
  SELECT id, name, nickname FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, nickname ASC NULLS FIRST) AS rn
    FROM social_users
  ) WHERE rn = 1
)
SELECT ids.id, chosen.name, chosen.nickname FROM ids LEFT JOIN chosen USING (id)
