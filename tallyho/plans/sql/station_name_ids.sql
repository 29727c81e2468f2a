WITH ids AS (
  SELECT name, CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''), lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS id
  FROM (SELECT start_station_name AS name FROM bike_trips UNION SELECT end_station_name FROM bike_trips)
  WHERE name IS NOT NULL
)
SELECT name, id FROM ids
