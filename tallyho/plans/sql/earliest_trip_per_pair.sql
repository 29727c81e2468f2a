WITH ids AS (
  SELECT name, CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''), lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS id
  FROM (SELECT start_station_name AS name FROM bike_trips UNION SELECT end_station_name FROM bike_trips)
  WHERE name IS NOT NULL
), edges AS (
  SELECT s.id AS src, d.id AS dst, t.ride_id, t.started_at, t.ended_at,
         trunc((epoch_us(t.ended_at) - epoch_us(t.started_at)) / 60000000.0)::BIGINT AS duration_min
  FROM bike_trips t JOIN ids s ON s.name = t.start_station_name JOIN ids d ON d.name = t.end_station_name
)
SELECT src, dst, ride_id, started_at, ended_at FROM (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY started_at, ride_id) AS rn FROM edges
) WHERE rn = 1
