WITH ids AS (
  SELECT name, CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''), lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS id
  FROM (SELECT start_station_name AS name FROM bike_trips UNION SELECT end_station_name FROM bike_trips)
  WHERE name IS NOT NULL
), edges AS (
  SELECT s.id AS src, d.id AS dst, t.ride_id, t.started_at, t.ended_at,
         trunc((epoch_us(t.ended_at) - epoch_us(t.started_at)) / 60000000.0)::BIGINT AS duration_min
  FROM bike_trips t JOIN ids s ON s.name = t.start_station_name JOIN ids d ON d.name = t.end_station_name
), ends AS (
  SELECT start_station_name AS name, start_lat AS lat, start_lng AS lng, started_at, ride_id, 0 AS side FROM bike_trips
  UNION ALL
  SELECT end_station_name, end_lat, end_lng, started_at, ride_id, 1 FROM bike_trips
), stations AS (
  SELECT id, name, lat, lng FROM (
    SELECT i.id, e.name, e.lat, e.lng,
           row_number() OVER (PARTITION BY i.id ORDER BY e.started_at, e.ride_id, e.side) AS rn
    FROM ends e JOIN ids i ON i.name = e.name
    WHERE e.lat IS NOT NULL AND e.lng IS NOT NULL
  ) WHERE rn = 1
), triplets AS (
  SELECT e.src, s.name AS src_name, s.lat AS src_lat, s.lng AS src_lng, e.ride_id, e.started_at, e.ended_at,
         e.duration_min, e.dst, d.name AS dst_name, d.lat AS dst_lat, d.lng AS dst_lng
  FROM edges e LEFT JOIN stations s ON s.id = e.src LEFT JOIN stations d ON d.id = e.dst
)
SELECT src_name, dst_name, duration_min FROM triplets
WHERE src = (SELECT CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''), lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END FROM (SELECT 'Central Ferry Terminal' AS name)) AND duration_min > 0 AND duration_min < 100000
ORDER BY duration_min ASC, dst_name ASC NULLS LAST, ride_id ASC LIMIT 1
