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
), routes AS (
  SELECT p.src, p.dst, s.name AS src_name, d.name AS dst_name,
         2 * 6371 * asin(sqrt(least(1.0,
           pow(sin(radians(d.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lng - s.lng) / 2), 2)))) AS distance_km
  FROM (SELECT DISTINCT src, dst FROM edges) p JOIN stations s ON s.id = p.src JOIN stations d ON d.id = p.dst
)
SELECT src, src_name, dst, dst_name, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance_km ASC, dst_name ASC) AS rn
  FROM routes WHERE distance_km > 0 AND distance_km < 10000
) WHERE rn = 1
