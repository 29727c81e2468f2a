WITH ids AS (
  SELECT name, CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''), lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS id
  FROM (SELECT start_station_name AS name FROM bike_trips UNION SELECT end_station_name FROM bike_trips)
  WHERE name IS NOT NULL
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
)
SELECT id, name, lat, lng FROM stations
