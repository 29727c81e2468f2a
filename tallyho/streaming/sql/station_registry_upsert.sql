WITH ends AS (
  SELECT start_station_name AS name, started_at AS seen, start_lat AS lat, start_lng AS lng, ride_id, 0 AS side
  FROM bike_trips
  UNION ALL
  SELECT end_station_name, ended_at, end_lat, end_lng, ride_id, 1 FROM bike_trips
), named AS (SELECT * FROM ends WHERE name IS NOT NULL),
span AS (SELECT name, min(seen) AS first_seen, max(seen) AS last_seen FROM named GROUP BY name),
pos AS (
  SELECT name, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seen DESC, ride_id DESC, side DESC) AS rn
    FROM named WHERE lat IS NOT NULL AND lng IS NOT NULL
  ) WHERE rn = 1
)
SELECT span.name, first_seen, last_seen, pos.lat, pos.lng FROM span LEFT JOIN pos USING (name)
