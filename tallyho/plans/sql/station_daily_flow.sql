WITH t AS (SELECT DISTINCT * FROM bike_trips),
moves AS (
  SELECT start_station_name AS station, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT end_station_name, CAST(ended_at AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM t
)
SELECT station, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM moves WHERE station IS NOT NULL GROUP BY station, day
