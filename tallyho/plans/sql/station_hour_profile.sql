WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_name IS NOT NULL),
c AS (
  SELECT start_station_name, (floor((epoch(started_at)::BIGINT % 86400) / 3600))::INTEGER AS hour, count(*) AS departures
  FROM t GROUP BY ALL
)
SELECT start_station_name, hour, departures,
       departures / sum(departures) OVER (PARTITION BY start_station_name) AS share
FROM c
