WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_station_name, end_station_name, count(*) AS trips,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS avg_minutes
FROM t WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY start_station_name, end_station_name
