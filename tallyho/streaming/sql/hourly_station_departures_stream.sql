SELECT start_station_name,
       to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(started_at) / 3600) * 3600 + 3600) AS window_end,
       count(DISTINCT ride_id) AS departures
FROM bike_trips WHERE start_station_name IS NOT NULL
GROUP BY 1, 2, 3
