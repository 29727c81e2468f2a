SELECT ride_id, started_at, ended_at,
       trunc((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0)::BIGINT AS duration_min
FROM bike_trips
