SELECT DISTINCT * FROM bike_trips
