WITH f AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS x FROM trip_lines
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS s_ts,
    CASE WHEN regexp_full_match(x[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(x[4], '%Y-%m-%d %H:%M:%S') END AS e_ts,
    CASE WHEN regexp_full_match(x[9], '-?[0-9]+(\.[0-9]+)?') THEN x[9]::DOUBLE END AS a1,
    CASE WHEN regexp_full_match(x[10], '-?[0-9]+(\.[0-9]+)?') THEN x[10]::DOUBLE END AS o1,
    CASE WHEN regexp_full_match(x[11], '-?[0-9]+(\.[0-9]+)?') THEN x[11]::DOUBLE END AS a2,
    CASE WHEN regexp_full_match(x[12], '-?[0-9]+(\.[0-9]+)?') THEN x[12]::DOUBLE END AS o2
  FROM f
), judged AS (
  SELECT *,
    CASE WHEN len(x) < 12 THEN 'too_few_fields'
         WHEN s_ts IS NULL OR e_ts IS NULL THEN 'bad_timestamp'
         WHEN a1 IS NULL OR o1 IS NULL OR a2 IS NULL OR o2 IS NULL THEN 'bad_coordinate' END AS reason
  FROM typed
)
SELECT source_file, line_no, x[1] AS ride_id, x[5] AS start_station, x[7] AS end_station,
       timezone('UTC', s_ts) AS started_at, timezone('UTC', e_ts) AS ended_at,
       a1 AS start_lat, o1 AS start_lng, a2 AS end_lat, o2 AS end_lng,
       trunc((epoch_us(e_ts) - epoch_us(s_ts)) / 60000000.0)::BIGINT AS duration_min
FROM judged WHERE reason IS NULL
