WITH f AS (
  SELECT source_file, line_no, string_split(value, ',') AS x FROM trip_lines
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
), trips AS (
  SELECT source_file, line_no, x[5] AS start_name, x[7] AS end_name, a1, o1, a2, o2 FROM typed
  WHERE len(x) >= 12 AND s_ts IS NOT NULL AND e_ts IS NOT NULL
    AND a1 IS NOT NULL AND o1 IS NOT NULL AND a2 IS NOT NULL AND o2 IS NOT NULL
), ends AS (
  SELECT source_file, line_no, 0 AS side, start_name AS name, a1 AS lat, o1 AS lng FROM trips
  UNION ALL
  SELECT source_file, line_no, 1, end_name, a2, o2 FROM trips
), ids AS (
  SELECT *, CASE WHEN name = '' THEN 0 ELSE list_reduce(list_transform(string_split(name, ''),
              lambda c: unicode(c)::BIGINT), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS id
  FROM ends
), vertices AS (
  SELECT id, name, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no, side) AS rn FROM ids
  ) WHERE rn = 1
), degrees AS (
  SELECT id, sum(CASE WHEN side = 1 THEN 1 ELSE 0 END)::BIGINT AS in_degree,
         sum(CASE WHEN side = 0 THEN 1 ELSE 0 END)::BIGINT AS out_degree
  FROM ids GROUP BY id
)
SELECT v.id, v.name, v.lat, v.lng, coalesce(d.in_degree, 0) AS in_degree, coalesce(d.out_degree, 0) AS out_degree
FROM vertices v LEFT JOIN degrees d USING (id)
