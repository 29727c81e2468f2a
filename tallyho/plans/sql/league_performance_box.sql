WITH v AS (
  SELECT comp, goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS performance
  FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 500
), vv AS (SELECT * FROM v WHERE performance IS NOT NULL),
q AS (
  SELECT comp, count(*) AS n, quantile_cont(performance, 0.25) AS q1, quantile_cont(performance, 0.5) AS median,
         quantile_cont(performance, 0.75) AS q3
  FROM vv GROUP BY comp
)
SELECT q.comp, n, q1, median, q3, q3 - q1 AS iqr,
       least(q1, min(CASE WHEN performance >= q1 - 1.5 * (q3 - q1) THEN performance END)) AS whisker_low,
       greatest(q3, max(CASE WHEN performance <= q3 + 1.5 * (q3 - q1) THEN performance END)) AS whisker_high
FROM q JOIN vv USING (comp)
GROUP BY q.comp, n, q1, median, q3
