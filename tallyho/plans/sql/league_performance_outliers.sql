WITH v AS (
  SELECT comp, rk, player,
         goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS performance
  FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 500
), vv AS (SELECT * FROM v WHERE performance IS NOT NULL),
q AS (
  SELECT comp, quantile_cont(performance, 0.25) AS q1, quantile_cont(performance, 0.75) AS q3
  FROM vv GROUP BY comp
)
SELECT comp, rk, player, performance,
       performance < q1 - 1.5 * (q3 - q1) OR performance > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM vv JOIN q USING (comp)
