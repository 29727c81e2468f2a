WITH p AS (
  SELECT (2023 - born)::DOUBLE AS x,
         goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS y
  FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 500
)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_count(y, x)::BIGINT AS n FROM p
