WITH p AS (
  SELECT rk, player, (2023 - born)::INTEGER AS player_age,
         goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS performance
  FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 500
), fit AS (
  SELECT regr_slope(performance, player_age) AS slope, regr_intercept(performance, player_age) AS intercept FROM p
)
SELECT rk, player, player_age, performance, intercept + slope * player_age AS fitted FROM p, fit
