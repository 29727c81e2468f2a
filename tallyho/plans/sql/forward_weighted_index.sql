SELECT rk, player,
       goals * 1.0 / 2.8 AS weighted_goals, sot_pct * 0.8 / 2.8 AS weighted_sot_pct,
       sho_pk * 0.3 / 2.8 AS weighted_sho_pk, assists * 0.7 / 2.8 AS weighted_assists,
       goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS performance
FROM player_season_stats
