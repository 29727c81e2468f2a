SELECT row_number() OVER (ORDER BY goals DESC NULLS LAST, rk ASC)::INTEGER AS rank,
       player, goals, squad, pos, nation
FROM player_season_stats ORDER BY goals DESC NULLS LAST, rk ASC LIMIT 10
