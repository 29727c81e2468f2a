SELECT rk, player, born, (2023 - born)::INTEGER AS player_age FROM player_season_stats
