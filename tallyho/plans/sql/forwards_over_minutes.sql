SELECT * FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 500
