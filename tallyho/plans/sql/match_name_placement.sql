SELECT player_name, team_placement FROM match_stats
