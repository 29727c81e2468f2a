SELECT count(*) AS distinct_players FROM (SELECT DISTINCT player_name FROM match_stats)
