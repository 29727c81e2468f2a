SELECT player_name, avg(team_placement) AS average_position, count(team_placement) AS number_of_games
FROM match_stats GROUP BY player_name
