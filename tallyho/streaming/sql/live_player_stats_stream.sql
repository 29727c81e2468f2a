SELECT player_name, count(team_placement) AS number_of_games, avg(team_placement) AS average_position,
       sum(player_kills)::BIGINT AS total_kills
FROM match_stats GROUP BY player_name
