SELECT row_number() OVER (ORDER BY average_position ASC, player_name ASC NULLS LAST)::INTEGER AS rank,
       player_name, average_position, number_of_games
FROM (
  SELECT player_name, avg(team_placement) AS average_position, count(team_placement) AS number_of_games
  FROM match_stats GROUP BY player_name HAVING count(team_placement) >= 4
)
ORDER BY average_position ASC, player_name ASC NULLS LAST
LIMIT 10
