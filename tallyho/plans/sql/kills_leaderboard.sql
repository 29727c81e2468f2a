SELECT row_number() OVER (ORDER BY average_kills DESC NULLS LAST, player_name ASC)::INTEGER AS rank,
       player_name, average_kills, number_of_games
FROM (
  SELECT player_name, avg(player_kills) AS average_kills, count(player_kills) AS number_of_games
  FROM match_stats WHERE player_name IS NOT NULL
  GROUP BY player_name HAVING count(player_kills) >= 4
)
ORDER BY average_kills DESC NULLS LAST, player_name ASC
LIMIT 10
