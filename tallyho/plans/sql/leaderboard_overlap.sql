WITH placement AS (
  SELECT player_name FROM match_stats WHERE player_name IS NOT NULL
  GROUP BY player_name HAVING count(team_placement) >= 4
  ORDER BY avg(team_placement) ASC, player_name ASC LIMIT 10
), kills AS (
  SELECT player_name FROM match_stats WHERE player_name IS NOT NULL
  GROUP BY player_name HAVING count(player_kills) >= 4
  ORDER BY avg(player_kills) DESC NULLS LAST, player_name ASC LIMIT 10
)
SELECT player_name FROM placement INTERSECT SELECT player_name FROM kills
