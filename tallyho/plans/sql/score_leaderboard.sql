WITH scored AS (
  SELECT player_name,
         50 * player_assists::BIGINT + player_dmg::BIGINT + 100 * player_kills::BIGINT
           + 1000 - 10 * (team_placement::BIGINT - 1) AS score
  FROM match_stats
), per_player AS (
  SELECT player_name, avg(score) AS average_score, count(score) AS number_of_games
  FROM scored GROUP BY player_name
)
SELECT row_number() OVER (ORDER BY average_score DESC NULLS LAST, player_name ASC NULLS LAST)::INTEGER AS rank,
       player_name, average_score, number_of_games
FROM per_player
ORDER BY average_score DESC NULLS LAST, player_name ASC NULLS LAST
LIMIT 10
