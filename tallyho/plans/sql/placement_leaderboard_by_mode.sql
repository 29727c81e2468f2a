SELECT * FROM (
  SELECT match_mode, party_size,
         row_number() OVER (PARTITION BY match_mode, party_size
                            ORDER BY average_position ASC, player_name ASC)::INTEGER AS rank,
         player_name, average_position, number_of_games
  FROM (
    SELECT match_mode, party_size, player_name, avg(team_placement) AS average_position,
           count(team_placement) AS number_of_games
    FROM match_stats WHERE player_name IS NOT NULL
    GROUP BY match_mode, party_size, player_name HAVING count(team_placement) >= 4
  )
) WHERE rank <= 10
