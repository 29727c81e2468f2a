SELECT player_name, team_placement AS placement FROM (
  SELECT player_name, team_placement,
         row_number() OVER (PARTITION BY player_name
                            ORDER BY date DESC NULLS LAST, match_id DESC NULLS LAST, team_id DESC NULLS LAST,
                                     team_placement DESC NULLS LAST) AS rn
  FROM match_stats
) WHERE rn = 1
