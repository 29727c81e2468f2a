SELECT player_name, team_placement FROM match_stats
ORDER BY team_placement ASC NULLS FIRST, date ASC NULLS FIRST, match_id ASC NULLS FIRST,
         team_id ASC NULLS FIRST, player_name ASC NULLS FIRST
LIMIT 10
