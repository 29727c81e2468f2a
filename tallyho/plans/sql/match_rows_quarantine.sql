SELECT * FROM (
  SELECT match_id, team_id, player_name, team_placement, game_size, date,
         CASE
           WHEN player_name IS NULL THEN 'null_name'
           WHEN team_placement IS NULL THEN 'null_placement'
           WHEN team_placement < 1 OR team_placement > game_size THEN 'placement_out_of_range'
           WHEN player_kills < 0 OR player_assists < 0 OR player_dbno < 0 OR player_dmg < 0
             OR player_dist_ride < 0 OR isnan(player_dist_ride) OR player_dist_walk < 0 OR isnan(player_dist_walk)
             OR player_survive_time < 0 OR isnan(player_survive_time) THEN 'negative_stat'
         END AS reason
  FROM match_stats
) WHERE reason IS NOT NULL
