SELECT player, born, count(*) AS squads, sum(minutes_played)::BIGINT AS minutes_played, sum(goals)::BIGINT AS goals,
       sum(shots)::BIGINT AS shots, sum(sot)::BIGINT AS sot,
       CASE WHEN sum(shots) <> 0 THEN 100 * sum(sot) / sum(shots) END AS sot_pct,
       sum(sho_pk) AS sho_pk, sum(assists) AS assists, list_sort(list_distinct(list(comp))) AS comps
FROM player_season_stats GROUP BY player, born
