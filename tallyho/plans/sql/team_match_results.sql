WITH rows AS (SELECT DISTINCT * FROM match_stats)
SELECT match_id, team_id, min(team_placement) AS placement, count(*) AS members,
       sum(player_kills)::BIGINT AS kills, sum(player_dmg)::BIGINT AS damage
FROM rows GROUP BY match_id, team_id
