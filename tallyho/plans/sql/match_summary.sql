WITH rows AS (SELECT DISTINCT * FROM match_stats)
SELECT match_id, min(date) AS started, count(*) AS players, count(DISTINCT team_id) AS teams,
       sum(player_kills)::BIGINT AS total_kills, sum(player_dmg)::BIGINT AS total_damage,
       max(player_kills) AS top_kills, min(CASE WHEN team_placement = 1 THEN team_id END) AS winner_team_id
FROM rows GROUP BY match_id
