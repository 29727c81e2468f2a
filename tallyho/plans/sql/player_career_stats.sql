WITH rows AS (SELECT DISTINCT * FROM match_stats WHERE player_name IS NOT NULL)
SELECT player_name,
       count(DISTINCT match_id) AS matches,
       count(DISTINCT CASE WHEN team_placement = 1 THEN match_id END) AS wins,
       count(DISTINCT CASE WHEN team_placement BETWEEN 1 AND 10 THEN match_id END) AS top10,
       count(DISTINCT CASE WHEN team_placement = 1 THEN match_id END) / count(DISTINCT match_id) AS win_rate,
       avg(player_kills) AS avg_kills, avg(player_dmg) AS avg_damage, avg(player_survive_time) AS avg_survive_time
FROM rows GROUP BY player_name
