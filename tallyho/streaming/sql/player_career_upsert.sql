SELECT player_name, count(*) AS games, count(*) FILTER (WHERE team_placement = 1) AS wins,
       sum(player_kills)::BIGINT AS kills, sum(player_dmg)::BIGINT AS damage,
       min(date) AS first_played, max(date) AS last_played
FROM (SELECT DISTINCT * FROM match_stats) WHERE player_name IS NOT NULL GROUP BY player_name
