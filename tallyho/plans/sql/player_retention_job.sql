WITH named AS (
    SELECT *, lower(trim(regexp_replace(player_name, '\s+', ' ', 'g'))) AS account FROM match_stats
),
guests AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY match_id, team_id, player_survive_time
        ORDER BY date NULLS FIRST, game_size NULLS FIRST, match_mode NULLS FIRST, party_size NULLS FIRST,
                 player_assists NULLS FIRST, player_dbno NULLS FIRST, player_dist_ride NULLS FIRST,
                 player_dist_walk NULLS FIRST, player_dmg NULLS FIRST, player_kills NULLS FIRST,
                 player_name NULLS FIRST, team_placement NULLS FIRST) AS slot
    FROM named WHERE account IS NULL OR account = 'guest_player'
),
devices AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id, survive_time ORDER BY device_id) AS slot
    FROM (SELECT DISTINCT device_id, match_id, team_id, survive_time FROM guest_sessions)
),
games AS (
    SELECT account, date FROM named WHERE account <> 'guest_player'
    UNION ALL
    SELECT 'device:' || d.device_id, g.date
    FROM guests g JOIN devices d
      ON d.match_id = g.match_id AND d.team_id = g.team_id AND d.survive_time = g.player_survive_time AND d.slot = g.slot
),
weeks AS (SELECT DISTINCT account, date_trunc('week', date)::DATE AS week FROM games),
first AS (SELECT account, min(week) AS cohort FROM weeks GROUP BY account),
active AS (SELECT cohort, week, count(*) AS active FROM weeks JOIN first USING (account) GROUP BY ALL),
cohorts AS (
    SELECT cohort, active AS players,
           unnest(generate_series(cohort::TIMESTAMP, (SELECT max(week) FROM active)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week
    FROM active WHERE cohort = week
)
SELECT cohort, week, players, coalesce(active, 0) AS active, coalesce(active, 0) / players AS retention
FROM cohorts LEFT JOIN active USING (cohort, week)
