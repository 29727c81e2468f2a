WITH q AS (
  SELECT match_mode, party_size, quantile_cont(player_kills, 0.25) AS q1, quantile_cont(player_kills, 0.75) AS q3
  FROM match_stats WHERE player_kills IS NOT NULL GROUP BY match_mode, party_size
)
SELECT m.match_id, m.team_id, m.player_name, m.match_mode, m.party_size, m.player_kills,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM match_stats m JOIN q USING (match_mode, party_size)
WHERE m.player_kills > q.q3 + 1.5 * (q.q3 - q.q1)
