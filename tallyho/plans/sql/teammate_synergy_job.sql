WITH teams AS (
  SELECT match_id, party_size, team_id, min(team_placement) AS position FROM match_stats GROUP BY ALL
), seats AS (
  SELECT DISTINCT match_id, party_size, team_id, player_name AS player, position
  FROM match_stats JOIN teams USING (match_id, party_size, team_id)
  WHERE player_name IS NOT NULL AND player_name <> 'guest_player'
), together AS (
  SELECT a.party_size, a.player AS player_a, b.player AS player_b, count(*) AS games,
    count(*) FILTER (WHERE a.position = 1) AS wins, avg(a.position) AS average_position
  FROM seats a JOIN seats b USING (match_id, party_size, team_id) WHERE a.player < b.player GROUP BY ALL
), either AS (
  SELECT t.party_size, player_a, player_b, match_id, team_id, position
  FROM together t JOIN seats s ON s.party_size = t.party_size AND s.player = player_a
  UNION ALL
  SELECT t.party_size, player_a, player_b, match_id, team_id, position
  FROM together t JOIN seats s ON s.party_size = t.party_size AND s.player = player_b
), single AS (
  SELECT party_size, player_a, player_b, min(position) AS position
  FROM either GROUP BY party_size, player_a, player_b, match_id, team_id HAVING count(*) = 1
), apart AS (
  SELECT party_size, player_a, player_b, avg(position) AS average_apart FROM single GROUP BY ALL
)
SELECT player_a, player_b, party_size, games, wins, average_position, average_apart
FROM together LEFT JOIN apart USING (party_size, player_a, player_b)
