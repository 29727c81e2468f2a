SELECT *, 50 * player_assists::BIGINT + player_dmg::BIGINT + 100 * player_kills::BIGINT
          + 1000 - 10 * (team_placement::BIGINT - 1) AS score
FROM match_stats
