SELECT DISTINCT * FROM match_stats
