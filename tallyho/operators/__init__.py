"""DataFrame -> DataFrame operators shared by the match, season, station and follower jobs."""
