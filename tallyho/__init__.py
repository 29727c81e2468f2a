"""tallyho: leaderboards, season statistics and station/follower graphs as Spark DataFrame jobs.

Every operator takes DataFrames (or a folder of Parquet tables) and returns a lazy DataFrame
built from Spark's own functions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
