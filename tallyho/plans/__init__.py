"""Queries over the match, season, station and follower tables.

Each public query takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns
a lazy DataFrame. The DataFrame-level building blocks beside them take and return DataFrames.
"""
