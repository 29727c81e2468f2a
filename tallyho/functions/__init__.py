"""Column expressions: each builds on Spark's built-in functions and stays inside the JVM."""

from tallyho.functions.geo import haversine_km
from tallyho.functions.hashing import hash_id_of, string_hash_id, string_hash_id_expression
from tallyho.functions.scoring import match_score, weighted_terms
from tallyho.functions.timecols import epoch_millis, utc_day, utc_hour_start, whole_minutes_between, whole_seconds_between

__all__ = [
    "epoch_millis",
    "hash_id_of",
    "haversine_km",
    "match_score",
    "string_hash_id",
    "string_hash_id_expression",
    "utc_day",
    "utc_hour_start",
    "weighted_terms",
    "whole_minutes_between",
    "whole_seconds_between",
]
