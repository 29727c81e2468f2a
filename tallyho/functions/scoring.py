"""Per-row scores for match rows and football season rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per match: 50 per assist, 1 per damage point, 100 per kill, 1000 for first place less 10 per place below.
ASSIST_POINTS = 50
DAMAGE_POINTS = 1
KILL_POINTS = 100
WIN_POINTS = 1000
PLACE_PENALTY = 10

# Attacking performance weights, normalised by their total before use.
PERFORMANCE_WEIGHTS = {"goals": 1.0, "sot_pct": 0.8, "sho_pk": 0.3, "assists": 0.7}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def match_score(assists: Column | str, damage: Column | str, kills: Column | str,
                placement: Column | str) -> Column:
    """Score of one match row as a bigint; null when any input is null. There is no floor at zero."""
    a, d, k, p = (_c(x).cast("bigint") for x in (assists, damage, kills, placement))
    return a * ASSIST_POINTS + d * DAMAGE_POINTS + k * KILL_POINTS + (WIN_POINTS - PLACE_PENALTY * (p - 1))


MATCH_SCORE_SQL_BODY = (
    f"{ASSIST_POINTS} * assists + {DAMAGE_POINTS} * damage + {KILL_POINTS} * kills"
    f" + {WIN_POINTS} - {PLACE_PENALTY} * (placement - 1)"
)


def weighted_terms(weights: dict[str, float] | None = None) -> dict[str, Column]:
    """``weighted_<stat>`` columns (each statistic times its share of the weight total) plus their sum.

    Only the weights are normalised; a null statistic makes its term and ``performance`` null.
    Scaling every weight by one constant leaves all columns unchanged.
    """
    weights = dict(PERFORMANCE_WEIGHTS if weights is None else weights)
    total = sum(weights.values())
    terms = {f"weighted_{stat}": F.col(stat) * w / total for stat, w in weights.items()}
    performance = None
    for term in terms.values():
        performance = term if performance is None else performance + term
    return {**terms, "performance": performance}
