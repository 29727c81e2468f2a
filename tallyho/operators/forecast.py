"""Hourly demand forecasts from event counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR, WEEK_HOURS = 3600, 168


def weekly_counts(events: DataFrame, name: str, at: str, first_hour: dt.datetime, weeks: int) -> DataFrame:
    """Events per ``name`` and hour of the week from ``first_hour``, in one pass: at most 168 rows per name.

    ``slot`` is the hour's number in that week, ``history`` counts the ``weeks`` weeks before it, ``last_week`` the last
    of them and ``actual`` the week itself. ``earliest`` is the first hour counted in ``history``. Names without an event
    before ``first_hour`` are left out later by ``known``.
    """
    start = int(first_hour.timestamp())
    hours = F.floor((F.unix_timestamp(at) - start) / HOUR)
    week = F.floor(hours / WEEK_HOURS)
    return events.where(F.col(name).isNotNull()).select(name, hours.alias("hours"), week.alias("week")).where("week <= 0").groupBy(
        name, F.expr(f"pmod(hours, {WEEK_HOURS})").cast("int").alias("slot")).agg(
        F.count_if(F.col("week").between(-weeks, -1)).alias("history"),
        F.count_if(F.col("week") == -1).alias("last_week"),
        F.count_if(F.col("week") == 0).alias("actual"),
        F.min(F.when(F.col("week").between(-weeks, -1), F.col("hours"))).alias("earliest"),
        F.max(F.col("week") < 0).alias("known"))


def weekly_forecast(counts: DataFrame, name: str, first_hour: dt.datetime, weeks: int, prior_hours: float) -> DataFrame:
    """Expected events of every known name in each hour of the week from ``first_hour``.

    Hours are alike if they share the hour of the day and both lie on working days or both at a weekend. A name's mean in
    such hours is drawn towards its overall mean times the shape that all names have in common, as if that had been
    observed for ``prior_hours`` hours. So a busy name follows its own day and a rare one the common day.
    """
    start = int(first_hour.timestamp())
    second = F.lit(start) + F.col("slot") * HOUR
    weekend = ((F.floor(second / 86400) + 4) % 7).isin(0, 6)  # day 0 of the epoch was a Thursday
    kind = F.floor(second / HOUR) % 24 + F.when(weekend, 24).otherwise(0)
    slots = counts.sparkSession.range(WEEK_HOURS).select(F.col("id").cast("int").alias("slot")).withColumn("kind", kind)
    since = counts.agg(F.min("earliest").alias("since"))
    seen = F.least(F.lit(weeks), F.floor((F.col("slot") - F.col("since")) / WEEK_HOURS))
    slots = slots.join(F.broadcast(since), F.lit(True), "left").withColumn("seen", F.coalesce(seen, F.lit(0)))

    each = counts.join(F.broadcast(slots), "slot")
    by_name = counts.groupBy(name).agg(F.sum("history").alias("total"), F.max("known").alias("known")).where("known")
    by_kind = slots.groupBy("kind").agg(F.sum("seen").alias("kind_hours")).join(
        each.groupBy("kind").agg(F.sum("history").alias("kind_total")), "kind", "left")
    overall = by_kind.agg(F.sum("kind_total").alias("all_total"), F.sum("kind_hours").alias("all_hours"))
    shapes = by_kind.join(F.broadcast(overall)).withColumn(
        "shape", F.coalesce(F.try_divide(F.col("kind_total") * F.col("all_hours"), F.col("kind_hours") * F.col("all_total")), F.lit(0.0)))
    own = each.groupBy(name, "kind").agg(F.sum("history").alias("own"))

    week = by_name.select(name, "total", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot")).join(
        F.broadcast(slots.select("slot", "kind")), "slot").join(F.broadcast(shapes), "kind")
    usual = F.coalesce(F.try_divide(F.col("total") * F.col("shape"), F.col("all_hours")), F.lit(0.0))
    expected = (F.coalesce("own", F.lit(0)) + prior_hours * usual) / (F.col("kind_hours") + prior_hours)
    return week.join(own, [name, "kind"], "left").join(counts.select(name, "slot", "last_week", "actual"), [name, "slot"], "left").select(
        name, F.timestamp_seconds(second).alias("hour"), expected.alias("forecast"),
        F.coalesce("actual", F.lit(0)).alias("actual"), F.coalesce("last_week", F.lit(0)).alias("last_week"))
