"""Least-squares trends and box-plot statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.joins import broadcast_if_small
from tallyho.operators.ranking import running_totals

QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q1", "median", "q3"]


def linear_fit(df: DataFrame, x: str, y: str, group: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` over rows where both are non-null.

    Returns ``slope``, ``intercept`` and ``n`` (per group if given). Slope and intercept are null
    when there are fewer than two points or every ``x`` is equal.
    """
    aggs = [
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).alias("n"),
    ]
    points = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return points.groupBy(*group).agg(*aggs) if group else points.agg(*aggs)


def with_fitted(df: DataFrame, x: str, fit: DataFrame, out_col: str = "fitted") -> DataFrame:
    """Add ``intercept + slope * x`` from a one-row fit, evaluated once as a scalar subquery."""
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    return df.withColumn(out_col, intercept + slope * F.col(x))


def additive_fit(df: DataFrame, x: str, y: str, group: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` and a 0/1 indicator per group, the first group being the baseline.

    One row per coefficient: ``term`` (``intercept``, ``x`` by its name, or ``<group>: <value>``), ``estimate``,
    ``std_error``, ``t_value``, ``n`` and ``r_squared``. The indicators take out each group's means, so the
    slope follows from sums within groups, and only one row per group meets in the last step. No rows if there
    are no more points than coefficients, all ``y`` are equal, or ``x`` is constant within every group.
    """
    means = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(group).alias("g")).agg(
        F.regr_count(y, x).alias("m"), F.avg(x).alias("mx"), F.avg(y).alias("my"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"), F.min(y).alias("low"), F.max(y).alias("high"))
    groups = Window.partitionBy(F.lit(0))
    total = lambda c: F.sum(c).over(groups)
    sums = means.select(
        "g", "m", "mx", "my", F.min_by(F.struct("g", "m", "mx", "my"), "g").over(groups).alias("base"),
        total("m").alias("n"), total(F.lit(1)).alias("groups"), total("sxx").alias("sxx"), total("sxy").alias("sxy"),
        total("syy").alias("syy"), (total(F.col("m") * F.col("my")) / total("m")).alias("mean"),
        F.min("low").over(groups).alias("low"), F.max("high").over(groups).alias("high"),
    ).withColumn("between", total(F.col("m") * (F.col("my") - F.col("mean")) ** 2)).filter(
        (F.col("n") > F.col("groups") + 1) & (F.col("low") < F.col("high")) & (F.col("sxx") > 0))
    slope = F.try_divide("sxy", "sxx")
    fit = sums.withColumns({"slope": slope, "rest": F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))})

    def term(name: Column, estimate: Column, spread: Column) -> Column:
        return F.struct(name.alias("term"), estimate.alias("estimate"), spread.alias("spread"))

    base, apart = F.col("base"), F.col("mx") - F.col("base.mx")
    terms = F.when(F.col("g") == base["g"], F.array(
        term(F.lit("intercept"), base["my"] - F.col("slope") * base["mx"], 1 / base["m"] + F.try_divide(base["mx"] ** 2, "sxx")),
        term(F.lit(x), F.col("slope"), F.try_divide(F.lit(1.0), "sxx")),
    )).otherwise(F.array(term(
        F.concat(F.lit(f"{group}: "), "g"), F.col("my") - base["my"] - F.col("slope") * apart,
        1 / F.col("m") + 1 / base["m"] + F.try_divide(apart ** 2, "sxx"))))
    error = F.sqrt(F.col("rest") / (F.col("n") - F.col("groups") - 1) * F.col("spread"))
    return fit.select("n", "groups", "rest", "syy", "between", F.inline(terms)).select(
        "term", "estimate", error.alias("std_error"), F.try_divide("estimate", error).alias("t_value"), "n",
        (1 - F.try_divide("rest", F.col("syy") + F.col("between"))).alias("r_squared"))


def _ranked_values(values: DataFrame, group: str, value: str) -> DataFrame:
    """The distinct non-null values of each group with ``_upto``, how many rows of the group go up to them, and the group's ``n``.

    Equal values are counted first, so a value that most rows share is one row. The distinct values are then put in
    order by a range-partitioned sort with running totals, and no task ever holds a whole group.
    """
    counted = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counted, [F.col(group).asc_nulls_first(), F.col(value).asc()], "_c", "_upto")
    spans, _ = broadcast_if_small(ranked.groupBy(F.col(group).alias("_g")).agg(
        F.min(F.col("_upto") - F.col("_c")).alias("_before"), F.sum("_c").alias("n")))
    return ranked.join(spans, F.col("_g").eqNullSafe(F.col(group))).select(
        group, value, (F.col("_upto") - F.col("_before")).alias("_upto"), "n")


def _quantiles(ranked: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    found = []
    for name, p in zip(names, probs):
        pos = (F.col("n") - 1) * p
        low = F.min(F.when(F.col("_upto") > F.floor(pos), F.col(value)))
        high = F.min(F.when(F.col("_upto") > F.ceil(pos), F.col(value)))
        found.append((low + (high - low) * F.first(pos - F.floor(pos))).alias(name))
    return ranked.groupBy(group, "n").agg(*found)


def exact_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float] = QUARTILES,
                    names: Sequence[str] = QUARTILE_NAMES) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``group`` (position ``(n-1)*p`` in sorted order)."""
    return _quantiles(_ranked_values(values, group, value), group, value, probs, names)


def histogram_quantiles(values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float] = QUARTILES,
                        names: Sequence[str] = QUARTILE_NAMES) -> DataFrame:
    """Exact interpolated quantiles per group for a measure with few distinct values (counts, scores).

    The values are first reduced to a histogram, (group, value) -> count, with map-side combining; the
    running counts are then taken over each group's distinct values only, so neither a hot group nor a
    large table is ever sorted row by row. Same results as ``exact_quantiles``.
    """
    hist = values.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*group)
    hist = hist.withColumns({
        "_cum": F.sum("_c").over(by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum("_c").over(by_group),
    })
    aggs = []
    for name, p in zip(names, probs):
        pos = (F.col("n") - 1) * p
        lo = F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value)))
        hi = F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value)))
        frac = F.first(pos - F.floor(pos))
        aggs.append((lo + (hi - lo) * frac).cast("double").alias(name))
    return hist.groupBy(*group, "n").agg(*aggs)


def _with_fences(values: DataFrame, stats: DataFrame, group: str) -> DataFrame:
    """Each value row beside its group's statistics and 1.5 IQR fences (null groups match each other).

    There is one row of statistics per group, so as a rule they go to every task and the values stay where they are.
    """
    fences = stats.select(
        F.col(group).alias("_g"), *[c for c in stats.columns if c != group],
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"),
    )
    fences, _ = broadcast_if_small(fences)
    return values.join(fences, F.col(group).eqNullSafe(F.col("_g"))).drop("_g")


def box_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Tukey box-plot statistics of ``value`` per ``group``; null values are ignored.

    Quartiles interpolate linearly between sorted values (position ``(n-1)*p``). Whiskers reach the
    furthest values inside the 1.5 IQR fences but never inside the box. Both come from one table of each group's
    distinct values, so ``values`` are read once.
    """
    ranked = _ranked_values(values, group, value)
    quartiles = _quantiles(ranked, group, value, QUARTILES, QUARTILE_NAMES).withColumn("iqr", F.col("q3") - F.col("q1"))
    reach = _with_fences(ranked.drop("n"), quartiles, group).groupBy(group, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col(value) >= F.col("_lo"), F.col(value))).alias("_low"),
        F.max(F.when(F.col(value) <= F.col("_hi"), F.col(value))).alias("_high"),
    )
    return reach.select(
        group, "n", "q1", "median", "q3", "iqr",
        F.least("q1", "_low").alias("whisker_low"),
        F.greatest("q3", "_high").alias("whisker_high"),
    )


def flag_outliers(values: DataFrame, stats: DataFrame, group: str, value: str,
                  out_col: str = "is_outlier") -> DataFrame:
    """Mark each non-null value lying strictly beyond its group's 1.5 IQR fences."""
    fenced = _with_fences(values.filter(F.col(value).isNotNull()), stats.select(group, "q1", "q3", "iqr"), group)
    return (
        fenced.withColumn(out_col, (F.col(value) < F.col("_lo")) | (F.col(value) > F.col("_hi")))
        .drop("_lo", "_hi", "q1", "q3", "iqr")
    )


def approx_quartiles(values: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles per group from mergeable quantile sketches; rank error at most ``n / accuracy``."""
    return values.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, QUARTILES, accuracy).alias("_q"),
    ).select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
