"""Analyses over the star schema: tidy view, pair pivot, gaps, largest gaps.

A pair names a base series (playing inflation) and an other series (playing
wages). Each pair's series are attached to their facts by an equi-join on
``series_key``; a one-pass conditional aggregation then lays the two series
side by side, one shuffle keyed by pair and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.operators.star import Star

PAIR_KEY = ("base_key", "other_key")
TOP_GAPS = 20

MONTHLY_COLUMNS = (
    "date_id",
    "year",
    "month",
    "is_month_start",
    "series_key",
    "series_id",
    "series_name",
    "unit",
    "source",
    "value",
    "yoy_change",
    "rolling_3m",
)
PIVOT_COLUMNS = (
    "base_key",
    "other_key",
    "date_id",
    "year",
    "month",
    "inflation_rate",
    "wage_growth",
    "inflation_yoy_change",
    "wage_yoy_change",
    "inflation_rolling_3m",
    "wage_rolling_3m",
)
GAP_COLUMNS = ("base_key", "other_key", "date_id", "year", "month", "inflation_rate", "wage_growth", "wage_minus_inflation")

# Measure of each role, named as in the published views.
_ROLE_MEASURES = (
    ("inflation_rate", "base", "value"),
    ("wage_growth", "other", "value"),
    ("inflation_yoy_change", "base", "yoy_change"),
    ("wage_yoy_change", "other", "yoy_change"),
    ("inflation_rolling_3m", "base", "rolling_3m"),
    ("wage_rolling_3m", "other", "rolling_3m"),
)


def monthly_series(star: Star) -> DataFrame:
    """Each fact row with its calendar fields and series metadata (inner joins)."""
    joined = star.fact_series_values.join(star.dim_series, "series_key", "inner").join(star.dim_date, "date_id", "inner")
    return joined.select(*MONTHLY_COLUMNS)


def distinct_pairs(comparison_pairs: DataFrame) -> DataFrame:
    """The distinct (base_key, other_key) pairs; a pair asked for twice counts once."""
    return comparison_pairs.select(*PAIR_KEY).where(F.col("base_key").isNotNull() & F.col("other_key").isNotNull()).distinct()


def pair_roles(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: its base series and its other series, with the role."""
    base = pairs.select(*PAIR_KEY, F.col("base_key").alias("series_key"), F.lit("base").alias("role"))
    other = pairs.select(*PAIR_KEY, F.col("other_key").alias("series_key"), F.lit("other").alias("role"))
    return base.unionByName(other)


def filter_series(fact: DataFrame, comparison_pairs: DataFrame) -> DataFrame:
    """Fact rows of series named by some pair; each row once however many pairs name it."""
    keys = pair_roles(distinct_pairs(comparison_pairs)).select("series_key")
    return fact.join(keys, "series_key", "left_semi")


def _measure_for(role: str, measure: str) -> Column:
    return F.max(F.when(F.col("role") == role, F.col(measure)))


def paired_months(star: Star, comparison_pairs: DataFrame) -> DataFrame:
    """Per pair, one row per date held by either of its series, measures side by side.

    Rows come from the tidy view, so only facts with both dimensions count.
    Only the pairs' own series reach the shuffle: the semi-join on the
    pairs' keys runs before the aggregation.
    """
    roles = pair_roles(distinct_pairs(comparison_pairs))
    tidy = monthly_series(star).select("series_key", "date_id", "year", "month", "value", "yoy_change", "rolling_3m")
    rows = tidy.join(roles, "series_key", "inner")
    return rows.groupBy(*PAIR_KEY, "date_id", "year", "month").agg(
        *[_measure_for(role, measure).alias(name) for name, role, measure in _ROLE_MEASURES]
    )


def pivot_pair(star: Star, comparison_pairs: DataFrame) -> DataFrame:
    """Per pair, one row for every date of the tidy view, whichever series holds it.

    A date held by neither series of a pair gives six null measures, so the
    result has one row per pair and observed date: by definition the product
    of the pair list and the date list. Spark picks how to form it by size.

    The grid rows (no role, no measures) and the pairs' fact rows (with their
    role) go into one conditional aggregation keyed by pair and date, so the
    pivot costs one shuffle, with map-side partial aggregation, and no join
    on top of it.
    """
    pairs = distinct_pairs(comparison_pairs)
    tidy = monthly_series(star).select("series_key", "date_id", "year", "month", "value", "yoy_change", "rolling_3m")
    dates = tidy.select("date_id", "year", "month").distinct()
    grid = pairs.crossJoin(dates).select(
        *PAIR_KEY,
        "date_id",
        "year",
        "month",
        F.lit(None).cast("string").alias("role"),
        *[F.lit(None).cast(tidy.schema[m].dataType).alias(m) for m in ("value", "yoy_change", "rolling_3m")],
    )
    held = tidy.join(pair_roles(distinct_pairs(comparison_pairs)), "series_key", "inner").select(*grid.columns)
    pivot = grid.unionByName(held).groupBy(*PAIR_KEY, "date_id", "year", "month")
    return pivot.agg(*[_measure_for(role, measure).alias(name) for name, role, measure in _ROLE_MEASURES]).select(*PIVOT_COLUMNS)


def gap_summary(star: Star, comparison_pairs: DataFrame) -> DataFrame:
    """Months where both values of a pair are present, with other minus base.

    The same rows as the pivot filtered on both values, computed without the
    pair-by-date grid. The difference is exact in ``DECIMAL(19,6)``.
    """
    paired = paired_months(star, comparison_pairs)
    both = paired.where(F.col("inflation_rate").isNotNull() & F.col("wage_growth").isNotNull())
    return both.select(
        *PAIR_KEY,
        "date_id",
        "year",
        "month",
        "inflation_rate",
        "wage_growth",
        (F.col("wage_growth") - F.col("inflation_rate")).alias("wage_minus_inflation"),
    )


def biggest_gaps(gaps: DataFrame, k: int = TOP_GAPS) -> DataFrame:
    """Per pair the ``k`` months with the largest absolute gap, sign kept.

    Equal magnitudes go to the earlier date. ``row_number() <= k`` lets Spark
    keep only the top rows per pair before the shuffle.
    """
    magnitude = F.abs(F.col("wage_minus_inflation"))
    rank = Window.partitionBy(*PAIR_KEY).orderBy(magnitude.desc(), F.col("date_id"))
    return gaps.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).drop("rank")


def order_biggest_gaps(top: DataFrame) -> DataFrame:
    return top.orderBy(*PAIR_KEY, F.abs(F.col("wage_minus_inflation")).desc(), "date_id")


def pair_self_join(star: Star, comparison_pairs: DataFrame) -> DataFrame:
    """Align the pair's two series by joining the fact to itself on date.

    Months where either value is null stay, with a null difference; the date
    must be in dim_date.
    """
    pairs = distinct_pairs(comparison_pairs)
    fact = star.fact_series_values.select("series_key", "date_id", "value")
    base = fact.join(pairs, fact.series_key == pairs.base_key, "inner").select(
        *PAIR_KEY, "date_id", F.col("value").alias("inflation_rate")
    )
    other = fact.join(pairs, fact.series_key == pairs.other_key, "inner").select(
        *PAIR_KEY, "date_id", F.col("value").alias("wage_growth")
    )
    aligned = base.join(other, [*PAIR_KEY, "date_id"], "inner").join(star.dim_date.select("date_id", "year", "month"), "date_id", "inner")
    return aligned.select(
        *PAIR_KEY,
        "date_id",
        "year",
        "month",
        "inflation_rate",
        "wage_growth",
        (F.col("wage_growth") - F.col("inflation_rate")).alias("wage_minus_inflation"),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Reports in pair then date order; applied to the final result only."""
    return report.orderBy(*PAIR_KEY, "date_id")


def gap_streaks(gaps: DataFrame) -> DataFrame:
    """Per pair, each run of consecutive calendar months with the other series below the base.

    A run breaks at a month with a gap of zero or more, or at a month the
    pair does not share. A month with several dates counts once, and as below
    only if all its dates are. Runs are found as islands: among a pair's
    months below the base, month index minus row number is constant within a
    run.
    """
    months = gaps.groupBy(*PAIR_KEY, (F.col("year") * 12 + F.col("month")).alias("month_index")).agg(
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.min("wage_minus_inflation").alias("widest_gap"),
        F.max("wage_minus_inflation").alias("smallest_gap"),
    )
    below = months.where(F.col("smallest_gap") < 0)
    order = Window.partitionBy(*PAIR_KEY).orderBy("month_index")
    islands = below.withColumn("island", F.col("month_index") - F.row_number().over(order))
    return islands.groupBy(*PAIR_KEY, "island").agg(
        F.min("first_date").alias("start_date"),
        F.max("last_date").alias("end_date"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.min("widest_gap").alias("widest_gap"),
    ).select(*PAIR_KEY, "start_date", "end_date", "months", "widest_gap")
