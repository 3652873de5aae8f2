"""Checks of the star tables before anything is written.

Parquet tables enforce neither primary keys, NOT NULL nor references, so the
load runs these checks itself and refuses to write when any count is not
zero. Each check is one aggregation per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.star import Star
from monthwise.schemas import STAR_KEYS, STAR_REQUIRED


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_report(name: str, table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """row_count, distinct_keys (nulls count as a value) and duplicate_keys of one table."""
    per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    )


def check_primary_keys(star: Star) -> DataFrame:
    return _union([primary_key_report(n, t, STAR_KEYS[n]) for n, t in star.tables().items()])


def check_not_null(star: Star) -> DataFrame:
    """One row per required column with its null count, zero counts included."""
    reports = []
    for name, table in star.tables().items():
        counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in STAR_REQUIRED[name]])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in STAR_REQUIRED[name]])
            ).alias("r")
        )
        reports.append(stacked.select(F.lit(name).alias("table_name"), "r.column_name", "r.null_count"))
    return _union(reports)


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact rows whose series or date is absent from its dimension."""
    fact = star.fact_series_values
    series = fact.join(star.dim_series.select("series_key"), "series_key", "left_anti")
    dates = fact.join(star.dim_date.select("date_id"), "date_id", "left_anti")
    return series.agg(F.lit("series").alias("reference"), F.count(F.lit(1)).alias("orphan_rows")).unionByName(
        dates.agg(F.lit("date").alias("reference"), F.count(F.lit(1)).alias("orphan_rows"))
    )


def violation_counts(spark: SparkSession, star: Star) -> dict[str, dict[str, int]]:
    """Per table: row_count and violations (duplicate keys + required nulls + orphans).

    Collects a handful of counters, one row per table and check.
    """
    keys = {r.table_name: r for r in check_primary_keys(star).collect()}
    nulls: dict[str, int] = {}
    for r in check_not_null(star).collect():
        nulls[r.table_name] = nulls.get(r.table_name, 0) + r.null_count
    orphans = sum(r.orphan_rows for r in check_foreign_keys(star).collect())
    result = {}
    for name in star.tables():
        violations = keys[name].duplicate_keys + nulls.get(name, 0) + (orphans if name == "fact_series_values" else 0)
        result[name] = {"row_count": keys[name].row_count, "violations": violations}
    return result
