"""Replay the weekly refresh: which snapshots it saw each week, and the gaps they gave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.functions import null_non_finite, to_storage_decimal
from monthwise.operators.analysis import PAIR_KEY, distinct_pairs
from monthwise.sources.landing import sent_to_records
from monthwise.sources.storage import ensure_checkpoint_dir


def first_monday(time: Column) -> Column:
    """The first Monday whose midnight is not before ``time``."""
    day = time.cast("date")
    whole_days = F.when(time > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)
    return F.next_day(F.date_sub(whole_days, 1), "MON")


def refresh_history(rows: DataFrame, snapshots: DataFrame, comparison_pairs: DataFrame) -> DataFrame:
    """Per week and pair, the latest and the widest gap that the snapshots of that week show.

    ``rows`` are the cleaned rows of all ``snapshots`` (``file_id``, ``record_no``,
    ``date``, ``value``); a snapshot without any is passed over. A snapshot counts from
    the first Monday after its delivery until a later one of its series does. The
    spans of a pair's two series are cut into stretches with the same two files. Gaps
    are computed once for each stretch and only then repeated for its weeks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    firsts = rows.groupBy("file_id", "date").agg(F.min_by("value", "record_no").alias("value"))
    values = firsts.select("file_id", "date", to_storage_decimal(null_non_finite(F.col("value"))).alias("value")).checkpoint()
    usable = snapshots.join(values.select("file_id").distinct(), "file_id", "left_semi")
    week = first_monday(F.col("modified_at"))
    seen = usable.groupBy("series_key", week.alias("week")).agg(F.max_by("file_id", F.struct("modified_at", "path")).alias("file_id")).checkpoint()
    last_week = seen.agg(F.max("week")).scalar()
    stretches = _stretches(seen, distinct_pairs(comparison_pairs), last_week).checkpoint()

    compared = stretches.select(F.explode(F.array("base_file_id", "other_file_id")).alias("file_id")).distinct()
    known = values.where("value is not null").join(sent_to_records(compared), "file_id", "left_semi")
    base = stretches.join(known.select(F.col("file_id").alias("base_file_id"), "date", F.col("value").alias("base_value")), "base_file_id")
    both = base.join(known.select(F.col("file_id").alias("other_file_id"), "date", "value"), ["other_file_id", "date"])
    gap = F.col("value") - F.col("base_value")
    gaps = both.withColumn("gap", gap).groupBy(*PAIR_KEY, "week", "until", "base_file_id", "other_file_id").agg(
        F.max("date").alias("latest_date"), F.max_by("gap", "date").alias("latest_gap"),
        F.min_by(F.struct("date", "gap"), F.struct(-F.abs("gap"), "date")).alias("widest"),
    )
    weeks = F.explode(F.sequence("week", "until", F.expr("interval 7 days")))
    return gaps.select(
        weeks.alias("refresh_date"), *PAIR_KEY, "base_file_id", "other_file_id", "latest_date", "latest_gap", F.col("widest.date").alias("widest_date"), F.col("widest.gap").alias("widest_gap")
    )


def _stretches(seen: DataFrame, pairs: DataFrame, last_week: Column) -> DataFrame:
    """Weeks from ``week`` to ``until`` in which a pair's two files stay the same.

    A row for each week in which either series changes carries the other's last file
    forward. A pair has at most one row a week, however many snapshots arrive.
    """
    sides = []
    for key, column in zip(PAIR_KEY, ("base_file_id", "other_file_id"), strict=True):
        files = [F.col("file_id").alias(name) if name == column else F.lit(None).cast("bigint").alias(name) for name in ("base_file_id", "other_file_id")]
        sides.append(seen.join(pairs, seen["series_key"] == pairs[key]).select(*PAIR_KEY, "week", *files))
    changes = sides[0].unionByName(sides[1]).groupBy(*PAIR_KEY, "week").agg(*[F.max(name).alias(name) for name in ("base_file_id", "other_file_id")])
    order = Window.partitionBy(*PAIR_KEY).orderBy("week")
    carried = [F.last(name, ignorenulls=True).over(order).alias(name) for name in ("base_file_id", "other_file_id")]
    until = F.coalesce(F.date_sub(F.lead("week").over(order), 7), last_week)
    return changes.select(*PAIR_KEY, "week", until.alias("until"), *carried).where("base_file_id is not null and other_file_id is not null")
