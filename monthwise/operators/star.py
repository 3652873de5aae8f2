"""From long dataset lines to the star schema: dim_series, dim_date, fact.

The load keeps lines that have a usable date and a series key, reads the
three measures as numbers (infinities become null), rounds them to the
stored decimal type, and keeps the first line in line order for each series
and date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import STORAGE_DECIMAL, calendar_columns, coerce_date, coerce_numeric, fits_storage_decimal, null_non_finite, to_storage_decimal
from monthwise.operators.cleaning import computed_once

MEASURES = ("value", "yoy_change", "rolling_3m")
SERIES_FIELDS = ("series_key", "series_id", "series_name", "unit", "source")
LINE_ORDER = ("part_file", "line_no")


def with_date_id(lines: DataFrame) -> DataFrame:
    """Scanned lines with ``date_id``, the date text as a date or null."""
    return computed_once(lines.withColumn("date_id", coerce_date(F.col("date"))), "date_id")


def keep_keyed_rows(lines: DataFrame) -> DataFrame:
    """Lines with a usable date and a non-empty series key; repeats stay."""
    return with_date_id(lines).where(F.col("date_id").isNotNull() & F.col("series_key").isNotNull())


def quarantine_long_rows(lines: DataFrame) -> DataFrame:
    """Lines the load drops, with reason 'key' (no series key) or 'date' (no usable date)."""
    dated = with_date_id(lines)
    return dated.where(F.col("date_id").isNull() | F.col("series_key").isNull()).select(
        "part_file",
        "line_no",
        "series_key",
        F.col("date").alias("date_text"),
        F.when(F.col("series_key").isNull(), F.lit("key")).otherwise(F.lit("date")).alias("reason"),
    )


def finite_measures(kept: DataFrame) -> DataFrame:
    """The three measures read by the strict number grammar, infinities as null."""
    numbers = computed_once(kept.withColumns({m: coerce_numeric(F.col(m)) for m in MEASURES}), *MEASURES)
    return numbers.select(
        *[c for c in kept.columns if c not in MEASURES],
        *[null_non_finite(F.col(m)).alias(m) for m in MEASURES],
    )


def storage_measures(kept: DataFrame, strict: bool = True) -> DataFrame:
    """The three measures as ``DECIMAL(18,6)``.

    When ``strict``, an overflow fails the job; otherwise an overflowing
    measure becomes null, which only a refused load uses for its report.
    """
    finite = finite_measures(kept)
    cast = to_storage_decimal if strict else (lambda c: c.try_cast(STORAGE_DECIMAL))
    return finite.select(
        *[c for c in finite.columns if c not in MEASURES],
        *[cast(F.col(m)).alias(m) for m in MEASURES],
    )


def overflowing_rows(kept: DataFrame) -> DataFrame:
    """Kept lines with a measure of magnitude 10^12 or more once rounded."""
    finite = finite_measures(kept)
    fits = [fits_storage_decimal(F.col(m)) for m in MEASURES]
    return finite.where(~(fits[0] & fits[1] & fits[2]))


def build_dim_series(kept: DataFrame) -> DataFrame:
    """Distinct combinations of the five metadata fields over the kept lines."""
    return kept.select(*SERIES_FIELDS).distinct()


def build_dim_date(kept: DataFrame) -> DataFrame:
    """Distinct dates that occur, with year, month, day and the month-start flag."""
    dates = kept.select("date_id").distinct()
    return dates.select("date_id", *calendar_columns(F.col("date_id")))


def first_lines(kept: DataFrame) -> DataFrame:
    """Per (series_key, date_id) the first line in line order, with line count.

    ``min_by`` on the line position aggregates map-side, so a key repeated on
    many lines is combined before the shuffle instead of gathered in one
    window partition. Returns series_key, date_id, lines, kept_part_file,
    kept_line_no and the kept line's text measures.
    """
    order = F.struct(*LINE_ORDER)
    kept_line = F.struct(*LINE_ORDER, *MEASURES)
    return kept.groupBy("series_key", "date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(kept_line, order).alias("first"),
    ).select(
        "series_key",
        "date_id",
        "lines",
        F.col("first.part_file").alias("kept_part_file"),
        F.col("first.line_no").alias("kept_line_no"),
        *[F.col(f"first.{m}").alias(m) for m in MEASURES],
    )


def dedupe_fact(kept: DataFrame, strict: bool = True) -> DataFrame:
    """One fact row per series and date, from the first line; measures as stored decimals."""
    first = first_lines(kept)
    return storage_measures(first.select("series_key", "date_id", *MEASURES), strict)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Series and dates whose fact row is not the same in both facts, with ``old_value`` and ``new_value``.

    ``change`` is 'added', 'removed' or 'revised', or null if the values are equal and
    only a derived measure differs. Two nulls are equal.
    """
    sides = [fact.select("series_key", "date_id", F.struct(*MEASURES).alias(side)) for fact, side in ((old, "old"), (new, "new"))]
    differing = sides[0].join(sides[1], ["series_key", "date_id"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old.value").eqNullSafe(F.col("new.value")), "revised")
    return differing.select("series_key", "date_id", change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def fact_conflicts(kept: DataFrame) -> DataFrame:
    """Series and dates given by two or more lines, and the line the load keeps.

    distinct_values counts distinct value texts, null counted as one value.
    """
    order = F.struct(*LINE_ORDER)
    grouped = kept.groupBy("series_key", "date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        F.min_by(order, order).alias("first"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        "series_key",
        "date_id",
        "lines",
        "distinct_values",
        F.col("first.part_file").alias("kept_part_file"),
        F.col("first.line_no").alias("kept_line_no"),
    )


@dataclass(frozen=True)
class Star:
    """The three star tables as DataFrames."""

    dim_series: DataFrame
    dim_date: DataFrame
    fact_series_values: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_series": self.dim_series,
            "dim_date": self.dim_date,
            "fact_series_values": self.fact_series_values,
        }


def build_star(kept: DataFrame, strict: bool = True) -> Star:
    """All three tables from the kept lines."""
    return Star(build_dim_series(kept), build_dim_date(kept), dedupe_fact(kept, strict))
