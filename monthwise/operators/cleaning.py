"""From raw records to clean monthly observations.

Only records whose period is a month survive, then only those whose value is
a number; infinity counts as a number and is kept. Rows are labelled with
their series' metadata by an exact-key join to the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import clean_period_text, coerce_numeric, period_to_date

REGISTRY_FIELDS = ("series_id", "series_name", "unit", "source")


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` with the columns ``names`` computed once a row, however many later filters and columns use them.

    Spark copies an expression into the filters that use it, so a long one, such as
    parsing, would run several times a row. It doesn't copy through ``explode``.
    """
    together = F.explode(F.array(F.struct(*names))).alias("_once")
    fixed = rows.select(*[name for name in rows.columns if name not in names], together)
    return fixed.select(*[F.col(f"_once.{name}").alias(name) if name in names else F.col(name) for name in rows.columns])


def with_period_text(records: DataFrame) -> DataFrame:
    """file_id, record_no and the normalised period text of each record."""
    return records.select("file_id", "record_no", clean_period_text(F.col("cell_1")).alias("period_clean"))


def parse_records(records: DataFrame) -> DataFrame:
    """Records with ``date`` from the period and ``number`` from the value text."""
    parsed = records.withColumns({"date": period_to_date(F.col("period")), "number": coerce_numeric(F.col("value"))})
    return computed_once(parsed, "date", "number")


def keep_monthly_rows(records: DataFrame) -> DataFrame:
    """Records whose period is a month, the value still text.

    Expects ``series_key, file_id, record_no, period, value``; returns
    ``series_key, file_id, record_no, date, value_text``.
    """
    dated = records.select("series_key", "file_id", "record_no", period_to_date(F.col("period")).alias("date"), F.col("value").alias("value_text"))
    return computed_once(dated, "date").where(F.col("date").isNotNull())


def keep_numeric_rows(monthly: DataFrame) -> DataFrame:
    """Monthly rows whose value text is a number; ``value`` becomes a double."""
    numbers = monthly.select("series_key", "file_id", "record_no", "date", coerce_numeric(F.col("value_text")).alias("value"))
    return computed_once(numbers, "value").where(F.col("value").isNotNull())


def drop_reason(records: DataFrame) -> DataFrame:
    """Records from the data start on with why cleaning drops them, or null if kept.

    'period' when the period is not a month, else 'value' when the value is
    not a number.
    """
    parsed = parse_records(records)
    return parsed.withColumn(
        "reason",
        F.when(F.col("date").isNull(), F.lit("period")).when(F.col("number").isNull(), F.lit("value")),
    )


def attach_metadata(rows: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Rows of registered series labelled with id, name, unit and source.

    An inner join on the exact key: unregistered series drop out and the
    catalog's text is copied byte for byte. The registry has one row per
    series; AQE broadcasts it when its measured size allows.
    """
    registry = series_catalog.select("series_key", *REGISTRY_FIELDS)
    return rows.join(registry, "series_key", "inner")
