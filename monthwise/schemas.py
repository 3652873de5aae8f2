"""Explicit schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from monthwise.functions.numbers import STORAGE_DECIMAL


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, nullable) for name, kind, nullable in fields])


# Registry of series to process.
SERIES_CATALOG = _struct(
    ("series_key", StringType(), True),
    ("series_id", StringType(), True),
    ("series_name", StringType(), True),
    ("unit", StringType(), True),
    ("source", StringType(), True),
    ("file_prefix", StringType(), True),
    ("source_url", StringType(), True),
    ("added_at", TimestampNTZType(), True),
)

# Listing of the landing folder.
LANDED_FILES = _struct(
    ("file_id", LongType(), True),
    ("path", StringType(), True),
    ("file_name", StringType(), True),
    ("size_bytes", LongType(), True),
    ("modified_at", TimestampNTZType(), True),
)

# CSV records of each landed file, quoting resolved, cells as text.
FILE_RECORDS = _struct(
    ("file_id", LongType(), True),
    ("record_no", IntegerType(), True),
    ("cell_1", StringType(), True),
    ("cell_2", StringType(), True),
    ("cell_3", StringType(), True),
)

# Download attempts of the extract runs.
FETCH_ATTEMPTS = _struct(
    ("attempt_id", LongType(), True),
    ("run_stamp", StringType(), True),
    ("series_key", StringType(), True),
    ("requested_at", TimestampNTZType(), True),
    ("status_code", IntegerType(), True),
    ("bytes_received", LongType(), True),
    ("error_text", StringType(), True),
    ("file_id", LongType(), True),
)

# The nine fields of the long dataset, in file order.
LONG_FIELDS = (
    "date",
    "series_id",
    "series_key",
    "series_name",
    "value",
    "unit",
    "source",
    "yoy_change",
    "rolling_3m",
)

# Long dataset lines as text, with their place in the dataset.
LONG_EXTRACT = _struct(
    ("part_file", StringType(), True),
    ("line_no", LongType(), True),
    *[(name, StringType(), True) for name in LONG_FIELDS],
)

# Typed long dataset.
LONG_DATASET = _struct(
    ("date", DateType(), True),
    ("series_id", StringType(), True),
    ("series_key", StringType(), True),
    ("series_name", StringType(), True),
    ("value", DoubleType(), True),
    ("unit", StringType(), True),
    ("source", StringType(), True),
    ("yoy_change", DoubleType(), True),
    ("rolling_3m", DoubleType(), True),
)

# Pairs of series to set side by side; base plays inflation, other plays wages.
COMPARISON_PAIRS = _struct(
    ("pair_id", LongType(), True),
    ("base_key", StringType(), True),
    ("other_key", StringType(), True),
    ("label", StringType(), True),
)

# Raw snapshot CSV read as three text cells; a filled third cell marks a too-wide file.
RAW_CSV = _struct(
    ("cell_1", StringType(), True),
    ("cell_2", StringType(), True),
    ("cell_3", StringType(), True),
)

DIM_SERIES = _struct(
    ("series_key", StringType(), True),
    ("series_id", StringType(), True),
    ("series_name", StringType(), True),
    ("unit", StringType(), True),
    ("source", StringType(), True),
)

DIM_DATE = _struct(
    ("date_id", DateType(), True),
    ("year", IntegerType(), True),
    ("month", IntegerType(), True),
    ("day", IntegerType(), True),
    ("is_month_start", BooleanType(), True),
)

FACT_SERIES_VALUES = _struct(
    ("series_key", StringType(), True),
    ("date_id", DateType(), True),
    ("value", STORAGE_DECIMAL, True),
    ("yoy_change", STORAGE_DECIMAL, True),
    ("rolling_3m", STORAGE_DECIMAL, True),
)

# Key columns of the star tables, and the columns that must be filled.
STAR_KEYS = {
    "dim_series": ("series_key",),
    "dim_date": ("date_id",),
    "fact_series_values": ("series_key", "date_id"),
}
STAR_REQUIRED = {
    "dim_series": ("series_key", "series_id", "series_name"),
    "dim_date": ("date_id", "year", "month", "day", "is_month_start"),
    "fact_series_values": ("series_key", "date_id"),
}
STAR_SCHEMAS = {
    "dim_series": DIM_SERIES,
    "dim_date": DIM_DATE,
    "fact_series_values": FACT_SERIES_VALUES,
}

TABLE_SCHEMAS = {
    "series_catalog": SERIES_CATALOG,
    "landed_files": LANDED_FILES,
    "file_records": FILE_RECORDS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "long_extract": LONG_EXTRACT,
    "comparison_pairs": COMPARISON_PAIRS,
}
