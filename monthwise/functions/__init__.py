"""Column expressions used by the cleaning and loading steps.

Each function takes and returns a :class:`pyspark.sql.Column`, built only from
Spark's built-in functions so that it stays inside whole-stage code
generation.
"""

from monthwise.functions.dates import calendar_columns, coerce_date
from monthwise.functions.names import snapshot_key, snapshot_stamp, snapshot_ts
from monthwise.functions.numbers import (
    NUMBER_PATTERN,
    STORAGE_DECIMAL,
    coerce_numeric,
    fits_storage_decimal,
    null_non_finite,
    rounded_mean,
    strip_blank,
    to_storage_decimal,
)
from monthwise.functions.periods import MONTH_ABBREVIATIONS, clean_period_text, long_date, period_to_date

__all__ = [
    "MONTH_ABBREVIATIONS",
    "NUMBER_PATTERN",
    "STORAGE_DECIMAL",
    "calendar_columns",
    "clean_period_text",
    "coerce_date",
    "coerce_numeric",
    "fits_storage_decimal",
    "long_date",
    "null_non_finite",
    "period_to_date",
    "rounded_mean",
    "snapshot_key",
    "snapshot_stamp",
    "snapshot_ts",
    "strip_blank",
    "to_storage_decimal",
]
