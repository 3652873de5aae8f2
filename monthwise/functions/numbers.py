"""Numeric text and the stored decimal type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Strict decimal grammar for value text, matched ignoring case: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent, or
# inf / infinity. Spark's own cast would also take NaN, 1.5d, 1f and 0x1p3.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)\z"

# Measures are stored with six decimal places, below 10^12 in magnitude.
STORAGE_DECIMAL = DecimalType(18, 6)

_WHITE_SPACE = " \t\n\r\f\x0B"
_EDGE_WHITE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_blank(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, _EDGE_WHITE_SPACE, "")


def coerce_numeric(text: Column) -> Column:
    """Double for text matching :data:`NUMBER_PATTERN`, else null.

    Surrounding white space is ignored; ``inf`` and ``infinity`` give signed
    infinities.
    """
    clean = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.when(clean.rlike(NUMBER_PATTERN), clean.try_cast("double"))


def null_non_finite(value: Column) -> Column:
    """The value, or null when it is NaN or plus or minus infinity."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_storage_decimal(value: Column) -> Column:
    """Round a double to ``DECIMAL(18,6)``, half away from zero.

    The double is taken in its shortest decimal form, so 4.0000005 becomes
    4.000001. A magnitude of 10^12 or more raises an error; nothing is clipped.
    """
    too_large = F.raise_error(F.concat(F.lit("a measure overflows DECIMAL(18,6): "), value.cast("string")))
    return F.coalesce(value.try_cast(STORAGE_DECIMAL), F.when(value.isNotNull(), too_large.cast(STORAGE_DECIMAL)))


def fits_storage_decimal(value: Column) -> Column:
    """True unless a non-null value would overflow :data:`STORAGE_DECIMAL`."""
    return value.isNull() | value.try_cast(STORAGE_DECIMAL).isNotNull()


def rounded_mean(total: Column, count: Column, kind: DecimalType) -> Column:
    """The mean of decimals from their exact sum, rounded once to ``kind``, half away from zero; null for no values."""
    unit = 10**kind.scale
    steps = F.abs(total * unit).cast("decimal(38,0)")
    rounded = F.call_function("div", 2 * steps + count, F.nullif(2 * count, F.lit(0))).cast("decimal(20,0)")
    return (F.signum(total).cast("int") * rounded / unit).cast(kind)
