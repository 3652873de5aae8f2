"""Dates of the long dataset and their calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day, with optional seconds, fraction and zone.
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"

# yyyy-MM-dd, optionally followed by a space or 'T' and a time that is ignored.
_ISO_DATE = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]{_TIME})?\z"


def coerce_date(text: Column) -> Column:
    """Date for a valid ``yyyy-MM-dd`` text, dropping any time part; else null.

    Impossible dates (``2021-02-30``), other layouts (``01/03/2021``,
    ``2021-03``) and bare years give null. Spark's plain date cast would read
    ``2020`` as 2020-01-01, which must not happen here.
    """
    day = F.regexp_extract(text, _ISO_DATE, 1)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def calendar_columns(date: Column) -> list[Column]:
    """year, month, day and is_month_start of a date, as typed columns."""
    return [
        F.year(date).cast("int").alias("year"),
        F.month(date).cast("int").alias("month"),
        F.dayofmonth(date).cast("int").alias("day"),
        (F.dayofmonth(date) == 1).alias("is_month_start"),
    ]
