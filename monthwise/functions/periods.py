"""Period labels of statistics-office CSV files, such as ``2010 JAN``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Any run of white space: space, tab, line feed, carriage return, form feed, vertical tab.
_WHITE_SPACE_RUN = r"[ \t\n\r\f\x0B]+"

_MONTHLY_LABEL = r"^[0-9]{4} [A-Za-z]{3}\z"


def _month_number(abbreviation: Column) -> Column:
    """1 to 12 for an upper-case month abbreviation, else null."""
    pairs = [x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(i))]
    return F.create_map(*pairs)[abbreviation]


def clean_period_text(period: Column) -> Column:
    """Collapse every white-space run to one space and strip both ends.

    Case and other characters are kept; null stays null and an all-blank cell
    becomes the empty string.
    """
    return F.trim(F.regexp_replace(period, _WHITE_SPACE_RUN, " "))


def period_to_date(period: Column) -> Column:
    """First day of the month for a monthly label such as ``2010 jan``.

    Only four digits, one space and a month abbreviation (any case) parse, after
    :func:`clean_period_text`. Annual (``2010``), quarterly (``2010 Q1``), long
    month names, ISO dates and anything else give null, so annual rows never
    turn into January rows.
    """
    clean = clean_period_text(period)
    year = F.substring(clean, 1, 4)
    month = _month_number(F.upper(F.substring(clean, 6, 3)))
    return F.when(
        clean.rlike(_MONTHLY_LABEL) & month.isNotNull() & (year != "0000"),
        F.make_date(year.cast("int"), month, F.lit(1)),
    )


# English month names, January to December.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def long_date(text: Column) -> Column:
    """The date of a text such as ``5 February 2025``, the month in any letter case; anything else gives null."""
    parts = F.split(text, " ")
    month = F.array_position(F.array(*[F.lit(name.upper()) for name in MONTH_NAMES]), F.upper(F.get(parts, F.lit(1))))
    day = F.concat_ws("-", F.get(parts, F.lit(2)), month, F.get(parts, F.lit(0)))
    return F.when(text.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}\z") & (month > 0), F.try_to_date(day, "yyyy-M-d"))
