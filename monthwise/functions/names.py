"""Snapshot file names: ``<series_key>_<yyyyMMdd_HHmmss>.csv``.

The stamp is the start time of the extract run that delivered the file.
Copies (``… (1).csv``), partial uploads (``.csv.part``) and upper-case
``.CSV`` names do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_NAME_PATTERN = r"^(.+)_([0-9]{8}_[0-9]{6})\.csv\z"


def snapshot_stamp(file_name: Column) -> Column:
    """The run stamp text of a snapshot name, or null."""
    return F.when(file_name.rlike(SNAPSHOT_NAME_PATTERN), F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, 2))


def snapshot_ts(file_name: Column) -> Column:
    """The run stamp as a timestamp without time zone; null if not a valid time.

    Built from its digits, so no session time zone or daylight-saving gap
    can shift it.
    """
    stamp = snapshot_stamp(file_name)

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    time = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2))
    # Spark takes second 60 as the next minute, which no clock shows.
    return F.when(part(14, 2) < 60, time)


def snapshot_key(file_name: Column) -> Column:
    """The series key of a snapshot name, byte for byte; null unless the stamp is valid."""
    key = F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, 1)
    return F.when(snapshot_ts(file_name).isNotNull(), key)
