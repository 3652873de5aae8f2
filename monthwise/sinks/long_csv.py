"""Writing the long dataset as CSV parts that read back unchanged.

Every field is turned into text before the write so the file format is
fixed by this module rather than by writer defaults: dates as yyyy-MM-dd,
doubles in Spark's shortest round-trip form, infinities as ``inf`` and
``-inf``, missing values as empty fields. Quotes inside a field are doubled,
so names holding commas, quotes or line breaks survive, and white space at
either end of a field is kept (the writer would trim it by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from monthwise.functions import coerce_date, coerce_numeric
from monthwise.schemas import LONG_DATASET, LONG_FIELDS

# Write order of the long dataset lines.
LINE_ORDER = ("series_key", "date", "record_no")


def _as_text(column: str, kind) -> Column:
    value = F.col(column)
    if isinstance(kind, DoubleType):
        return (
            F.when(value == F.lit(float("inf")), F.lit("inf"))
            .when(value == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(value.cast("string"))
            .alias(column)
        )
    if isinstance(kind, DateType):
        return F.date_format(value, "yyyy-MM-dd").alias(column)
    return value.cast("string").alias(column)


def write_long_csv(long_rows: DataFrame, path: str, order: tuple[str, ...] = LINE_ORDER) -> None:
    """Replace the dataset at ``path`` with ``long_rows`` as CSV parts with a header.

    Rows are range-partitioned and sorted on ``order``, so part files in name
    order hold the lines in that order and a large series spreads over many
    parts. ``order`` columns outside the nine fields are used only to sort.
    """
    kinds = {f.name: f.dataType for f in LONG_DATASET.fields}
    text = long_rows.orderBy(*order).select(*[_as_text(name, kinds[name]) for name in LONG_FIELDS])
    (
        text.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def type_long_lines(lines: DataFrame) -> DataFrame:
    """Scanned long dataset text typed back to the dataset schema, in line order."""
    return lines.orderBy("part_file", "line_no").select(*typed_fields())


def typed_fields() -> list[Column]:
    """The nine fields of a long dataset line, from text to the dataset's types."""
    typed = []
    for field in LONG_DATASET.fields:
        if isinstance(field.dataType, DoubleType):
            typed.append(coerce_numeric(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, DateType):
            typed.append(coerce_date(F.col(field.name)).alias(field.name))
        else:
            typed.append(F.col(field.name))
    return typed
