"""The long dataset: one CSV line per series and month, with a header.

Lines are identified by ``part_file`` (the CSV part) and ``line_no`` (line
in that part, the header being line 1); line order is part_file, then
line_no. Fields are text until typed: only an empty field is missing, so
``NA``, ``null`` and ``nan`` stay text and ``NA`` is a valid key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from monthwise.schemas import LONG_FIELDS


def scan_long_lines(lines: DataFrame) -> DataFrame:
    """Long dataset lines with empty fields as null, selected by name."""
    return lines.select(
        "part_file",
        "line_no",
        *[F.when(F.col(name) != "", F.col(name)).alias(name) for name in LONG_FIELDS],
    )


def read_long_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of long-dataset CSV parts by header name, all as text.

    The header is read first and names the columns, so their order in the file
    does not matter; all parts must share one header. ``multiLine`` keeps each part in
    one task, so quoted names may hold line breaks and the scan ordinal gives
    the record order within a part; ``line_no`` counts records from 2, the
    header being line 1. Fails when the dataset is absent.
    """
    try:
        header = spark.read.option("header", True).csv(path).columns
        raw = (
            spark.read.schema(StructType([StructField(name, StringType()) for name in header]))
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"long dataset not found at {path}") from error
    ordered = raw.select(
        F.col("_metadata.file_name").alias("part_file"),
        F.monotonically_increasing_id().alias("ordinal"),
        *LONG_FIELDS,
    )
    part = Window.partitionBy("part_file")
    lines = ordered.select(
        "part_file",
        (F.col("ordinal") - F.min("ordinal").over(part) + 2).alias("line_no"),
        *LONG_FIELDS,
    )
    return scan_long_lines(lines)
