"""A copy of the fact laid out for lookups by date or by series.

The copy is partitioned by calendar year, so a filter on year (or on a
date range that implies it) reads only those folders. Within a year the
rows are range-partitioned and sorted on (series_key, date_id), so each
file and row group covers a narrow key range and Parquet min/max
statistics let a lookup by series or date skip most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from monthwise.schemas import FACT_SERIES_VALUES

LAYOUT_COLUMNS = ("year", "series_key", "date_id", "value", "yoy_change", "rolling_3m")

FACT_LAYOUT = StructType([StructField("year", IntegerType(), True), *FACT_SERIES_VALUES.fields])


def with_year(fact: DataFrame) -> DataFrame:
    return fact.select(F.year("date_id").cast("int").alias("year"), *FACT_SERIES_VALUES.fieldNames())


def write_fact_layout(fact: DataFrame, path: str, overwrite: str = "static") -> None:
    """Replace the copy at ``path`` with ``fact``, partitioned by year and sorted.

    With ``overwrite="dynamic"``, years without rows in ``fact`` stay as they are.
    """
    laid = with_year(fact).repartitionByRange("year", "series_key", "date_id").sortWithinPartitions(
        "year", "series_key", "date_id"
    )
    laid.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("year").parquet(path)


def is_laid_out(spark: SparkSession, path: str) -> bool:
    """Whether the fact at ``path`` is partitioned by year."""
    return "year" in spark.read.schema(FACT_SERIES_VALUES).parquet(path).columns


def replace_years(fact: DataFrame, path: str, years: list[int]) -> None:
    """Make these years of the copy at ``path`` equal to ``fact``; files of other years stay.

    A year that ``fact`` no longer holds keeps its folder, without rows.
    """
    rows = fact.where(F.year("date_id").isin(years))
    write_fact_layout(rows, path, overwrite="dynamic")
    left = {row.year for row in rows.select(F.year("date_id").alias("year")).distinct().collect()}
    for year in sorted(set(years) - left):
        fact.sparkSession.createDataFrame([], FACT_SERIES_VALUES).write.mode("overwrite").parquet(f"{path}/year={year}")


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """The copy with its declared schema, columns in layout order."""
    return spark.read.schema(FACT_LAYOUT).parquet(path).select(*LAYOUT_COLUMNS)
