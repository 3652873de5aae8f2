"""Delivering the star to a relational database over JDBC.

Each table is replaced by truncating it and inserting the new rows, so the
table definitions (types, keys, grants) made by the database owner stay.
A table that does not exist yet is created with the database dialect's
types for the star's schema. Truncating a dimension also empties the fact
that refers to it, as databases demand.
Dimensions go first. Rows go out from every partition in parallel, in
batches, on ``numPartitions`` connections at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators.star import Star
from monthwise.schemas import STAR_SCHEMAS
from monthwise.sinks.star_store import LOAD_ORDER


def write_star_jdbc(star: Star, url: str, properties: dict[str, str], connections: int = 8) -> None:
    """Truncate then insert each star table, dimensions first."""
    for name in LOAD_ORDER:
        table = star.tables()[name]
        (
            table.write.mode("overwrite")
            .option("truncate", True)
            .option("cascadeTruncate", True)
            .option("batchsize", 10_000)
            .option("numPartitions", connections)
            .jdbc(url, name, properties=properties)
        )


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str]) -> DataFrame:
    """One star table read back, cast to its declared schema."""
    raw = spark.read.jdbc(url, name, properties=properties)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS[name].fields])
