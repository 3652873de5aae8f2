"""Tables rewritten by each micro-batch, kept as numbered versions.

A batch writes its whole result to ``<root>/batch=<id>``; a replay of the
same batch after a restart overwrites that folder with the same rows.
Readers take the highest version whose write finished (it has a
``_SUCCESS`` marker), so a batch stopped part way is never read, and the
version before it stays whole for the replay to start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the finished versions under ``root``, ascending."""
    path, fs = _file_system(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            marker = status.getPath().suffix(f"/{SUCCESS_MARKER}")
            if fs.exists(marker):
                found.append(int(name[len("batch="):]))
    return sorted(found)


def write_version(frame: DataFrame, root: str, batch_id: int) -> None:
    """Write ``frame`` as version ``batch_id``, replacing an unfinished or earlier write of it."""
    frame.write.mode("overwrite").parquet(version_path(root, batch_id))


def read_latest(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest finished version (below ``before`` when given); empty when there is none."""
    versions = [v for v in finished_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))
