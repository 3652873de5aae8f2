"""The star schema on storage: validate everything, then replace the tables.

A load builds the three tables from the kept long lines, cuts their lineage
with a reliable checkpoint so that the checks and the write read the same
rows without building them twice, and counts violations. Only when every
count is zero and no measure overflows the stored decimal type are the
tables written, dimensions first, each replacing the earlier contents of its
folder. When the load is refused nothing is written and the tables keep
what they held.

A load stopped part way may leave any mix of old, new and half-written
folders. Readers therefore trust a star only through its load record: the
record is set to ``loading`` before the first table is replaced and to
``loaded`` after the last one, so a stopped load is visible, and running the
same load again replaces every table and leaves the same rows as one clean
run.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from monthwise.errors import StarNotLoadedError
from monthwise.operators import quality, star
from monthwise.schemas import STAR_SCHEMAS
from monthwise.sinks.fact_layout import write_fact_layout
from monthwise.sources.storage import ensure_checkpoint_dir

# Dimensions go first, so a fact is never published before the rows it references.
LOAD_ORDER = ("dim_series", "dim_date", "fact_series_values")

LOAD_RECORD = "_load"

LOAD_REPORT = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("violations", LongType(), False),
        StructField("written", BooleanType(), False),
    ]
)

_RECORD_SCHEMA = StructType(
    [
        StructField("load_id", StringType(), False),
        StructField("state", StringType(), False),
        StructField("table_name", StringType(), True),
        StructField("rows_written", LongType(), True),
        StructField("recorded_at", StringType(), False),
    ]
)


@dataclass(frozen=True)
class CheckedStar:
    """The three tables checkpointed, with their counts and the overflow test."""

    staged: star.Star
    counts: dict[str, dict[str, int]]
    overflow: bool

    @property
    def clean(self) -> bool:
        return not self.overflow and all(c["violations"] == 0 for c in self.counts.values())


@dataclass(frozen=True)
class LoadOutcome:
    """Counts per table and whether the load wrote the tables."""

    counts: dict[str, dict[str, int]]
    overflow: bool
    written: bool

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, self.counts[name]["row_count"], self.counts[name]["violations"], self.written)
            for name in LOAD_ORDER
        ]
        return spark.createDataFrame(rows, LOAD_REPORT)

    def refusal(self) -> str:
        """Why the load was refused, or an empty text when it was written."""
        if self.written:
            return ""
        reasons = [f"{n} has {c['violations']} violations" for n, c in self.counts.items() if c["violations"]]
        if self.overflow:
            reasons.append("a measure overflows DECIMAL(18,6)")
        return "refused: " + "; ".join(reasons)

    def rows_written(self, name: str) -> int:
        return self.counts[name]["row_count"] if self.written else 0


def table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def write_load_record(spark: SparkSession, target: str, load_id: str, state: str, counts: dict[str, int]) -> None:
    """Replace the load record under ``target`` with ``state`` and the rows written per table."""
    now = datetime.datetime.now(datetime.timezone.utc).isoformat()
    rows = [(load_id, state, name, counts.get(name), now) for name in LOAD_ORDER]
    record = spark.createDataFrame(rows, _RECORD_SCHEMA).coalesce(1)
    record.write.mode("overwrite").json(table_path(target, LOAD_RECORD))


def check_star(spark: SparkSession, kept: DataFrame) -> CheckedStar:
    """Build the star from ``kept``, checkpoint it and count its violations.

    ``kept`` is the long dataset restricted to keyed lines
    (:func:`monthwise.operators.star.keep_keyed_rows`). The overflow test
    runs first, because building the fact casts to the stored decimal type
    and an overflow would fail that cast; a refused star still gets its
    counts, built with overflowing measures as null. The checkpoint goes to
    the reliable checkpoint folder, so the checks and the later write read
    the same rows and a lost executor does not rebuild the star.
    """
    ensure_checkpoint_dir(spark)
    overflow = not star.overflowing_rows(kept).isEmpty()
    built = star.build_star(kept, strict=not overflow)
    staged = star.Star(*(table.checkpoint(eager=True) for table in built.tables().values()))
    return CheckedStar(staged, quality.violation_counts(spark, staged), overflow)


def load_star(spark: SparkSession, kept: DataFrame, target: str, by_year: bool = False) -> LoadOutcome:
    """Build, check and, when every check passes, write the star under ``target``.

    Each table replaces its folder's earlier contents, dimensions first.
    A refused load writes nothing. With ``by_year`` the fact is partitioned by year,
    so that later refreshes can replace single years.
    """
    checked = check_star(spark, kept)
    if checked.clean:
        load_id = uuid.uuid4().hex
        write_load_record(spark, target, load_id, "loading", {})
        for name in LOAD_ORDER:
            if by_year and name == "fact_series_values":
                write_fact_layout(checked.staged.fact_series_values, table_path(target, name))
            else:
                checked.staged.tables()[name].write.mode("overwrite").parquet(table_path(target, name))
        write_load_record(spark, target, load_id, "loaded", {n: checked.counts[n]["row_count"] for n in LOAD_ORDER})
    return LoadOutcome(checked.counts, checked.overflow, checked.clean)


def load_state(spark: SparkSession, target: str) -> str | None:
    """``loaded``, ``loading`` (a stopped load) or None when nothing was loaded."""
    try:
        states = spark.read.schema(_RECORD_SCHEMA).json(table_path(target, LOAD_RECORD)).select("state").distinct().collect()
    except AnalysisException:
        return None
    if len(states) != 1:
        return None
    return states[0].state


def read_star(spark: SparkSession, target: str) -> star.Star:
    """The loaded star under ``target``, each table with its declared schema.

    Refuses a folder whose last load did not finish.
    """
    state = load_state(spark, target)
    if state != "loaded":
        raise StarNotLoadedError(target, state)
    return stored_star(spark, target)


def stored_star(spark: SparkSession, target: str) -> star.Star:
    """What the three tables under ``target`` hold, whether or not their load finished."""
    tables = [spark.read.schema(STAR_SCHEMAS[name]).parquet(table_path(target, name)).select(*STAR_SCHEMAS[name].names) for name in LOAD_ORDER]
    return star.Star(*tables)


def written_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows written per table by the last finished load under ``target``."""
    record = spark.read.schema(_RECORD_SCHEMA).json(table_path(target, LOAD_RECORD))
    return record.where(F.col("state") == "loaded").select("table_name", "rows_written")


def create_star_tables(spark: SparkSession, target: str) -> list[str]:
    """Create each star table under ``target`` that does not exist yet, empty and typed.

    Existing tables are left as they are, so this is safe before every load.
    Returns the names of the tables it created. The schemas carry no
    constraints: keys and required columns are checked by every load
    (:func:`check_star`) before anything is written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    created = []
    for name in LOAD_ORDER:
        path = jvm.org.apache.hadoop.fs.Path(table_path(target, name))
        if not path.getFileSystem(conf).exists(path):
            spark.createDataFrame([], STAR_SCHEMAS[name]).write.parquet(table_path(target, name))
            created.append(name)
    return created


def describe_tables(spark: SparkSession, target: str) -> DataFrame:
    """The columns of each table under ``target`` as stored, with the table's number of rows."""
    rows = []
    for name in LOAD_ORDER:
        table = spark.read.parquet(table_path(target, name))
        count = table.count()
        rows += [(name, place, field.name, field.dataType.simpleString(), count) for place, field in enumerate(table.schema, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, row_count bigint")
