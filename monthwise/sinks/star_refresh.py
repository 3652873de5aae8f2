"""Bring a stored star up to date by writing only what changed.

The fact is stored by year. A refresh compares the new star with the stored rows and
replaces only the years that differ; a dimension is replaced only if it differs. The
comparison always reads what the tables hold, so a refresh that was stopped part way
is completed by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.errors import StarNotLoadedError
from monthwise.operators.star import fact_changes
from monthwise.sinks import fact_layout, star_store

FACT = "fact_series_values"
CHANGE_LOG = "series_key string, date_id date, change string, old_value decimal(18,6), new_value decimal(18,6)"


def refresh_star(spark: SparkSession, kept: DataFrame, target: str) -> DataFrame:
    """Turn the star under ``target`` into the one built from ``kept``; returns the log of changed values.

    ``kept`` is the long dataset restricted to keyed lines. If the new star fails a
    check, the job fails and the tables stay as they were. The log is written to a
    folder of its own under ``<target>-changes`` before any table is touched. A fact
    that is not stored by year yet is written anew as a whole.
    """
    checked = star_store.check_star(spark, kept)
    if not checked.clean:
        raise StarNotLoadedError(target, star_store.LoadOutcome(checked.counts, checked.overflow, False).refusal())
    star_store.create_star_tables(spark, target)
    stored, new = star_store.stored_star(spark, target), checked.staged
    changes = fact_changes(stored.fact_series_values, new.fact_series_values).checkpoint()
    refresh_id = uuid.uuid4().hex
    log = f"{target.rstrip('/')}-changes/{refresh_id}"
    changes.where("change is not null").select("series_key", "date_id", "change", "old_value", "new_value").write.parquet(log)

    stale = [name for name in ("dim_series", "dim_date") if _differ(stored.tables()[name], new.tables()[name])]
    years = [row.year for row in changes.select(F.year("date_id").alias("year")).distinct().collect()]
    if stale or years:
        star_store.write_load_record(spark, target, refresh_id, "loading", {})
        for name in stale:
            new.tables()[name].write.mode("overwrite").parquet(star_store.table_path(target, name))
        path = star_store.table_path(target, FACT)
        if fact_layout.is_laid_out(spark, path):
            fact_layout.replace_years(new.fact_series_values, path, years)
        else:
            fact_layout.write_fact_layout(new.fact_series_values, path)
    star_store.write_load_record(spark, target, refresh_id, "loaded", {name: checked.counts[name]["row_count"] for name in star_store.LOAD_ORDER})
    return spark.read.schema(CHANGE_LOG).parquet(log)


def _differ(stored: DataFrame, new: DataFrame) -> bool:
    return not (stored.exceptAll(new).isEmpty() and new.exceptAll(stored).isEmpty())
