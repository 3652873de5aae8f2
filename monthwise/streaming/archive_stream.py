"""Archiving snapshots continuously as landed files arrive.

Each micro-batch of ``landed_files`` rows is ingested into the same archive
the batch job writes (:mod:`monthwise.sinks.archive`). The ingest skips files
already in the archive's ledger, and its records become visible only once
its ledger rows are written, so a batch replayed after a stop adds nothing
twice and loses nothing.

Only the batch's own files are looked up in ``file_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from monthwise.sinks import archive
from monthwise.sources import landing


def start(landed: DataFrame, file_records: DataFrame, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start archiving the ``landed`` stream (rows of ``landed_files``) into ``root``."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "path", "file_name", "modified_at")
        records = landing.only_records_of(files, file_records)
        archive.ingest(batch.sparkSession, archive.snapshot_files(files, records), records, root)

    return (
        landed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
