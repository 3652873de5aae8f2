"""Cut a corpus into contiguous shards of nearly equal size in bytes.

Rows are put in the order of their ids. Each partition's total gives the number
of bytes before it, and a running sum inside the partition places every row. The
byte range is cut at equal targets, and a row goes where its middle byte falls,
so a shard is off its target by at most half a row at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.rows import content_key, free_names
from monthwise.sources.storage import ensure_checkpoint_dir

ROW_OVERHEAD_BYTES = 16


def assign_shards(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards are numbered from 0 in the order of ids, nulls first, and rows of equal
    id by their text's hash. ``slot`` is the row's place in its shard, without
    gaps. A null text has no bytes. Repeated rows each get a slot of their own. A
    row longer than a shard's target can leave a neighbouring shard empty.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), *_named_key(docs[id_column], docs[text_column]))
    return _placed(rows, n_shards).drop("row_key", "row_check")


def shard_documents(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the columns ``shard`` and ``slot``.

    Where ``docs`` has columns of these names, the new ones get a trailing ``_``.
    Only keys and sizes are sorted; the texts are shuffled once, to meet their slot.
    """
    key, check, shard, slot = free_names(docs, "row_key", "row_check", "shard", "slot")
    columns = [docs[name] for name in docs.columns]
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), *_named_key(*columns))
    places = _placed(rows, n_shards).select(F.col("row_key").alias(key), F.col("row_check").alias(check), F.col("shard").alias(shard), F.col("slot").alias(slot))
    keyed = docs.withColumns(dict(zip((key, check), content_key(*columns), strict=True))).dropDuplicates([key, check])
    return keyed.join(places, [key, check]).select(*docs.columns, shard, slot)


def _named_key(*columns):
    key, check = content_key(*columns)
    return key.alias("row_key"), check.alias("row_check")


def _placed(rows: DataFrame, n_shards: int) -> DataFrame:
    ensure_checkpoint_dir(rows.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = rows.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "row_key", "row_check")
    order = ["doc_id", "row_key", "row_check"]
    ranged = sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"),
    )
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({"bytes_here": F.sum("size").over(running), "rows_here": F.count(F.lit(1)).over(running)}).join(before, "part")
    middle = F.col("bytes_before") + F.col("bytes_here") - F.col("size") / 2
    placed = summed.select(
        *sized.columns, (F.col("rows_before") + F.col("rows_here")).alias("place"),
        F.least(F.floor(middle / F.col("all_bytes") * n_shards), F.lit(n_shards - 1)).cast("int").alias("shard"),
    ).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(firsts, "shard").select(*sized.columns, "shard", (F.col("place") - F.col("first_place")).alias("slot"))
