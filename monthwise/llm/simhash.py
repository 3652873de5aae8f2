"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on some of their bit blocks. Each
combination of agreeing blocks names a shard. A shard's distinct fingerprints
form a BK-tree, which is searched in the task that holds the shard: trees are
reached by a shuffle, since their size grows with the corpus and so must not be
broadcast. A shard too large for one task is cut into parts, and every two parts
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.bk_tree import BKForest, lowest_reachable
from monthwise.llm.components import connected_components
from monthwise.llm.rows import content_key, free_names
from monthwise.llm.texts import LOWER, UNSPACED, Block, text_blocks, words_of
from monthwise.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PART_SIZE = 1000
_PAIRS_AT_ONCE = 4_000_000


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` of every document.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Null and empty texts
    have fingerprint 0. Null ids are passed over as component ids, unless a
    component has no other.
    """
    prints = _fingerprints(docs, shingle_words, id_column, text_column)
    groups = _groups(prints, max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("best.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that share id and text, one stays.
    """
    groups = _groups(_fingerprints(docs, shingle_words, id_column, text_column), max_bits)
    keys = free_names(docs, "row_key", "row_check")
    best = groups.select(F.col("best.key").alias(keys[0]), F.col("best.check").alias(keys[1])).distinct()
    keyed = docs.withColumns(dict(zip(keys, content_key(docs[id_column], docs[text_column]), strict=True)))
    return keyed.join(best, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def _fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """Id, content key and fingerprint of every document, written once."""
    ensure_checkpoint_dir(docs.sparkSession)
    key, check = content_key(docs[id_column], docs[text_column])
    rows = docs.select(docs[id_column].alias("doc_id"), key.alias("key"), check.alias("check"), docs[text_column].alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                own = batch.slice(block.first, len(block))
                prints = pa.array(block_fingerprints(block, shingle_words).view(np.int64))
                yield pa.RecordBatch.from_arrays([*own.columns[:3], prints], ["doc_id", "key", "check", "fingerprint"])

    return rows.mapInArrow(mark, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, key bigint, check int, fingerprint bigint").checkpoint()


def block_fingerprints(block: Block, shingle_words: int) -> np.ndarray:
    """A bit is set if it is set in over half of the hashes of a text's shingles."""
    data = LOWER[block.data]
    words = words_of(data, block.starts, UNSPACED)
    inside = UNSPACED[data]
    spaced = np.where(inside, data, 0x20)[inside | np.append(False, inside[:-1])].tobytes()
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    shingles = np.where(words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0)
    filled = np.flatnonzero(shingles)
    result = np.zeros(len(block), np.uint64)
    if not len(filled):
        return result
    first = np.cumsum(shingles) - shingles
    head = np.repeat(words.first[:-1] - first, shingles) + np.arange(int(shingles.sum()))
    tail = np.minimum(head + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(spaced[a:b], SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist(), strict=True)], np.uint64)
    half = shingles[filled] // 2
    for bit in np.arange(64, dtype=np.uint64):
        set_bits = np.add.reduceat((hashes >> bit) & np.uint64(1), first[filled]).astype(np.int64)
        result[filled] |= (set_bits > half).astype(np.uint64) << bit
    return result


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct fingerprint, the best document of its group: smallest id, then content key."""
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "check")
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("best"))
    roots = connected_components(_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    best = rooted.groupBy("root").agg(F.min("best").alias("best"))
    return rooted.select("fingerprint", "root").join(best, "root").select("fingerprint", "best")


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Enough links within ``max_bits`` to connect every group of fingerprints."""
    shards = distinct.select("fingerprint", F.explode(_shard_keys(max_bits)).alias("shard"))
    sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART_SIZE).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = shards.join(sizes, "shard").withColumn("parts", parts).withColumn("part", part)
    meeting = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("a"), F.greatest("part", other).alias("b")))
    lists = placed.select("shard", "fingerprint", F.explode(meeting).alias("meeting")).groupBy("shard", "meeting").agg(F.collect_list("fingerprint").alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            pairs = np.cumsum(sizes.astype(np.int64) ** 2)
            low = 0
            while low < len(sizes):
                high = max(low + 1, int(np.searchsorted(pairs, (pairs[low - 1] if low else 0) + _PAIRS_AT_ONCE, "right")))
                values = lists.slice(low, high - low).flatten().to_numpy()
                left, right = BKForest(values, np.repeat(np.arange(high - low), sizes[low:high])).neighbours(max_bits)
                lowest = lowest_reachable(len(values), left, right)
                moved = np.flatnonzero(lowest != np.arange(len(values)))
                yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[lowest[moved]])], ["a", "b"])
                low = high

    return lists.select("members").mapInArrow(search, "a bigint, b bigint")


def _shard_keys(max_bits: int) -> F.Column:
    """Keys of the shards of a fingerprint: two fingerprints in reach share at least one.

    The bits are cut into ``max_bits + 2`` blocks, of which two in reach agree on
    at least two; a key is the value of two blocks.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, pair in enumerate(combinations(masks, 2)):
        mask = np.array([pair[0] | pair[1]], np.uint64).view(np.int64)[0]
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(int(mask))).alias("bits")))
    return F.array(*keys)
