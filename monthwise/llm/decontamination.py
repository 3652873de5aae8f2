"""Find benchmark passages in training documents, and drop the documents that hold them.

Each task turns its documents into shards of a few megabytes and sorts the
suffixes of a shard's words. Every suffix of the benchmark is then looked up by
binary search, word by word, which gives its longest verbatim match and all
places where it occurs. Documents never leave their task, so nothing is shuffled.

The benchmark is sent to the tasks in blocks of bounded size. A benchmark beyond
one block takes one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.suffixes import leading_keys, suffix_array
from monthwise.llm.texts import ALPHANUMERIC, LOWER, covered, range_names, spread, text_blocks, words_of

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
TEST_BLOCK_BYTES = 4 << 20


@dataclass
class TestBlock:
    """The words of some benchmark items, by name; ``ends`` is where each word's item ends."""

    __test__ = False

    names: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    window: np.ndarray
    item_ids: list


@dataclass
class Hits:
    """What a shard holds of a test block: hit spans in words, and items by document."""

    n_words: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    item: np.ndarray
    matched: np.ndarray


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted distinct item
    ids), ``longest_match`` (words) and ``longest_match_at`` (word index, null
    without a match). A match shorter than ``window_words``, or than its whole item
    if that is shorter, counts as none. Null texts count as empty, items without
    words match nothing, and an item whose id is null marks words but is not listed.
    Repeated rows give repeated results.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select(
        docs[id_column].alias("doc_id"), docs[text_column].alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast("array<bigint>").alias("hit_words"), F.lit(None).cast(f"array<{item_type}>").alias("items"),
        F.lit(0).cast("bigint").alias("longest_match"), F.lit(None).cast("bigint").alias("longest_match_at"),
    )
    found = reduce(lambda df, block: df.mapInArrow(_marker(block, df), df.schema), _test_blocks(benchmark, window_words), rows)
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(F.col("hit_words")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.array_sort(F.coalesce("items", F.array().cast(f"array<{item_type}>"))).alias("items"), "longest_match", "longest_match_at",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with all their columns as they were."""
    at = docs.columns.index(text_column)

    def clean(block: TestBlock):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                masks = []
                for _, hits in _search_texts(batch.column(at), block):
                    masks.append(np.bincount(hits.text, minlength=len(hits.n_words)) == 0)
                if masks:
                    yield batch.filter(pa.array(np.concatenate(masks)))

        return keep

    return reduce(lambda df, block: df.mapInArrow(clean(block), df.schema), _test_blocks(benchmark, window_words), docs)


def _test_blocks(benchmark: DataFrame, window_words: int) -> Iterator[TestBlock]:
    """The benchmark in blocks that fit a task; at least one, which may be empty."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // TEST_BLOCK_BYTES + 1
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield _test_block(table, window_words)


def _test_block(table: pa.Table, window_words: int) -> TestBlock:
    names, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in text_blocks(table.column("text")):
        data = LOWER[block.data]
        words = words_of(data, block.starts, ALPHANUMERIC)
        names.append(range_names(data, words.starts, words.ends))
        counts.append(words.counts)
    n_words = np.concatenate(counts)
    item = np.repeat(np.arange(len(n_words)), n_words)
    return TestBlock(np.concatenate(names), np.cumsum(n_words)[item], item, np.minimum(n_words, window_words)[item], table.column("item_id").to_pylist())


def _search_texts(texts: pa.Array, tests: TestBlock) -> Iterator[tuple[int, Hits]]:
    for shard in text_blocks(texts, SHARD_BYTES):
        data = LOWER[shard.data]
        words = words_of(data, shard.starts, ALPHANUMERIC)
        yield shard.first, _search(range_names(data, words.starts, words.ends), words.first, tests)


def _search(names: np.ndarray, first: np.ndarray, tests: TestBlock) -> Hits:
    """Look up every suffix of the tests in the suffix array of a shard."""
    n_words = np.diff(first)
    none = np.zeros(0, np.int64)
    if not len(names) or not len(tests.names):
        return Hits(n_words, first, none, none, none, none, none)
    known, codes = np.unique(names, return_inverse=True)
    codes = codes + 1
    at = np.minimum(np.searchsorted(known, tests.names), len(known) - 1)
    wanted = np.where(known[at] == tests.names, at + 1, 0)
    text = np.repeat(np.arange(len(n_words)), n_words)
    ends = first[1:][text]
    keys, depth = leading_keys(codes, ends)
    order = suffix_array(keys, depth, ends, int(tests.window.max()))

    suffixes = np.flatnonzero(np.arange(len(wanted)) + tests.window <= tests.ends)
    low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(order))
    complete = []
    for step in range(int(tests.window.max())):
        done = tests.window[suffixes] == step
        complete.append((suffixes[done], low[done], high[done]))
        suffixes, low, high = suffixes[~done], low[~done], high[~done]
        word = wanted[suffixes + step]
        low, high = _bound(codes, ends, order, step, word, low, high), _bound(codes, ends, order, step, word + 1, low, high)
        found = (word > 0) & (low < high)
        suffixes, low, high = suffixes[found], low[found], high[found]
    complete.append((suffixes, low, high))
    suffix, low, high = map(np.concatenate, zip(*complete, strict=True))

    places = order[spread(low, high - low)]
    suffix = np.repeat(suffix, high - low)
    length = tests.window[suffix]
    matched, growing = length.copy(), np.arange(len(places))
    while len(growing):
        train, test = places[growing] + matched[growing], suffix[growing] + matched[growing]
        inside = (train < ends[places[growing]]) & (test < tests.ends[suffix[growing]])
        growing, train, test = growing[inside], train[inside], test[inside]
        growing = growing[codes[train] == wanted[test]]
        matched[growing] += 1
    return Hits(n_words, first, places, length, text[places], tests.item[suffix], matched)


def _bound(codes: np.ndarray, ends: np.ndarray, order: np.ndarray, step: int, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First slot in ``[low, high)`` whose suffix has at least ``word`` at ``step``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        place = order[np.minimum(middle, len(order) - 1)]
        at = place + step
        less = np.where(at < ends[place], codes[np.minimum(at, len(codes) - 1)], 0) < word
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def _marker(tests: TestBlock, rows: DataFrame):
    """Adds what one test block finds to what earlier blocks found."""
    names = rows.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, hits in _search_texts(batch.column(1), tests):
                part = batch.slice(start, len(hits.n_words))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *_merged(part, hits, tests)], names)

    return mark


def _merged(part: pa.RecordBatch, hits: Hits, tests: TestBlock) -> list[pa.Array]:
    words, items, longest, places = (part.column(name).to_pylist() for name in ("hit_words", "items", "longest_match", "longest_match_at"))
    hit = covered(hits.starts, hits.lengths, int(hits.n_words.sum()))
    for text in np.unique(hits.text):
        own = hits.text == text
        begin, end = hits.first[text], hits.first[text + 1]
        words[text] = sorted({*(words[text] or ()), *np.flatnonzero(hit[begin:end]).tolist()})
        found = {tests.item_ids[item] for item in np.unique(hits.item[own])} - {None}
        items[text] = sorted({*(items[text] or ()), *found})
        best = int(np.argmax(hits.matched[own]))
        if hits.matched[own][best] > longest[text]:
            longest[text], places[text] = int(hits.matched[own][best]), int(hits.starts[own][best] - begin)
    kinds = [part.schema.field(name).type for name in ("hit_words", "items", "longest_match", "longest_match_at")]
    return [pa.array(hits.n_words), *(pa.array(column, kind) for column, kind in zip((words, items, longest, places), kinds, strict=True))]
