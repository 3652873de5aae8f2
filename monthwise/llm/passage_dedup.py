"""Remove passages that already occur earlier in the corpus, to the byte.

A suffix matters here by its first ``window`` bytes only. A suffix array brings
equal windows side by side, but one entry for each byte would be many times the
text. So suffixes are sorted bucket by bucket, and only where they can tie:

1. A cover sample of the text is taken, such that equal windows hold a sampled
   string (an anchor) at the same place. Windows in a row with the same anchor form
   a run. Buckets of anchors rank the runs: a run that occurs earlier is settled as
   a whole, and one whose anchor no other run has is unique.
2. What is left shares an anchor with other runs, but not all its bytes. These runs
   meet in the bucket of their anchor, and their suffixes are sorted one by one.

Documents are dealt into blocks of a few megabytes. Blocks send runs to buckets, and
buckets answer, so that memory is bounded by the size of a block or a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.texts import byte_values, covered, mixed, prefix_sums, spread, text_blocks, window_names

WINDOW = 100
ANCHOR = 24
DEALT_BYTES = 4 << 20
#: Runs of one anchor beyond this number are spread over all buckets, suffix by suffix.
CROWDED = 10_000
_SCANNED_BYTES = 1 << 19

_SPANS, _RUNS, _SUFFIXES = 0, 1, 2
_RANKED = "block int, bucket int, anchors binary, runs binary, docs binary, starts binary"
_STATES = "block int, runs binary, states binary"
_SENT = "block int, bucket int, kind int, names binary, docs binary, texts binary, starts binary, sizes binary, data binary"
_ANSWERS = "block int, texts binary, starts binary, sizes binary"
_REPEATED, _OPEN, _OPEN_CROWDED = 1, 2, 3


@dataclass
class Runs:
    """Runs of a block in the order of documents: the windows from ``start``, ``size`` of them."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def repeated_passages(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes, of every row.

    Texts are taken as UTF-8 bytes, and a null text as empty. A byte is removed if a
    string of ``window`` bytes covers it that also starts earlier: in a document of
    smaller id, or earlier in the same one. Ids are whole numbers, and a null id comes
    first. Rows that share id and text do not remove each other.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text_column]))).first()[0] or 0
    blocks = size // DEALT_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(docs[id_column], docs[text_column]), F.lit(blocks)).cast("int").alias("block"),
        docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"),
    )

    def rank(table: pa.Table) -> pa.Table:
        ids, texts = _ordered(table)
        runs = _runs(texts, window)
        first = np.unique(runs.name, return_index=True)[1]
        first = first[np.argsort(runs.anchor[first])]
        columns = {"anchors": runs.anchor[first], "runs": runs.name[first], "docs": ids[runs.text[first]], "starts": runs.start[first].astype(np.uint32)}
        return _dealt(table, _bucket(runs.anchor[first], blocks), columns, _RANKED)

    def settle(table: pa.Table, states: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _empty(_SENT)
        ids, texts = _ordered(table)
        return _settled(table, ids, texts, _runs(texts, window), _joined(states, "runs", np.uint64), _joined(states, "states", np.uint8), window, blocks)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = _ordered(table)
        text, start, size = (_joined(answers, name, np.uint32).astype(np.int64) for name in ("texts", "starts", "sizes"))
        by = np.argsort(text)
        edges = np.searchsorted(text[by], np.arange(len(texts) + 1))
        rows = [_cut(data, start[by[a:b]], size[by[a:b]], window) for data, a, b in zip(texts.to_pylist(), edges, edges[1:])]
        ids = table.column("doc_id").take(_order(table))
        return pa.table({"doc_id": ids, **{name: [row[at] for row in rows] for at, name in enumerate(("n_bytes", "n_removed", "n_spans", "kept"))}}, _schema(_RESULT))

    states = dealt.groupBy("block").applyInArrow(rank, _RANKED).groupBy("bucket").applyInArrow(lambda table: _ranked(table, crowded), _STATES)
    sent = dealt.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(settle, _SENT)
    answers = sent.groupBy("bucket").applyInArrow(lambda table: _sorted_suffixes(table, window), _ANSWERS)
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, _RESULT)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))


_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def _empty(fields: str) -> pa.Table:
    return _schema(fields).empty_table()


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(row or b"" for row in table.column(name).to_pylist()), kind)


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(33)) * np.uint64(buckets) >> np.uint64(31)).astype(np.int32)


def _order(table: pa.Table) -> pa.Array:
    return pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")


def _ordered(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a block in the order of ids."""
    order = _order(table)
    ids = pc.fill_null(table.column("doc_id").take(order), np.iinfo(np.int64).min).to_numpy()
    texts = pc.fill_null(table.column("text").cast(pa.large_binary()).take(order), b"")
    return ids, texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def _dealt(table: pa.Table, bucket: np.ndarray, columns: dict[str, np.ndarray], fields: str, **fixed: int) -> pa.Table:
    """A row for each bucket, with the entries that go there; entries are sorted by bucket."""
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(edges[1:], len(bucket))
    rows = {"block": [table.column("block")[0].as_py()] * len(edges), "bucket": bucket[edges]} | {name: [value] * len(edges) for name, value in fixed.items()}
    rows |= {name: [values[a:b].tobytes() for a, b in zip(edges, ends)] for name, values in columns.items()}
    schema = _schema(fields)
    return pa.table([pa.array(rows.get(name, [None] * len(edges)), schema.field(name).type) for name in schema.names], schema=schema)


def _runs(texts: pa.Array, window: int) -> Runs:
    """Cut each text's windows into runs that share their anchor.

    A window's anchor is its string of ``ANCHOR`` bytes with the smallest hash, the
    first one if several are equal, so it depends on the window's bytes alone.
    """
    found: list[tuple[np.ndarray, ...]] = []
    reach = window - ANCHOR + 1
    for block in text_blocks(texts, _SCANNED_BYTES):
        count = len(block.data) - window + 1
        if count <= 0:
            continue
        sums = prefix_sums(byte_values(block.data))
        places = np.arange(len(block.data) - ANCHOR + 1)
        hashes = mixed(window_names(sums, places, places + ANCHOR))
        keys = np.full(-(-len(places) // reach) * reach, np.iinfo(np.int64).max)
        keys[: len(places)] = ((hashes >> np.uint64(33)) << np.uint64(32)).astype(np.int64) | places
        rows = keys.reshape(-1, reach)
        to_left = np.minimum.accumulate(rows, axis=1).ravel()
        to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = np.minimum(to_right[:count], to_left[reach - 1 : reach - 1 + count]) & 0xFFFFFFFF
        sizes = np.maximum(block.ends - block.starts - window + 1, 0)
        windows = spread(block.starts, sizes)
        text = np.repeat(np.arange(len(block)), sizes)
        anchors = anchors[windows]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))[: len(windows)]
        first = np.flatnonzero(new)
        start, size = windows[first], np.diff(np.append(first, len(windows)))
        found.append((text[first] + block.first, start - block.starts[text[first]], size, mixed(hashes[anchors[first]]), mixed(window_names(sums, start, start + size + window - 1))))
    if not found:
        return Runs(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return Runs(*map(np.concatenate, zip(*found, strict=True)))


def _ranked(table: pa.Table, crowded: int) -> pa.Table:
    """For each run of a bucket: is it repeated, open, or unique (no answer)?"""
    anchors, runs, docs, starts = (_joined(table, name, kind) for name, kind in (("anchors", np.uint64), ("runs", np.uint64), ("docs", np.int64), ("starts", np.uint32)))
    sizes = [len(row) // 8 for row in table.column("runs").to_pylist()]
    by = np.lexsort((starts, docs, runs, anchors))
    new_anchor = np.append(True, anchors[by][1:] != anchors[by][:-1])
    new_run = new_anchor | np.append(True, runs[by][1:] != runs[by][:-1])
    leader = by[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    repeated = (docs[leader] != docs[by]) | (starts[leader] != starts[by])
    group = np.cumsum(new_anchor) - 1
    different = np.bincount(group, new_run)[group]
    states = np.zeros(len(by), np.uint8)
    states[by] = np.select([repeated, different > crowded, different > 1], [_REPEATED, _OPEN_CROWDED, _OPEN], 0)
    ends = np.cumsum(sizes)
    told = [np.flatnonzero(states[end - size : end]) + end - size for size, end in zip(sizes, ends, strict=True)]
    return pa.table([table.column("block"), pa.array([runs[at].tobytes() for at in told], pa.binary()), pa.array([states[at].tobytes() for at in told], pa.binary())], schema=_schema(_STATES))


def _settled(table: pa.Table, ids: np.ndarray, texts: pa.Array, runs: Runs, told: np.ndarray, states: np.ndarray, window: int, buckets: int) -> pa.Table:
    """Note the runs that are repeated as a whole, and send the open ones to their buckets."""
    by = np.argsort(told)
    told, states = told[by], states[by]
    known, first, place = np.unique(runs.name, return_index=True, return_inverse=True)
    state = np.zeros(len(known), np.uint8)
    state[np.searchsorted(known, told)] = states
    leader = first[place]
    later = (ids[runs.text[leader]] != ids[runs.text]) | (runs.start[leader] != runs.start)
    repeated = later | (state[place] == _REPEATED)
    spans = np.flatnonzero(repeated)
    own = np.full(len(spans), table.column("block")[0].as_py() % buckets, np.int32)
    parts = [_dealt(table, own, _places(runs, spans), _SENT, kind=_SPANS)]

    open_ = np.flatnonzero(~repeated & (state[place] == _OPEN))
    open_ = open_[np.argsort(runs.anchor[open_])]
    bucket = _bucket(runs.anchor[open_], buckets)
    sent = _dealt(table, bucket, _places(runs, open_) | {"docs": ids[runs.text[open_]]}, _SENT, kind=_RUNS)
    rows = [texts[int(text)].as_buffer() for text in runs.text[open_]]
    strings = [bytes(row[int(start) : int(start + size) + window - 1]) for row, start, size in zip(rows, runs.start[open_], runs.size[open_], strict=True)]
    edges = np.searchsorted(bucket, sent.column("bucket").to_numpy()).tolist() + [len(strings)]
    data = pa.array([b"".join(strings[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
    parts.append(sent.set_column(sent.schema.get_field_index("data"), "data", data))

    crowd = np.flatnonzero(~repeated & (state[place] == _OPEN_CROWDED))
    if len(crowd):
        names = np.concatenate([_suffix_names(bytes(texts[int(runs.text[at])].as_buffer()[int(runs.start[at]) : int(runs.start[at] + runs.size[at]) + window - 1]), window) for at in crowd])
        text, start = np.repeat(runs.text[crowd], runs.size[crowd]), spread(runs.start[crowd], runs.size[crowd])
        order = np.argsort(names)
        columns = {"names": names[order], "docs": ids[text[order]], "texts": text[order].astype(np.uint32), "starts": start[order].astype(np.uint32)}
        parts.append(_dealt(table, _bucket(names[order], buckets), columns, _SENT, kind=_SUFFIXES))
    return pa.concat_tables(parts)


def _places(runs: Runs, at: np.ndarray) -> dict[str, np.ndarray]:
    return {"texts": runs.text[at].astype(np.uint32), "starts": runs.start[at].astype(np.uint32), "sizes": runs.size[at].astype(np.uint32)}


def _suffix_names(data: bytes, window: int) -> np.ndarray:
    sums = prefix_sums(byte_values(np.frombuffer(data, np.uint8)))
    places = np.arange(len(data) - window + 1)
    return mixed(window_names(sums, places, places + window))


def _sorted_suffixes(table: pa.Table, window: int) -> pa.Table:
    """Sort the suffixes of a bucket, and answer with those that are not the first of their kind."""
    kinds = table.column("kind").to_numpy()
    spans = table.filter(pa.array(kinds == _SPANS)).select(_schema(_ANSWERS).names)
    names, docs, texts, starts, rows = [], [], [], [], []
    for row in np.flatnonzero(kinds != _SPANS):
        entry = {name: np.frombuffer(table.column(name)[int(row)].as_py() or b"", kind) for name, kind in (("names", np.uint64), ("docs", np.int64), ("texts", np.uint32), ("starts", np.uint32), ("sizes", np.uint32), ("data", np.uint8))}
        if kinds[row] == _RUNS:
            size = entry["sizes"].astype(np.int64)
            begin = np.cumsum(size + window - 1) - (size + window - 1)
            places = spread(begin, size)
            names.append(mixed(window_names(prefix_sums(byte_values(entry["data"])), places, places + window)))
            docs.append(np.repeat(entry["docs"], size))
            texts.append(np.repeat(entry["texts"], size))
            starts.append(spread(entry["starts"].astype(np.int64), size))
        else:
            names.append(entry["names"])
            docs.append(entry["docs"])
            texts.append(entry["texts"])
            starts.append(entry["starts"].astype(np.int64))
        rows.append(np.full(len(names[-1]), row))
    if not names:
        return spans
    name, doc, text, start, row = map(np.concatenate, (names, docs, texts, starts, rows))
    by = np.lexsort((start, doc, name))
    new = np.append(True, name[by][1:] != name[by][:-1])
    leader = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = by[(doc[leader] != doc[by]) | (start[leader] != start[by])]
    again = again[np.lexsort((start[again], text[again], row[again]))]
    text, start, row = text[again], start[again], row[again]
    edge = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(text.astype(np.int64)) != 0) | (np.diff(start) != 1))[: len(row)])
    size = np.diff(np.append(edge, len(row)))
    text, start, row = text[edge], start[edge], row[edge]
    cuts = np.flatnonzero(np.append(True, np.diff(row) != 0)[: len(row)])
    ends = np.append(cuts[1:], len(row))
    blocks = table.column("block").to_numpy()[row[cuts]]
    packed = [pa.array([values[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)], pa.binary()) for values in (text, start, size)]
    return pa.concat_tables([spans, pa.table([pa.array(blocks, pa.int32()), *packed], schema=_schema(_ANSWERS))])


def _cut(data: bytes, start: np.ndarray, size: np.ndarray, window: int) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed spans and the rest, of a text whose repeated windows are given."""
    if not len(start):
        return len(data), 0, 0, data
    gone = covered(start, size + window - 1, len(data))
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()
