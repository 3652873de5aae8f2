"""Score documents by an n-gram language model of the whole corpus.

The score is "stupid backoff": an n-gram's count over its context's count, or, if
the n-gram is not found, the score of the next shorter one times a constant. A
document's own n-grams do not count for it, so a text is judged by all others.

Documents are dealt into blocks of a few megabytes. Most n-grams occur in one block
only, where their counts are known already. So a block first sends short names, which
tell which of its n-grams another block may hold too. Only of those it sends the rest of
the name and the count, to the parts of a count table that is partitioned by hash. Each
part adds up the counts and answers every block with those that other blocks raise. The
block joins the answers to its n-grams and sums the scores per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.texts import LOWER, UNSPACED, mixed, packed, range_names, text_blocks, unpacked, words_of

ORDER = 3
BACKOFF = 0.4
DEALT_BYTES = 4 << 20
#: Short names are dealt over so many values for each byte of text: more values confuse fewer n-grams, but take more room.
SHORT_NAMES_A_BYTE = 4
_SHIFT = np.uint64(0xD1342543DE82EF95)
_SHORT = "block int, part int, names binary"
_HELD = "block int, part int, held binary"
_COUNTS = "block int, part int, rests binary, counts binary"
_TOTALS = "block int, part int, places binary, counts binary"


@dataclass
class Grams:
    """The n-grams of a block: ``index[k - 1]`` finds the k-gram that ends at each word in ``known``."""

    text: np.ndarray
    n_words: np.ndarray
    place: np.ndarray
    known: np.ndarray
    index: list[np.ndarray]
    counts: np.ndarray


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean natural logarithm per word.

    Words are compared in lower case (A-Z). A word that no other document holds
    scores as if it had been seen once, and backs off once more. A text without
    words has a null score. Each of several equal rows counts as another document.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text_column]))).first()[0] or 0
    blocks = size // DEALT_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(docs[id_column], docs[text_column]), F.lit(blocks)).cast("int").alias("block"),
        docs[id_column].alias("doc_id"), docs[text_column].alias("text"),
    )

    shift = np.uint64(max(64 - (blocks * DEALT_BYTES * SHORT_NAMES_A_BYTE).bit_length(), 0))

    rest = (np.uint64(1) << shift) - np.uint64(1)

    def shorten(texts: pa.Table) -> pa.Table:
        known = _grams(texts.column("text"), order).known
        part, edges, ends = _parts(known, blocks)
        names = [_sent(known[a:b] >> shift, ascending=True) for a, b in zip(edges, ends)]
        return pa.table({"block": pa.array([texts.column("block")[0].as_py()] * len(edges), pa.int32()), "part": part, "names": pa.array(names, pa.binary())})

    def count(texts: pa.Table, found: pa.Table) -> pa.Table:
        grams = _grams(texts.column("text"), order)
        held = dict(zip(found.column("part").to_pylist(), found.column("held").to_pylist(), strict=True))
        rows = []
        for part, first in zip(*[column.tolist() for column in _parts(grams.known, blocks)[:2]], strict=True):
            at = first + _places(held[part])
            if len(at):
                rows.append((texts.column("block")[0].as_py(), part, _sent(grams.known[at] & rest), _repeated(grams.counts[at])))
        types = {"block": pa.int32(), "part": pa.int32(), "rests": pa.binary(), "counts": pa.binary()}
        return pa.table({name: pa.array([row[place] for row in rows], kind) for place, (name, kind) in enumerate(types.items())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        grams = _grams(texts.column("text"), order)
        totals = grams.counts.copy()
        starts = dict(zip(*[column.tolist() for column in _parts(grams.known, blocks)[:2]], strict=True))
        for part, places, counts in zip(*[answers.column(name).to_pylist() for name in ("part", "places", "counts")], strict=True):
            totals[starts[part] + _received(places, np.uint32, ascending=True).astype(np.int64)] = _received(counts, np.int64)
        sums = np.bincount(grams.text, _word_scores(grams, totals, backoff), len(grams.n_words))
        filled = grams.n_words > 0
        means = pa.array(sums / np.maximum(grams.n_words, 1), mask=~filled)
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(grams.n_words), "score": means})

    shortened = dealt.groupBy("block").applyInArrow(shorten, _SHORT).groupBy("part")
    held = shortened.applyInArrow(_tell_held, _HELD)
    counted = dealt.groupBy("block").cogroup(held.groupBy("block")).applyInArrow(count, _COUNTS)
    answers = counted.groupBy("part").cogroup(shortened).applyInArrow(lambda counts, names: _add_up(counts, names, shift), _TOTALS)
    id_type = docs.schema[id_column].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, n_words bigint, score double")


def _parts(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of the count table that hold sorted names, and where each part begins and ends."""
    part = ((names >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int32)
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    return part[edges], edges, np.append(edges[1:], len(part))


def _repeated(counts: np.ndarray) -> bytes:
    """Counts over 1 only, as places and counts: most n-grams occur once."""
    places = np.flatnonzero(counts > 1)
    return _sent(np.concatenate([places, counts[places]]).astype(np.uint32))


def _sent(values: np.ndarray, ascending: bool = False) -> bytes:
    return zstandard.compress(packed(values, ascending), 1)


def _received(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    return unpacked(zstandard.decompress(data), kind, ascending)


def _places(held: bytes) -> np.ndarray:
    """The places of the bits that are set."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8)))


def _held_elsewhere(names: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's short names in a part, whether another block has them too."""
    lowest = min(row[0] for row in names)
    places = [(row - lowest).astype(np.int64) for row in names]
    blocks = np.zeros(max(row[-1] for row in places) + 1, np.uint8)
    for row in places:
        blocks[row] = np.minimum(blocks[row] + 1, 2)
    return [blocks[row] > 1 for row in places]


def _tell_held(shortened: pa.Table) -> pa.Table:
    names = [_received(row, np.uint64, ascending=True) for row in shortened.column("names").to_pylist()]
    held = pa.array([np.packbits(row).tobytes() for row in _held_elsewhere(names)], pa.binary())
    return pa.table({"block": shortened.column("block"), "part": shortened.column("part"), "held": held})


def _add_up(batches: pa.Table, shortened: pa.Table, shift: np.uint64) -> pa.Table:
    """Sum the counts of one part over all blocks; answer with those that exceed a block's own."""
    if not batches.num_rows:
        return pa.table({"block": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "places": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
    short = [_received(row, np.uint64, ascending=True) for row in shortened.column("names").to_pylist()]
    held = [np.flatnonzero(row) for row in _held_elsewhere(short)]
    row_of = {block: row for row, block in enumerate(shortened.column("block").to_pylist())}
    rows = [row_of[block] for block in batches.column("block").to_pylist()]
    names = [short[row][held[row]] << shift | _received(rest, np.uint64) for row, rest in zip(rows, batches.column("rests").to_pylist(), strict=True)]
    own = [np.ones(len(row), np.int64) for row in names]
    for counts, repeated in zip(own, batches.column("counts").to_pylist(), strict=True):
        places, values = _received(repeated, np.uint32).reshape(2, -1)
        counts[places] = values
    joined, all_own = np.concatenate(names), np.concatenate(own)
    by = np.argsort(joined)
    first = np.append(True, joined[by][1:] != joined[by][:-1])
    group = np.cumsum(first) - 1
    totals = np.empty(len(joined), np.int64)
    totals[by] = np.add.reduceat(all_own[by], np.flatnonzero(first))[group]
    ends = np.cumsum([len(row) for row in names])
    raised = [np.flatnonzero(totals[end - len(row) : end] > counts) for row, counts, end in zip(names, own, ends, strict=True)]
    answered = [held[row][at] for row, at in zip(rows, raised, strict=True)]
    return pa.table({
        "block": batches.column("block"), "part": batches.column("part"),
        "places": pa.array([_sent(at.astype(np.uint32), ascending=True) for at in answered], pa.binary()),
        "counts": pa.array([_sent(totals[end - len(row) :][at]) for row, at, end in zip(names, raised, ends, strict=True)], pa.binary()),
    })


def _grams(texts: pa.ChunkedArray, order: int) -> Grams:
    """The empty n-gram, whose count is the number of words, has the name 0."""
    names, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        data = LOWER[block.data]
        words = words_of(data, block.starts, UNSPACED)
        names.append(range_names(data, words.starts, words.ends))
        counts.append(words.counts)
    word, n_words = np.concatenate(names), np.concatenate(counts)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(word)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    by_order = [word]
    for _ in range(order - 1):
        longer = mixed(np.append(np.zeros(1, np.uint64), by_order[-1])[: len(word)] * _SHIFT + word)
        by_order.append(longer)
    used = [gram[place >= size] for size, gram in enumerate(by_order)]
    known, inverse, totals = np.unique(np.concatenate([np.zeros(1, np.uint64), *used]), return_inverse=True, return_counts=True)
    totals[inverse[0]] = len(word)
    index, start = [], 1
    for gram, size in zip(used, range(order)):
        at = np.full(len(word), -1)
        at[place >= size] = inverse[start : start + len(gram)]
        index.append(at)
        start += len(gram)
    return Grams(text, n_words, place, known, index, totals)


def _word_scores(grams: Grams, totals: np.ndarray, backoff: float) -> np.ndarray:
    """The logarithm of each word's score, from the longest n-gram that others hold."""
    others = [_without_own(grams, index, totals) for index in grams.index]
    all_words = np.maximum(totals[0] - grams.n_words[grams.text], 1)
    scores = np.log(backoff / all_words)
    for size, count in enumerate(others):
        before = np.append(0, others[size - 1])[: len(count)] if size else all_words
        found = count > 0
        lost = np.minimum(grams.place, len(others) - 1)[found] - size
        scores[found] = np.log(count[found] / np.maximum(before[found], 1)) + lost * np.log(backoff)
        if not size:
            scores[~found] += np.minimum(grams.place, len(others) - 1)[~found] * np.log(backoff)
    return scores


def _without_own(grams: Grams, index: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other documents hold the n-gram at each word."""
    count = np.zeros(len(index), np.int64)
    there = np.flatnonzero(index >= 0)
    pair = grams.text[there] * len(totals) + index[there]
    _, inverse, own = np.unique(pair, return_inverse=True, return_counts=True)
    count[there] = totals[index[there]] - own[inverse]
    return count
