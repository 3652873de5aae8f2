"""Find stretches of text in which a group of words repeats over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart are
equal) that is several periods long and cannot be extended. It shows up as a maximal
pair: its part without the last period and its part without the first are equal
passages, q words apart, that differ in the word before them and in the word after.

Maximal pairs are read off the tree of a text's LCP intervals, built bottom-up. A node
keeps the places of its passage in order, each with the word to its left, which names
its class. When two children meet, places of the smaller one are compared with their
neighbours in the larger one: a passage of three periods or more has no occurrence
between the two of a run. A pair near enough for its length, from two classes, is a
run; nothing has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.llm.suffixes import common_prefixes, leading_keys, suffix_array
from monthwise.llm.texts import UNSPACED, Block, Words, covered, range_names, text_blocks, words_of

RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass(frozen=True)
class RunLimits:
    """A run has at least ``min_words`` words and ``min_periods`` periods (three or more)."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 3:
            raise ValueError("runs of fewer than three periods are not found by neighbouring places alone")


def periodic_runs(docs: DataFrame, limits: RunLimits = RunLimits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, all ``runs`` by start and period, and the ``collapsed`` text.

    ``collapsed`` is the text without the words that come after the first period of a
    run they lie in; its words are joined by single blanks. A null text counts as empty.
    Repeated rows give repeated results.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = words_of(block.data, block.starts, UNSPACED)
                starts, lengths, periods = block_runs(range_names(block.data, words.starts, words.ends), words.first, limits)
                text = np.searchsorted(words.first, starts, "right") - 1
                fields = [pa.array(values) for values in (starts - words.first[text], lengths, periods)]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(starts, words.first).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                )
                dropped = covered(starts + periods, lengths - periods, len(words.starts))
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts), runs, _joined(block, words, ~dropped)], ["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, runs {RUN}, collapsed string")


def block_runs(names: np.ndarray, first: np.ndarray, limits: RunLimits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in the texts ``names[first[i]:first[i + 1]]``, in order.

    Only passages that are long enough, and somewhere near enough to each other, go
    into a tree; in most texts there are none.
    """
    none = np.zeros(0, np.int64)
    if len(names) < 2:
        return none, none, none
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][text]
    codes = np.unique(names, return_inverse=True)[1] + 1
    keys, depth = leading_keys(codes, ends, text)
    order = suffix_array(keys, depth, ends)
    times = limits.min_periods - 1
    shortest = max(times, -(-limits.min_words * times // limits.min_periods))
    shared = np.zeros(len(order) - 1, np.int64)
    same = np.flatnonzero((text[order[:-1]] == text[order[1:]]) & (codes[order[:-1]] == codes[order[1:]]))
    shared[same] = common_prefixes(codes, ends, order[same], order[same + 1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared >= shortest, [False]]).astype(np.int8)))
    before = np.where(np.arange(len(codes)) > first[text], np.append(0, codes[:-1]), 0).tolist()
    runs: dict[tuple[int, int], int] = {}
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        places, depths = order[low : high + 1], shared[low:high]
        if np.diff(np.sort(places)).min() * times <= depths.max():
            _add_runs(runs, places.tolist(), depths.tolist(), before, limits)
    found = np.array(sorted((start, period, length) for (start, length), period in runs.items()), np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 2], found[:, 1]


def _add_runs(runs: dict[tuple[int, int], int], places: list[int], depths: list[int], before: list[int], limits: RunLimits) -> None:
    """Build one tree bottom-up and add its runs, each with its smallest period.

    ``places`` are neighbours in the suffix array and ``depths`` the words they share.
    """
    waiting: list[tuple[int, list[int]]] = []
    current = places[:1]
    for depth, place in zip([*depths, -1], [*places[1:], -1], strict=True):
        while waiting and waiting[-1][0] > depth:
            shared, other = waiting.pop()
            current = _met(runs, other, current, shared, before, limits)
        waiting.append((depth, current))
        current = [place]


def _met(runs: dict[tuple[int, int], int], left: list[int], right: list[int], shared: int, before: list[int], limits: RunLimits) -> list[int]:
    """Join two children whose passages have exactly ``shared`` words in common; the longer list is reused."""
    few, many = (left, right) if len(left) < len(right) else (right, left)
    reach = shared // (limits.min_periods - 1)
    for place in few:
        at = bisect_left(many, place)
        for other in many[max(at - 1, 0) : at + 1]:
            period = abs(other - place)
            if period <= reach and before[other] != before[place] and shared + period >= limits.min_words:
                run = min(place, other), shared + period
                runs[run] = min(period, runs.get(run, period))
    if len(few) == 1:
        many.insert(bisect_left(many, few[0]), few[0])
    else:
        many += few
        many.sort()
    return many


def _joined(block: Block, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    inside = UNSPACED[block.data]
    spaced = np.where(inside, block.data, 0x20)[inside | np.append(False, inside[:-1])]
    sizes = words.ends - words.starts + 1
    data = spaced[np.repeat(kept, sizes)].tobytes()
    ends = np.append(0, np.cumsum(sizes * kept))[words.first].tolist()
    return pa.array([data[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])], pa.string())
