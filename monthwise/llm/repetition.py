"""Quality rules on repetition inside a document.

A suffix array over each document's words brings equal passages side by side.
The longest common prefix of neighbours gives the longest passage that starts at
a word and occurs elsewhere in the document. The union of these passages is the
repeated part; a document fails if that part, or one passage, is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.llm.suffixes import common_prefixes, leading_keys, suffix_array
from monthwise.llm.texts import UNSPACED, Block, covered, range_names, sums_by_text, text_blocks, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPORT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """When a document is rejected.

    ``passage_words``: shortest repeat that counts as repeated text.
    ``covered_share``: largest share of words inside such repeats, all occurrences
    counted. It lies well below ``window_share``, since long repeats are rarely chance.
    ``longest_share`` and ``longest_words``: one repeat may exceed one of these, not both.
    """

    min_words: int = 50
    window_words: int = 3
    window_share: float = 0.5
    passage_words: int = 10
    covered_share: float = 0.2
    longest_share: float = 0.1
    longest_words: int = 100


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its counts and the verdict ``kept``.

    A null text counts as empty, has no words and fails. Repeated rows give
    repeated results. Only the id and text columns are read.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                columns = _measures(block, limits)
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])

    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {REPORT_FIELDS}")


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text_column: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns as they were."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_measures(block, limits)["kept"] for block in text_blocks(batch.column(at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)


def _measures(block: Block, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    words = words_of(block.data, block.starts, UNSPACED)
    n_words = words.counts
    in_word = UNSPACED[block.data] & ((block.data & 0xC0) != 0x80)
    bounds = np.append(block.starts, len(block.data))
    repeat_words, covered_words, longest = _repeats(range_names(block.data, words.starts, words.ends), words.first, limits)
    base_failed = (n_words < limits.min_words) | (repeat_words > limits.window_share * n_words)
    too_long = longest > np.maximum(limits.longest_words, limits.longest_share * n_words)
    return {
        "n_words": n_words,
        "word_chars": sums_by_text(in_word, bounds),
        "n_symbols": sums_by_text(SYMBOLS[block.data], bounds),
        "n_dup_lines": _repeated_lines(block, words.starts),
        "n_repeat_words": repeat_words,
        "n_covered_words": covered_words,
        "longest_repeat": longest,
        "base_failed": base_failed,
        "kept": ~base_failed & (covered_words <= limits.covered_share * n_words) & ~too_long,
    }


def _repeats(names: np.ndarray, first: np.ndarray, limits: RepetitionLimits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated windows, words in repeated passages, longest repeat."""
    texts = len(first) - 1
    if not len(names):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    codes = np.unique(names, return_inverse=True)[1] + 1
    text = np.repeat(np.arange(texts), np.diff(first))
    ends = first[1:][text]
    keys, depth = leading_keys(codes, ends, text)
    order = suffix_array(keys, depth, ends)
    left, right = order[:-1], order[1:]
    close = (text[left] == text[right]) & (codes[left] == codes[right])
    left, right = left[close], right[close]
    shared = common_prefixes(codes, ends, left, right)
    repeat = np.zeros(len(names), np.int64)
    np.maximum.at(repeat, left, shared)
    np.maximum.at(repeat, right, shared)
    windows = np.flatnonzero(repeat >= limits.window_words)
    passages = np.flatnonzero(repeat >= limits.passage_words)
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, text, repeat)
    return (
        sums_by_text(covered(windows, np.full(len(windows), limits.window_words), len(names)), first),
        sums_by_text(covered(passages, repeat[passages], len(names)), first),
        longest,
    )


def _repeated_lines(block: Block, word_starts: np.ndarray) -> np.ndarray:
    """Lines holding a word that equal an earlier line of the same text."""
    ends = np.flatnonzero(block.data == 0x0A)
    starts = np.append(0, ends[:-1] + 1)
    filled = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.starts, starts, "right") - 1
    names = range_names(block.data, starts, ends)
    order = np.lexsort((names, text))
    again = (np.diff(text[order]) == 0) & (np.diff(names[order]) == 0)
    return np.bincount(text[order][1:][again], minlength=len(block))
