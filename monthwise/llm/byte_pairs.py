"""Encode texts to token ids with byte-pair ranks, and decode ids to the exact bytes.

The tiktoken library does both. Its split pattern looks ahead, which overflows the
stack on very long runs of white space, and a very long text would be held in many
forms at once. Long texts are therefore cut first, only at places where the pattern
always ends a match, so the ids are those of the whole text.

Ranks are read once by the caller's process and sent to the tasks: a vocabulary has a
fixed size, whatever the corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Contractions, words, numbers and other signs, each with at most one blank before it; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 16
#: Longer runs of white space are encoded on their own.
_BLANK_CHARS = 1 << 12
#: What ``\s`` means to the split pattern: the characters that Unicode calls white space.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_BLANK = re.compile(f"{_BLANK}{{{_BLANK_CHARS},}}")
#: A match never goes on from a sign that is not white space to white space.
_WORD_END = re.compile(r"(?<=\S)[ \n]")
_ONE_PIECE = r"(?s:.+)"


def read_ranks(path: str) -> bytes:
    """The rank file, one base64 token and its rank a line, from a folder of this process."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Encodes whole texts and decodes ids; built in each task from the bytes of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=_ONE_PIECE, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text; strings of special tokens are plain text."""
        if len(text) <= PART_CHARS:
            return np.array(self._split.encode_ordinary(text), np.uint32)
        ids = [np.array((self._piece if blank else self._split).encode_ordinary(part), np.uint32) for part, blank in parts(text)]
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' bytes, which need not be valid text where a list of ids was cut."""
        return self._split.decode_bytes(ids.tolist())


def parts(text: str, part_chars: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts of a text that can be encoded one by one, and whether a part is a single run of white space.

    In front of other text, the last sign of a run of white space belongs to what follows.
    """
    start = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from _word_parts(text, start, run.start(), part_chars)
        yield text[run.start() : end], True
        start = end
    yield from _word_parts(text, start, len(text), part_chars)


def _word_parts(text: str, start: int, end: int, part_chars: int) -> Iterator[tuple[str, bool]]:
    while start < end:
        cut = _WORD_END.search(text, start + part_chars, end) if end - start > part_chars else None
        stop = cut.start() if cut else end
        yield text[start:stop], False
        start = stop


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens``: the ids of each text as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens. Repeated rows give repeated results.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file, pattern)
        for batch in _small(batches):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(row) for row in ids], pa.int64()), pa.array([row.astype("<u4").tobytes() for row in ids], pa.binary())],
                ["doc_id", "n_tokens", "tokens"],
            )

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, tokens binary")


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The columns of :func:`encode_texts` and ``content``, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file)
        for batch in _small(batches):
            content = [encoder.decode(np.frombuffer(row, "<u4")) for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], [*batch.schema.names, "content"])

    columns = encoded.select("doc_id", "n_tokens", "tokens")
    return columns.mapInArrow(decode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, tokens binary, content binary")


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that only their Python objects are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
