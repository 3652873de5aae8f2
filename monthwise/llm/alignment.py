"""Align the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE, the other a piece model that writes blanks as
U+2581 and puts one in front of every text. Both cover the same bytes, a blank and
the text. Incidence matrices of tokens and bytes are multiplied to link tokens that
overlap, that end at the same byte, or that lie in one group, a stretch of text that
both tokenizers begin and end together.

Neither tokenizer joins the end of a word with the white space after it. So a text is
cut there, and each different unit is encoded and aligned once in a task, however
often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm.csr import Incidence
from monthwise.llm.texts import packed, spread, unpacked
from monthwise.sources.storage import run_folder

#: Signs that link tokens: any shared byte, the same last byte, or the same group.
RELATIONS = ("overlap", "end", "group")
#: So many different units are remembered from one batch of texts to the next.
MAX_UNITS = 200_000
#: Rows of a batch whose units, or whose links, are held at once.
TEXTS_AT_ONCE = 500
_ROWS_AT_ONCE = 500
#: The libraries' results for one unit take far more memory than its ids.
_UNITS_AT_ONCE = 5_000
SIZES = ("n_a", "n_b", "n_groups", "n_links")
_UNIT = re.compile(r"(?<=\S)(?=[ \n])")
_BLANK = "▁"


@dataclass(frozen=True)
class TokenizerPair:
    """The two vocabulary files, as text and bytes, so that tasks need no access to them."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> TokenizerPair:
        with open(byte_level_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
            return cls(first.read(), second.read())


@dataclass
class Units:
    """Alignments of different units, by number; unit ``i`` has the next ``sizes[i, 3]`` rows of ``links``."""

    number: dict[str, int] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)
    sizes: np.ndarray = field(default_factory=lambda: np.zeros((0, 4), np.int32))
    links: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.uint32))


class Aligner:
    """Encodes and aligns texts; built in each task."""

    def __init__(self, pair: TokenizerPair, relation: str = "end"):
        if relation not in RELATIONS:
            raise ValueError(f"no relation {relation}; there are {', '.join(RELATIONS)}")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.relation = relation
        self.first = Tokenizer.from_str(pair.byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self.bytes_a = _byte_level_tokens(self.first)
        self.bytes_b = _piece_tokens(self.second)
        if any(b" " in token.lstrip(b" ") or b"\n" in token[:-1] + token[1:] for token in self.bytes_b):
            raise ValueError("the piece model joins words with the white space after them")
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in tokens], np.int64) for tokens in (self.bytes_a, self.bytes_b))
        # A token's text in a list of groups ends with what comes next: a token of the same side, or the other side.
        names = [[f"{number}{sign}" for sign in signs for number in range(len(tokens))] for tokens, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]
        self.names = np.array(names[0] + names[1], object)
        self.units = Units()

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For each text its sizes (``n_a, n_b, n_groups, n_links``) and groups; the links of all texts, and where each text's begin."""
        self._forget()
        cut = [_UNIT.split(f" {text}") if text else [] for text in texts]
        flat = list(chain.from_iterable(cut))
        new = list(set(flat) - self.units.number.keys())
        for start in range(0, len(new), _UNITS_AT_ONCE):
            self._add(new[start : start + _UNITS_AT_ONCE])
        numbers = np.fromiter(map(self.units.number.__getitem__, flat), np.int64, len(flat))
        edges = np.append(0, np.cumsum([len(units) for units in cut])).astype(np.int64)
        sizes, groups = self.units.sizes[numbers], self.units.groups
        whole = np.diff(np.append(0, np.cumsum(sizes[:, 0] < 0))[edges]) == 0
        sizes = sizes * np.repeat(whole, np.diff(edges))[:, None]
        first = np.cumsum(self.units.sizes[:, 3], dtype=np.int64) - self.units.sizes[:, 3]
        links = self.units.links[spread(first[numbers], sizes[:, 3].astype(np.int64))]
        sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0, dtype=np.int64)])[edges], axis=0)
        places = numbers.tolist()
        named = [";".join([groups[at] for at in places[low:high]]) if kept else "" for low, high, kept in zip(edges.tolist(), edges[1:].tolist(), whole.tolist())]
        return sums, links, np.append(0, np.cumsum(sums[:, 3])), named

    def _forget(self) -> None:
        """Keep the units seen first, among which are the frequent ones."""
        units = self.units
        for unit in list(islice(reversed(units.number), max(len(units.number) - MAX_UNITS, 0))):
            del units.number[unit]
        del units.groups[MAX_UNITS:]
        units.sizes = units.sizes[:MAX_UNITS]
        units.links = units.links[: units.sizes[:, 3].sum()]

    def _add(self, new: list[str]) -> None:
        """Encode and align units not seen before; one whose bytes change gets no tokens, and -1 as its size."""
        ids_a = [found.ids for found in self.first.encode_batch_fast(new, add_special_tokens=False)]
        # A line break in front keeps the piece model from adding a blank to the unit; the two come first in the result.
        ids_b = [found[2:] for found in self.second.encode([f"\n{unit}" for unit in new], num_threads=1)]
        wanted = [unit.encode() for unit in new]
        whole = np.ones(len(new), bool)
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            if _content(chain.from_iterable(ids), tokens) != b"".join(wanted):
                whole &= [_content(found, tokens) == text for found, text in zip(ids, wanted, strict=True)]
        if not whole.all():
            ids_a, ids_b = ([ids if fits else [] for ids, fits in zip(found, whole.tolist(), strict=True)] for found in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, found), np.int64, len(new)) for found in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())) for found, sizes in ((ids_a, n_a), (ids_b, n_b)))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        unit_of_group = np.repeat(np.arange(len(new)), n_a)[np.searchsorted(ends_a, cuts)]
        row, column = self._linked(a, b, ends_a, ends_b, group_a, group_b, len(cuts))
        n_groups, n_links = (np.bincount(unit_of_group[groups], minlength=len(new)) for groups in (slice(None), group_a[row]))
        units = self.units
        units.groups += self._named(a, b, group_a, group_b, n_a + n_b)
        units.number.update(zip(new, range(len(units.number), len(units.number) + len(new)), strict=True))
        units.sizes = np.concatenate([units.sizes, np.column_stack([np.where(whole, n_a, -1), n_b, n_groups, n_links]).astype(np.int32)])
        units.links = np.concatenate([units.links, np.column_stack([a[row], b[column]]).astype(np.uint32)])

    def _linked(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows and columns of the product of both incidence matrices."""
        width = int(ends_a[-1]) if len(ends_a) else 0
        if self.relation == "overlap":
            sides = [Incidence.of_ranges(ends - sizes, ends, width) for ends, sizes in ((ends_a, self.sizes_a[a]), (ends_b, self.sizes_b[b]))]
        elif self.relation == "end":
            sides = [Incidence.of_ranges(ends - 1, ends, width) for ends in (ends_a, ends_b)]
        else:
            sides = [Incidence.of_ranges(group, group + 1, n_groups) for group in (group_a, group_b)]
        row, column, _ = sides[0].times(sides[1].transposed())
        return row, column

    def _named(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """The groups of each unit as text: within a group, the first tokenizer's ids come first."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        last_a, last_b = (np.append(group[1:] != group[:-1], True)[: len(group)] for group in (group_a, group_b))
        codes = np.concatenate([a + last_a * len(self.bytes_a), b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a)])
        signs = self.names[codes[order]].tolist()
        edges = np.append(0, np.cumsum(n_tokens)).tolist()
        return ["".join(signs[low:high])[:-1] for low, high in zip(edges, edges[1:])]


def align_texts(docs: DataFrame, pair: TokenizerPair, relation: str = "end", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its alignment.

    ``n_a``, ``n_b``: tokens. ``n_groups``, and ``groups`` as text: the ids of both
    sides, as in ``1,2|3;4|5,6``. ``n_links``, and ``links``: the ids that are linked
    under one of :data:`RELATIONS`, compressed (see :func:`linked_ids`).

    A null or empty text has no tokens, nor has one that the piece model doesn't keep
    byte for byte, such as one with U+2581. Repeated rows give repeated results.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, compressor = Aligner(pair, relation), zstandard.ZstdCompressor(level=1)
        for batch in _small(batches, TEXTS_AT_ONCE):
            sums, links, edges, groups = aligner.align(batch.column(1).to_pylist())
            packed_links = [compressor.compress(packed(links[low:high].T.ravel())) for low, high in zip(edges, edges[1:])]
            columns = [*map(pa.array, sums.T), pa.array(packed_links, pa.binary()), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *SIZES, "links", "groups"])

    sizes = ", ".join(f"{name} bigint" for name in SIZES)
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {sizes}, links binary, groups string")


def linked_ids(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All linked ids of a column of compressed links, as ``a << 32 | b``, and how many each row has."""
    decompressor = zstandard.ZstdDecompressor()
    pairs = [unpacked(decompressor.decompress(row), np.uint32).reshape(2, -1) for row in links.to_pylist()]
    a, b = np.concatenate([np.zeros((2, 0), np.uint32), *pairs], axis=1).astype(np.int64)
    return a << 32 | b, np.array([row.shape[1] for row in pairs], np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``links``: how often the corpus links each two ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, _ROWS_AT_ONCE):
            keys, counts = np.unique(linked_ids(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["a", "b", "links"])

    return aligned.select("links").mapInArrow(count, "a bigint, b bigint, links bigint").groupBy("a", "b").agg(F.sum("links").alias("links"))


def usual_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, under the relation ``end``, with how usual a document's links are.

    ``count_sum`` is the sum over links of how often the corpus links the same two ids,
    ``n_best`` the number of links whose ids are linked as often as any with that id of
    the piece model. ``aligned`` is written once to shared storage, so that no text is
    encoded twice; leave out columns that aren't needed.

    The counts are sent to all tasks. Of two tokens that end together, one's bytes end
    the other's. A token has no more endings than bytes, so such pairs are at most
    about as many as bytes in both vocabularies, whatever the corpus.
    """
    folder = run_folder(aligned.sparkSession, "aligned")
    aligned.write.parquet(folder)
    aligned = aligned.sparkSession.read.parquet(folder)
    counted = link_counts(aligned).toArrow()
    ids_a, ids_b, counts = (counted.column(name).to_numpy() for name in ("a", "b", "links"))
    keys = ids_a << 32 | ids_b
    order = np.argsort(keys)
    best = np.zeros(int(ids_b.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, ids_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((keys[order], counts[order], (counts == best[ids_b])[order].astype(np.int64)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, is_best = shared.value
        for batch in _small(batches, _ROWS_AT_ONCE):
            links, sizes = linked_ids(batch.column("links"))
            at, edges = np.searchsorted(keys, links), np.append(0, np.cumsum(sizes))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(values[at]))[edges])) for values in (is_best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *sums], [*batch.schema.names, "n_best", "count_sum"])

    columns = ", ".join(f"`{column.name}` {column.dataType.simpleString()}" for column in aligned.schema)
    return aligned.mapInArrow(add_up, f"{columns}, n_best bigint, count_sum bigint")


def _content(ids: Iterable[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every entry: visible Latin-1 signs stand for themselves, signs from U+0100 for the other bytes in turn."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}
    entries = [tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[sign] for sign in entry) for entry in entries]


def _piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece; ``<0x0A>`` and its like stand for one byte."""
    pieces = [model.id_to_piece(number) for number in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace(_BLANK, " ").encode() for number, piece in enumerate(pieces)]


def _small(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, which bounds what is held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
