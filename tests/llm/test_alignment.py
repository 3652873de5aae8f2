"""Aligned tokens, against whole texts encoded at once and compared token by token."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from monthwise.llm import alignment
from monthwise.llm.csr import Incidence

ODD = ["▁ a sign of its own", " two  blanks ", "\nline\r\n\r\n  end;\r next", "<|endoftext|> </s> <0x0A>", "\U0001f600​ é ½ﬁ", "a\tb\x1c c", "don't", " ", "\n", "x" * 300]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.TokenizerPair.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    """Begin, end and id of each token."""
    found, end = [], 0
    for number in ids:
        found.append((end, end := end + len(tokens[number]), number))
    return found


def encoded(aligner: alignment.Aligner, text: str | None) -> tuple[list, list]:
    whole = b" " + (text or "").encode()
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.second.encode(text) if text else []
    if any(b"".join(tokens[number] for number in ids) != whole for ids, tokens in ((a, aligner.bytes_a), (b, aligner.bytes_b))):
        return [], []
    return spans(a, aligner.bytes_a), spans(b, aligner.bytes_b)


def test_alignment_matches_whole_texts(spark, texts, pair):
    rows = [*texts.values(), *ODD, ODD[1], " ".join(ODD[1:])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    aligner = alignment.Aligner(pair)
    sides = [encoded(aligner, text) for text in rows]
    linked = [[(i, j) for _, end, i in a for _, other, j in b if end == other] if len(a) < 2000 else [(i, {end: j for _, end, j in b}[end]) for _, end, i in a if end in {end for _, end, _ in b}] for a, b in sides]
    counts = Counter(link for links in linked for link in links)
    best = {b: max(count for (_, other), count in counts.items() if other == b) for _, b in counts}
    found = {row["doc_id"]: row for row in alignment.usual_links(alignment.align_texts(docs, pair)).drop("links").collect()}
    assert len(found) == len(rows)
    for doc, ((a, b), links) in enumerate(zip(sides, linked, strict=True)):
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = ["|".join(",".join(str(number) for _, end, number in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        wanted = (len(a), len(b), len(cuts), len(links), ";".join(groups), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
        assert tuple(found[doc])[1:] == wanted, rows[doc]
    assert found[len(texts)]["n_a"] == 0 < found[len(texts) + 1]["n_a"]


@pytest.mark.parametrize("relation", alignment.RELATIONS)
def test_links_of_each_relation(spark, pair, relation):
    rows = ["Unbelievable tokenizers, naïve café", "aaaa bbbb\n12345"]
    aligner = alignment.Aligner(pair)
    wanted: Counter = Counter()
    for text in rows:
        a, b = encoded(aligner, text)
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        for begin, end, i in a:
            for other, last, j in b:
                meets = {"overlap": begin < last and other < end, "end": end == last, "group": np.searchsorted(cuts, end) == np.searchsorted(cuts, last)}
                wanted[i, j] += bool(meets[relation])
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    assert {(row["a"], row["b"]): row["links"] for row in alignment.link_counts(alignment.align_texts(docs, pair, relation)).collect()} == +wanted


def test_units_may_be_forgotten(spark, docs, pair, monkeypatch):
    whole = sorted(map(tuple, alignment.align_texts(docs, pair).collect()))
    monkeypatch.setattr(alignment, "MAX_UNITS", 5)
    monkeypatch.setattr(alignment, "TEXTS_AT_ONCE", 2)
    monkeypatch.setattr(alignment, "_ROWS_AT_ONCE", 2)
    assert sorted(map(tuple, alignment.align_texts(docs, pair).collect())) == whole


def test_product_counts_shared_columns():
    rng = np.random.default_rng(3)
    left, right = (rng.random((size, 9)) < 0.4 for size in (6, 7))
    matrices = [Incidence(np.append(0, np.cumsum(side.sum(1))), np.nonzero(side)[1], 9) for side in (left, right)]
    row, column, value = matrices[0].times(matrices[1].transposed())
    product = np.zeros((6, 7), int)
    product[row, column] = value
    assert (product == left.astype(int) @ right.T.astype(int)).all()


def test_odd_tables(no_docs, unnamed_docs, pair):
    assert alignment.usual_links(alignment.align_texts(no_docs, pair)).collect() == []
    found = alignment.align_texts(unnamed_docs, pair).collect()
    assert sorted((row["doc_id"] or 0, row["n_a"] > 0) for row in found) == [(0, False), (0, True), (7, True), (7, True), (7, True)]
