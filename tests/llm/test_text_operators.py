"""Operators that judge or search texts, against plain Python versions of their rules."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from monthwise.llm import decontamination, lm_scoring, passage_dedup, repetition
from tests.llm.samples import lowered, words


def repeated_windows(tokens: list[str], size: int) -> set[int]:
    counts = Counter(tuple(tokens[at : at + size]) for at in range(len(tokens) - size + 1))
    return {at + step for at in range(len(tokens) - size + 1) if counts[tuple(tokens[at : at + size])] > 1 for step in range(size)}


def longest_repeat(tokens: list[str]) -> int:
    size = 0
    while repeated_windows(tokens, size + 1):
        size += 1
    return size


def test_repetition_counts(docs, texts):
    rows = {row["doc_id"]: row for row in repetition.repetition_report(docs).collect()}
    assert len(rows) == len(texts)
    for doc, text in texts.items():
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        row = rows[doc]
        assert row["n_words"] == len(tokens)
        assert row["word_chars"] == sum(map(len, tokens))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated_windows(tokens, 3))
        assert row["n_covered_words"] == len(repeated_windows(tokens, 10))
        if len(tokens) < 300:
            assert row["longest_repeat"] == longest_repeat(tokens)
        assert row["base_failed"] == (len(tokens) < 50 or 2 * row["n_repeat_words"] > len(tokens))


def test_long_repeats_fail_where_short_windows_pass(spark):
    def text(size: int, repeat: int) -> str:
        tokens = [f"w{at}" for at in range(size - repeat)]
        return " ".join(tokens + tokens[:repeat])

    rows = [(1, text(3000, 550)), (2, text(3000, 350)), (3, text(3000, 90)), (4, text(400, 60))]
    found = {row["doc_id"]: row for row in repetition.repetition_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert not any(row["base_failed"] for row in found.values())
    assert {doc: row["kept"] for doc, row in found.items()} == {1: False, 2: False, 3: True, 4: False}


def test_repetition_keeps_rows_whole(docs):
    kept = {row["doc_id"] for row in repetition.repetition_report(docs).where("kept").collect()}
    left = repetition.drop_repetitive(docs)
    assert left.columns == docs.columns
    assert {row["doc_id"] for row in left.collect()} == kept


def test_contamination_marks_benchmark_windows(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(words(texts[10])[:14])), (2, "Mat, on"), (3, None), (4, "!?"), (None, "dog"), (10, "never found in any text of this corpus at all anywhere")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item, text in items:
        tokens = split(text)
        for at in range(len(tokens) - min(10, len(tokens)) + 1 if tokens else 0):
            windows[tuple(tokens[at : at + 10])].add(item)
    expected = {}
    for doc, text in texts.items():
        tokens, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(tokens) - len(window) + 1):
                if tuple(tokens[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners
        expected[doc] = (len(tokens), len(hit), sorted(found - {None}))
    for block_bytes in (decontamination.TEST_BLOCK_BYTES, 40):
        monkeypatch.setattr(decontamination, "TEST_BLOCK_BYTES", block_bytes)
        report = decontamination.contamination_report(docs, benchmark).collect()
        assert {row["doc_id"]: (row["n_words"], row["n_hit"], row["items"]) for row in report} == expected
        clean = decontamination.drop_contaminated(docs, benchmark)
        assert clean.columns == docs.columns
        assert {row["doc_id"] for row in clean.collect()} == {doc for doc, row in expected.items() if not row[1]}


def backoff_score(doc: int, tokens: dict[int, list[str]], order: int) -> float | None:
    counts = {name: Counter(tuple(row[at - size : at]) for size in range(1, order + 1) for at in range(size, len(row) + 1)) for name, row in tokens.items()}
    others = sum((count for name, count in counts.items() if name != doc), Counter())
    size, total = sum(len(row) for name, row in tokens.items() if name != doc), 0.0
    for at in range(len(tokens[doc])):
        factor = 1.0
        for length in range(min(order, at + 1), 0, -1):
            gram = tuple(tokens[doc][at - length + 1 : at + 1])
            if others[gram]:
                total += math.log(factor * others[gram] / (others[gram[:-1]] if length > 1 else size))
                break
            factor *= 0.4
        else:
            total += math.log(factor / max(size, 1))
    return total / len(tokens[doc]) if tokens[doc] else None


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts(spark, texts, order, monkeypatch):
    monkeypatch.setattr(lm_scoring, "DEALT_BYTES", 2000)
    few = {doc: text for doc, text in texts.items() if doc < 40}
    frame = spark.createDataFrame(list(few.items()), "doc_id bigint, text string")
    tokens = {doc: words(lowered(text)) for doc, text in few.items()}
    for row in lm_scoring.score_documents(frame, order).collect():
        expected = backoff_score(row["doc_id"], tokens, order)
        assert row["score"] == (None if expected is None else pytest.approx(expected))


def test_default_model_looks_beyond_word_pairs(spark):
    pairs_only, fluent = "the dog barks loud", "a cat sleeps well"
    others = ["see the dog", "dog barks", "barks loud", "a cat sleeps well", "cat sleeps well", "see a cat"]
    rows = list(enumerate([pairs_only, fluent, *others]))
    found = {row["doc_id"]: row["score"] for row in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    tokens = {doc: words(text) for doc, text in rows}
    assert found[0] == pytest.approx(backoff_score(0, tokens, 3)) != pytest.approx(backoff_score(0, tokens, 2))
    assert found[1] == pytest.approx(backoff_score(1, tokens, 3))


@pytest.mark.parametrize("crowded", [passage_dedup.CROWDED, 1])
def test_passages_are_cut_to_the_byte(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(passage_dedup, "DEALT_BYTES", 4000)
    seen, expected = set(), {}
    for doc, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(byte for byte, out in zip(data, gone) if not out))
    found = passage_dedup.repeated_passages(docs, crowded=crowded).collect()
    assert {row["doc_id"]: (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in found} == expected


@pytest.mark.parametrize("operator", [repetition.repetition_report, lm_scoring.score_documents, passage_dedup.repeated_passages])
def test_empty_tables_and_unnamed_rows(no_docs, unnamed_docs, operator):
    assert operator(no_docs).count() == 0
    assert operator(unnamed_docs).count() == 5
