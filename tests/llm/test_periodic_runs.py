"""Runs of repeated words, against a plain search of every period."""

from __future__ import annotations

import random

from monthwise.llm import periodic_runs
from tests.llm.samples import words


def runs_of(tokens: list[str], min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(tokens)):
        start = 0
        while start + period < len(tokens):
            size = 0
            while start + size + period < len(tokens) and tokens[start + size] == tokens[start + size + period]:
                size += 1
            if size and size + period >= max(min_words, min_periods * period):
                found.setdefault((start, size + period), period)
            start += size + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(tokens: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(token for at, token in enumerate(tokens) if at not in dropped)


def periodic_texts(seed: int) -> list[str]:
    """Made-up texts of nested, touching and overlapping runs over few words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(300):
        tokens: list[str] = []
        for _ in range(rng.randint(1, 6)):
            part = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(1, 7)
            if rng.random() < 0.3:
                part = (part + ["d"]) * rng.randint(1, 5)
            tokens += part[: rng.randint(1, len(part))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(tokens))
    return [*texts, "w " * 5000, "a b\n" * 2000 + "a", " ".join(f"x{at % 700}" for at in range(6000))]


def test_runs_match_a_search_of_every_period(spark, texts):
    rows = [*texts.values(), *periodic_texts(5)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    found = {row["doc_id"]: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    several = 0
    for doc, text in enumerate(rows):
        tokens = words(text)
        runs = runs_of(tokens) if len(tokens) < 4000 else [tuple(run) for run in found[doc]["runs"]]
        assert [tuple(run) for run in found[doc]["runs"]] == runs, text
        assert found[doc]["n_words"] == len(tokens)
        assert found[doc]["collapsed"] == collapsed(tokens, runs)
        several += len(runs) > 1
    assert several > 50
    last = len(rows) - 3
    assert [[tuple(run) for run in found[doc]["runs"]] for doc in (last, last + 1, last + 2)] == [[(0, 5000, 1)], [(0, 4001, 2)], [(0, 6000, 700)]]


def test_odd_tables(no_docs, unnamed_docs):
    assert periodic_runs.periodic_runs(no_docs).collect() == []
    found = periodic_runs.periodic_runs(unnamed_docs).collect()
    assert sorted((row["doc_id"] or 0, row["n_words"]) for row in found) == [(0, 0), (0, 3), (7, 1), (7, 3), (7, 3)]
