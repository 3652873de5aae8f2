"""Near lines, near documents, mixtures and shards, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from monthwise.llm import line_dedup, mixing, sharding, simhash
from monthwise.llm.components import connected_components
from tests.llm.samples import lowered, words


def groups(nodes, links) -> dict:
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_edit_distance_and_near_lines(spark):
    rng = random.Random(2)
    lines = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(250)})
    frame = spark.createDataFrame([(line,) for line in [*lines, lines[0]]], "line string")
    pairs = frame.alias("l").crossJoin(frame.alias("r")).where("l.line < r.line").distinct()
    for edits in (1, 2):
        exact = F.levenshtein("l.line", "r.line")
        wrong = pairs.where(~line_dedup.edit_distance(F.col("l.line"), F.col("r.line"), edits).eqNullSafe(F.when(exact <= edits, exact)))
        assert wrong.count() == 0
        assert line_dedup.near_lines(frame, edits).count() == pairs.where(exact <= edits).count()


@pytest.mark.parametrize("letters", ["abcdefgé ", "bcdfghé "])
def test_longer_lines_may_differ_by_more_edits(spark, letters):
    rng = random.Random(3)
    lines = set()
    for size in [*range(8, 70, 3), 90, 127, 130, 260, 500, 790, 900, 1500]:
        line = "".join(rng.choice(letters) for _ in range(size))
        lines.add(line)
        for edits in {1, 2, 3, size // 20 + 1, max(size // 20, 1)}:
            for spread in (range(edits), range(0, size, -(-size // edits))):
                signs = list(line)
                for at in spread:
                    signs[at] = rng.choice(["", "X", signs[at] + "Y"])
                lines.add("".join(signs))
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    shorter = F.least(F.length("l.line"), F.length("r.line"))
    allowed = F.when(shorter >= 60, F.floor(shorter / 20)).when(shorter >= 32, 2).when(shorter >= 10, 1).otherwise(0)
    pairs = frame.alias("l").crossJoin(frame.alias("r")).where("l.line < r.line").where(F.levenshtein("l.line", "r.line") <= allowed)
    expected = {tuple(sorted(row)) for row in pairs.select(F.xxhash64("l.line"), F.xxhash64("r.line")).collect()}
    assert {(row["a"], row["b"]) for row in line_dedup.near_lines(frame).collect()} == expected


def test_lines_without_a_near_line_are_hardly_moved(spark):
    rng = random.Random(5)
    lines = spark.createDataFrame([("".join(rng.choice("abcdefgh ") for _ in range(400)),) for _ in range(200)], "line string")
    seeds, probes = line_dedup._seeds(lines, None), line_dedup._probes(lines)
    assert seeds.count() <= 200 * 21 < probes.count() / 4
    assert line_dedup._known(probes, seeds).count() <= 1.01 * seeds.count()


def test_repeated_lines_name_later_copies(spark):
    line = "This line is long enough to take part in it."
    rows = [(1, f"{line}\nshort"), (2, f"short\n{line[:-1]}!\n{line}"), (3, None), (None, "")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == {1: (2, 1, [], []), 2: (3, 2, [0, 2], [1]), 3: (0, 0, [], []), None: (0, 0, [], [])}


def test_components_equal_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randint(-50, 150), rng.randint(-50, 150)) for _ in range(120)] + [(1000 + at, 1001 + at) for at in range(40)] + [(5000, at) for at in range(5001, 5040)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {row["node"]: row["root"] for row in found} == groups({node for link in links for node in link}, links)
    assert len(found) == len({node for link in links for node in link})


def fingerprint(text: str | None) -> int:
    tokens = words(lowered(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[at : at + 4]), seed=42) for at in range(max(len(tokens) - 3, min(len(tokens), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 3)
    prints = {doc: fingerprint(text) for doc, text in texts.items()}
    for bits in (4, 14):
        links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
        expected = groups(prints, links)
        found = simhash.near_duplicates(docs, max_bits=bits).collect()
        assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in found} == prints
        assert {row["doc_id"]: row["component_id"] for row in found} == expected
        kept = simhash.drop_near_duplicates(docs, max_bits=bits)
        assert kept.columns == docs.columns
        assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_of_odd_rows(no_docs, unnamed_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert Counter(row["component_id"] for row in simhash.near_duplicates(unnamed_docs).collect()) == {7: 4, None: 1}
    assert simhash.drop_near_duplicates(unnamed_docs).count() == 3


def test_budgets_go_to_siblings_first():
    available = {("web", "en"): 10, ("web", "de"): 1000, ("books", "en"): 1000}
    mixture = mixing.Mixture({("web",): 3.0}, max_epochs=1)
    assert mixing.split_budget(available, 400, mixture) == {("web", "en"): 10, ("web", "de"): 290, ("books", "en"): 100}
    assert mixing.split_budget(available, 10**6, mixture) == available
    assert mixing.split_budget({}, 5, mixture) == {}


def test_mixture_draws_whole_epochs_and_a_prefix(spark, no_docs):
    rows = [(doc, "word " * (doc % 5), "big" if doc % 10 else "small") for doc in range(2000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, epoch string")
    drawn = mixing.mix_sources(docs, [F.col("epoch")], mixing.Mixture(budget_share=0.5, max_epochs=3, seed=5))
    tokens = Counter()
    times = Counter()
    for row in drawn.collect():
        tokens[row["epoch"]] += len(words(row["text"]))
        times[row["doc_id"], row["epoch_"]] += 1
    assert drawn.columns == ["doc_id", "text", "epoch", "epoch_"]
    assert max(times.values()) == 1
    total = sum(len(words(text)) for _, text, _ in rows)
    assert total / 2 - 10 <= sum(tokens.values()) <= total / 2
    assert mixing.mix_sources(no_docs, [F.col("shard")], mixing.Mixture()).count() == 0


def test_shards_are_contiguous_and_balanced(docs, texts, no_docs, unnamed_docs):
    rows = sorted(sharding.assign_shards(docs, 5).collect(), key=lambda row: row["doc_id"])
    sizes = [len((texts[row["doc_id"]] or "").encode()) + 16 for row in rows]
    assert [row["size"] for row in rows] == sizes
    assert [row["shard"] for row in rows] == sorted(row["shard"] for row in rows)
    for shard in {row["shard"] for row in rows}:
        own = [row for row in rows if row["shard"] == shard]
        assert [row["slot"] for row in own] == list(range(len(own)))
        assert sum(row["size"] for row in own) <= sum(sizes) / 5 + max(sizes)
    whole = sharding.shard_documents(docs, 5)
    assert whole.columns == [*docs.columns, "shard_", "slot"]
    assert Counter(map(tuple, whole.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert sharding.assign_shards(no_docs, 3).count() == 0
    assert sorted(row["slot"] for row in sharding.shard_documents(unnamed_docs, 1).collect()) == [0, 1, 2, 3, 4]
