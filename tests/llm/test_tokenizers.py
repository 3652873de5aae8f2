"""Token ids equal those of the libraries on whole texts, and decode to the same bytes."""

from __future__ import annotations

import os

import numpy as np
import pytest

from monthwise.llm import byte_pairs

ODD = [" x \x1c!\x1cy", "a  b", "it's  3½\r\n\r\n ok", "<|endoftext|> \U0001f600​́", "tabs\t\t \n end  "]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_decode_to_the_text(spark, docs, texts, ranks):
    encoder = byte_pairs.Encoder(ranks)
    found = {row["doc_id"]: row for row in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        ids = np.frombuffer(found[doc]["tokens"], "<u4")
        assert ids.tolist() == encoder._split.encode_ordinary(text or "")
        assert found[doc]["n_tokens"] == len(ids)
        assert bytes(found[doc]["content"]) == (text or "").encode()


def test_parts_give_the_ids_of_the_whole_text(ranks, texts):
    encoder = byte_pairs.Encoder(ranks)
    blanks = [" " * 5000 + "x", "x" + "\n" * 4999 + " y", "a " + "\t" * 6000, " " * 4096 + "\x1c" * 4096 + "b"]
    for text in [*texts.values(), *ODD, " ".join(ODD * 5), *blanks, "".join(blanks)]:
        for size in (1, 7, 50):
            cut = list(byte_pairs.parts(text or "", size))
            assert "".join(part for part, _ in cut) == (text or "")
            ids = [number for part, blank in cut for number in (encoder._piece if blank else encoder._split).encode_ordinary(part)]
            assert ids == encoder._split.encode_ordinary(text or "")


def test_very_long_texts(ranks):
    encoder = byte_pairs.Encoder(ranks)
    for text in [" " * 1_000_000 + "x", "\n" * 700_000, "ab" * 500_000, "word " * 200_000]:
        assert encoder.decode(encoder.encode(text)) == text.encode()


def test_odd_tables(no_docs, unnamed_docs, ranks):
    assert byte_pairs.encode_texts(no_docs, ranks).collect() == []
    found = byte_pairs.decode_tokens(byte_pairs.encode_texts(unnamed_docs, ranks), ranks).collect()
    assert sorted((row["doc_id"] or 0, row["content"].decode()) for row in found) == [(0, ""), (0, "one two three"), (7, "else"), (7, "one two three"), (7, "one two three")]
