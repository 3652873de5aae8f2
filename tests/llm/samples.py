"""Small made-up corpora for the tests."""

from __future__ import annotations

import random
import re

WORDS = ["the", "Cat", "sat", "on", "a", "mat", "é", "ünder", "x1", "dog"]


def odd_texts(seed: int, size: int = 60) -> list[str | None]:
    """Random texts with shared passages, copies, near copies, blanks, nulls and one long text."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t", "a", "a" * 400, "é" * 120]
    for _ in range(size):
        parts = [rng.choice(passages)[rng.randint(0, 40) :] if rng.random() < 0.5 else " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 4))]
        texts.append("\n".join(parts))
    return [*texts, texts[-1], texts[-1] + " more", "\n".join(passages * 40)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
