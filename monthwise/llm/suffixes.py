"""Suffix arrays over the words of many texts, by prefix doubling in NumPy."""

from __future__ import annotations

import numpy as np

from monthwise.llm.texts import mixed, prefix_sums, window_names


def leading_keys(codes: np.ndarray, limits: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """The first few codes of every suffix packed in one integer, and how many they are.

    ``codes`` are positive; 0 stands for the end of a text. ``groups`` come first
    in the order where given, which keeps suffixes of different groups apart.
    """
    bits = int(codes.max(initial=1)).bit_length()
    spare = 62 - (int(groups.max(initial=1)).bit_length() if groups is not None else 0)
    depth = max(1, spare // bits)
    keys = groups.astype(np.int64) if groups is not None else np.zeros(len(codes), np.int64)
    positions = np.arange(len(codes))
    for step in range(depth):
        at = positions + step
        keys = (keys << bits) | np.where(at < limits, codes[np.minimum(at, len(codes) - 1)], 0)
    return keys, depth


def suffix_array(keys: np.ndarray, depth: int, limits: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Positions in the order of the suffixes that start there.

    ``keys`` order the suffixes by their first ``depth`` codes. Each round sorts
    only suffixes still tied, by the rank of what follows, and doubles the depth.
    Sorting stops at ``longest`` codes, or when ties are equal to their ends.
    """
    size = len(keys)
    order = np.argsort(keys)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied, heads = _ties(keys[order], slots)
    ranks[order] = heads
    slots = slots[tied]
    while len(slots) and (longest is None or depth < longest):
        members = order[slots]
        after = members + depth
        rest = np.where(after < limits[members], ranks[np.minimum(after, size - 1)] + 1, 0)
        pair = ranks[members] * (size + 1) + rest
        by = np.argsort(pair)
        members, pair = members[by], pair[by]
        order[slots] = members
        tied, heads = _ties(pair, slots)
        ranks[members] = heads
        slots = slots[tied & (rest[by] > 0)]
        depth *= 2
    return order


def _ties(keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted keys equal a neighbour, and the slot of the first equal key."""
    new = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
    firsts = np.flatnonzero(new[:-1])
    return ~(new[:-1] & new[1:]), np.repeat(slots[firsts], np.diff(np.append(firsts, len(keys))))


def common_prefixes(codes: np.ndarray, limits: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``left`` and ``right``."""
    sums = prefix_sums(mixed(codes.astype(np.uint64)))
    low = np.zeros(len(left), np.int64)
    high = np.minimum(limits[left] - left, limits[right] - right)
    while len(left) and (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = window_names(sums, left, left + middle) == window_names(sums, right, right + middle)
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    return low
