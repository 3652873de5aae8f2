"""Incidence matrices in compressed sparse rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from monthwise.llm.texts import spread


@dataclass(frozen=True)
class Incidence:
    """Row ``i`` holds ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, begins: np.ndarray, ends: np.ndarray, width: int) -> Incidence:
        """Row ``i`` holds the columns from ``begins[i]`` up to ``ends[i]``."""
        sizes = ends - begins
        return cls(np.append(0, np.cumsum(sizes)), spread(begins, sizes), width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Incidence(np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width))), rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry of the product, in order.

        Gustavson's way: a row of the product is the sum of those rows of ``other``
        that this matrix's row names. All rows are summed up at once, by sorting.
        """
        sizes = np.diff(other.starts)[self.columns]
        columns = other.columns[spread(other.starts[self.columns], sizes)]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        keys, values = np.unique(rows * other.width + columns, return_counts=True)
        return keys // max(other.width, 1), keys % max(other.width, 1), values
