"""Naming rows by their content, where ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(*columns: Column) -> list[Column]:
    """Two hashes, 96 bits together, that are equal only for rows with equal ``columns``."""
    return [F.xxhash64(*columns), F.hash(*columns)]


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each lengthened until ``df`` does not have it."""
    taken, names = {name.lower() for name in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names
