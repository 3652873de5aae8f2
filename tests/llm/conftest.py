"""Tables of made-up documents, with a column name that operators also use."""

from __future__ import annotations

import pytest

from tests.llm.samples import odd_texts

SCHEMA = "doc_id bigint, text string, shard string, row_key string"


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(odd_texts(1)))


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(doc, text, None, "own") for doc, text in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def unnamed_docs(spark):
    """Null ids, repeated ids and repeated rows."""
    rows = [(None, "one two three", None, None), (None, None, None, None), (7, "one two three", None, None), (7, "one two three", None, None), (7, "else", None, None)]
    return spark.createDataFrame(rows, SCHEMA)
