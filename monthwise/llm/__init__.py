"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents: near-duplicate lines,
benchmark decontamination, source mixing, language-model scores, near-duplicate
documents, repetition rules, secret scans, pseudonyms, repeated passages and
balanced shards. ``corpus_queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
