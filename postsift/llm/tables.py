"""Helpers shared by the corpus operators: input tables, words, size-checked broadcasts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import materialize
from postsift.sources.tables import read_table

# What parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
# Rows up to which a side of a join is small enough to be sent to every executor.
BROADCAST_ROWS = 100_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def words_of(text: Column) -> Column:
    """Words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def small_side(df: DataFrame) -> DataFrame:
    """Store ``df`` and mark it for broadcasting if it is small.

    The rows are counted first; a larger table is returned unmarked, so that
    Spark joins it by a shuffle.  The result is the same either way.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def tokenizer_model(path: str | None = None) -> str:
    """A SentencePiece model: the given file, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
