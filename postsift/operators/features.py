"""Feature extraction: vectoriser terms, TF-IDF, raw counts and character bigrams.

A document is one row with a term array, whose terms are counted in place.  The
vocabulary is a DataFrame joined on ``term``: its frequent terms are sent to every
executor, and only rows with other terms are shuffled.
Sparse vectors are ``array<struct<term string, weight double>>`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from postsift.functions import text as T
from postsift.operators.lexicon import process_tokens
from postsift.session import BROADCAST_ROWS, materialize

VECTOR_TYPE = "array<struct<term:string,weight:double>>"
COUNTS_TYPE = ArrayType(StructType([StructField("term", StringType()), StructField("count", LongType())]))


def analyze(df: DataFrame, text: str, key: Sequence[str], stop_words: DataFrame | None, out: str = "terms") -> DataFrame:
    """Add the vectoriser's terms of ``text``: lower-cased runs of two or more word characters.

    Terms equal to a word of ``stop_words`` (column ``word``) are dropped.
    Null text gives an empty array.
    """
    with_terms = df.withColumn(out, T.analyze_words(text))
    if stop_words is None:
        return with_terms
    return process_tokens(with_terms, out, out, key, stop_words=stop_words)


def english_stop_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.where(F.col("lang") == "english").select("word")


def document_frequencies(docs: DataFrame, terms: str) -> DataFrame:
    """(term, df): documents containing each term at least once."""
    return (
        docs.select(F.explode(F.array_distinct(F.col(terms))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def fit_idf(docs: DataFrame, terms: str, max_df: float | None = None) -> DataFrame:
    """Vocabulary with df, kept flag and smoothed IDF, fitted on ``docs``.

    n counts every document, empty ones included.  A term is kept when
    ``df <= max_df * n``; ``idf = ln((1 + n) / (1 + df)) + 1``.
    """
    n = docs.select(F.count(F.lit(1))).scalar()
    dfs = document_frequencies(docs, terms)
    kept = F.lit(True) if max_df is None else (F.col("df") <= F.lit(max_df) * n)
    return materialize(dfs.select(
        "term",
        "df",
        kept.alias("kept"),
        (F.log((F.lit(1) + n) / (F.lit(1) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    ))


@F.arrow_udf(COUNTS_TYPE)
def count_terms(terms: pa.Array) -> pa.Array:
    """The distinct terms of each row and how often each occurs in it."""
    words = terms.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    known = max(1, len(words.dictionary))
    pairs, count = np.unique(row * known + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
    first = np.searchsorted(pairs, np.arange(len(terms) + 1) * known)
    found = pa.StructArray.from_arrays([words.dictionary.take(pa.array(pairs % known)), pa.array(count)], ["term", "count"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), found)


# Spark drops rows without terms before it lists the terms of the others, and would count them all
# again for that.  It never repeats a function that is not known to be deterministic.
count_terms = count_terms.asNondeterministic()


def term_counts(docs: DataFrame, key: Sequence[str], terms: Column | str) -> DataFrame:
    """(key..., term, count) for the distinct terms of each row, counted once and without a shuffle."""
    return docs.select(*key, count_terms(terms).alias("_counts")).select(*key, F.inline("_counts"))


def join_terms(rows: DataFrame, table: DataFrame, rarity: str = "idf", most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined on ``term`` to a stored ``table`` with one row per term.

    Most rows have one of few frequent terms.  The ``most`` terms of the lowest ``rarity``
    are sent to every executor; rows with another term are joined by a shuffle.
    """
    if table.count() <= most:
        return rows.join(F.broadcast(table), "term")
    bound = table.select(rarity).orderBy(rarity).limit(most + 1).agg(F.max(rarity)).first()[0]
    frequent = F.broadcast(table.where(F.col(rarity) < bound))
    others = rows.join(frequent, "term", "left_anti").join(table.where(F.col(rarity) >= bound), "term")
    return rows.join(frequent, "term").unionByName(others)


def tfidf_vectors(docs: DataFrame, key: Sequence[str], terms: str, vocab: DataFrame, out: str = "features") -> DataFrame:
    """(key..., features): L2-normalised TF-IDF over the kept vocabulary.

    Unknown terms are ignored; documents without a kept term get no row.
    """
    kept = vocab.where("kept").select("term", "idf")
    weighted = join_terms(term_counts(docs, key, terms), kept).select(
        *key, F.struct("term", (F.col("count") * F.col("idf")).alias("weight")).alias("tw")
    )
    grouped = weighted.groupBy(*key).agg(
        F.collect_list("tw").alias("_v"), F.sqrt(F.sum(F.col("tw.weight") * F.col("tw.weight"))).alias("_norm")
    )
    normalised = F.transform("_v", lambda e: F.struct(e["term"].alias("term"), (e["weight"] / F.col("_norm")).alias("weight")))
    return grouped.select(*key, normalised.alias(out))


def occurrences(docs: DataFrame, key: Sequence[str], terms: Column | str) -> DataFrame:
    """(key..., term, weight): a row of weight 1 for each place of the term array."""
    return docs.select(*key, F.explode(terms).alias("term"), F.lit(1.0).alias("weight"))


def explode_vectors(vectors: DataFrame, key: Sequence[str], features: str = "features") -> DataFrame:
    """(key..., term, weight) rows of a vector column."""
    return vectors.select(*key, F.inline(features))


def term_count_rows(docs: DataFrame, key: Sequence[str], terms: Column | str, vocab: DataFrame) -> DataFrame:
    """(key..., term, count) for every term a document contains of ``vocab`` (term, df)."""
    known = materialize(vocab.select("term", (-F.col("df")).alias("_rarity")))
    return join_terms(term_counts(docs, key, terms), known, "_rarity").select(*key, "term", "count")


def char_bigram_terms(text: Column | str) -> Column:
    """Bigram 'terms' of a text (see ``functions.text.char_bigrams``); null gives empty."""
    return T.char_bigrams(F.coalesce(text, F.lit("")))
