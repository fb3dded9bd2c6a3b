"""Stop-word removal and noun lemmatisation over token arrays.

Word lists are dimension tables.  When a list is within ``LITERAL_LIMIT``
entries (checked with a count before anything is fetched) it is shipped to the
tasks inside the expression: membership becomes a hash-set lookup, lemmas are found
once per distinct token of a batch, and every post is processed in place with no shuffle.  Larger lists take the join path:
distinct tokens are resolved against the list with shuffle joins, and the
rewritten tokens are regrouped per post by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.patterns import NOUN_SUFFIX_RULES

# Largest word list shipped inside an expression; beyond it the join path is used.
LITERAL_LIMIT = 50_000


def small_values(df: DataFrame, col: str, limit: int = LITERAL_LIMIT) -> list[str] | None:
    """Distinct non-null values of ``col`` when there are at most ``limit`` of them, else None."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    if values.limit(limit + 1).count() > limit:
        return None
    return sorted(r[0] for r in values.collect())


@dataclass
class Lemmatizer:
    """Noun lemmas from a lexicon of lemmas and a table of irregular forms.

    Candidates for a token are the token itself, then its irregular lemmas (in
    code-point order) if it has any, otherwise its suffix rewrites in rule
    order.  The shortest candidate found in the lexicon wins, ties to the
    earliest; with none found the token stays.  Matching is case-sensitive.
    """

    lemmas: list[str]
    exceptions: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.known = frozenset(self.lemmas)

    @classmethod
    def from_tables(cls, lexicon: DataFrame, exceptions: DataFrame, limit: int = LITERAL_LIMIT) -> Lemmatizer | None:
        """Fetch both tables after checking their size; None when either is too large."""
        lemmas = small_values(lexicon, "lemma", limit)
        if lemmas is None:
            return None
        pairs = exceptions.select("form", "lemma").where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
        if pairs.limit(limit + 1).count() > limit:
            return None
        exc: dict[str, list[str]] = {}
        for form, lemma in pairs.distinct().collect():
            exc.setdefault(form, []).append(lemma)
        return cls(lemmas, {k: sorted(v) for k, v in exc.items()})

    def lemma(self, token: str) -> str:
        rewrites = [token[: -len(suffix)] + rep for suffix, rep in NOUN_SUFFIX_RULES if token.endswith(suffix)]
        found = [c for c in [token, *self.exceptions.get(token, rewrites)] if c in self.known]
        return min(found, key=len, default=token)

    def apply(self, tokens: Column) -> Column:
        """The lemma of every token; each distinct token of a batch of rows is looked up once."""

        @F.arrow_udf("array<string>")
        def lemmatize(tokens: pa.Array) -> pa.Array:
            words = tokens.flatten().dictionary_encode()
            lemmas = pa.array([self.lemma(w) for w in words.dictionary.to_pylist()], pa.string())
            ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            return pa.ListArray.from_arrays(offsets, lemmas.take(words.indices), mask=tokens.is_null())

        return lemmatize(tokens)


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens equal to one of ``words`` (case-sensitive), keeping order and repeats."""
    words = list(words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def _explode_tokens(df: DataFrame, key: Sequence[str], tokens: str) -> DataFrame:
    return df.select(*key, F.posexplode(tokens).alias("_pos", "_tok"))


def _regroup(df: DataFrame, exploded: DataFrame, key: Sequence[str], tokens: str, out: str) -> DataFrame:
    grouped = exploded.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_t"))
    rebuilt = df.join(grouped, on=list(key), how="left")
    value = F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.transform("_t", lambda s: s["_tok"]), F.array().cast("array<string>"))
    )
    return rebuilt.withColumn(out, value).drop("_t")


def _lemma_map(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for every distinct token, resolved with joins (large word lists)."""
    distinct = tokens.select(F.col("_tok").alias("token")).distinct()
    exc = exceptions.groupBy("form").agg(F.array_sort(F.collect_set("lemma")).alias("exc"))
    t = F.col("token")
    rewrites = F.filter(
        F.array(
            *[
                F.when(t.endswith(s), F.concat(F.left(t, F.length(t) - len(s)), F.lit(r)))
                for s, r in NOUN_SUFFIX_RULES
            ]
        ),
        lambda c: c.isNotNull(),
    )
    cands = distinct.join(exc, distinct["token"] == exc["form"], "left").select(
        "token", F.posexplode(F.concat(F.array(t), F.coalesce(F.col("exc"), rewrites))).alias("i", "cand")
    )
    hits = cands.join(lexicon.select(F.col("lemma").alias("cand")).distinct(), on="cand", how="left_semi")
    best = hits.groupBy("token").agg(F.min(F.struct(F.length("cand").alias("n"), "i", "cand")).alias("b"))
    return best.select("token", F.col("b.cand").alias("lemma"))


def process_tokens(
    df: DataFrame,
    tokens: str,
    out: str,
    key: Sequence[str],
    stop_words: DataFrame | None = None,
    extra_stop: Sequence[str] = (),
    lexicon: DataFrame | None = None,
    exceptions: DataFrame | None = None,
    limit: int = LITERAL_LIMIT,
) -> DataFrame:
    """Drop stop words, then lemmatise, writing the token array to ``out``.

    ``stop_words`` has a ``word`` column; ``lexicon`` a ``lemma`` column and
    ``exceptions`` ``form`` and ``lemma``.  ``key`` must identify a row.
    """
    words = list(extra_stop)
    stop_small = True
    if stop_words is not None:
        listed = small_values(stop_words, "word", limit)
        stop_small = listed is not None
        words += listed or []
    lemmatizer = None
    lemma_small = True
    if lexicon is not None:
        lemmatizer = Lemmatizer.from_tables(lexicon, exceptions, limit)
        lemma_small = lemmatizer is not None

    if stop_small and lemma_small:
        c = drop_words(F.col(tokens), words)
        if lemmatizer is not None:
            c = lemmatizer.apply(c)
        return df.withColumn(out, c)

    # Join path for word lists too large to ship inside an expression.
    exploded = _explode_tokens(df, key, tokens)
    if stop_words is not None:
        stop = stop_words.select(F.col("word").alias("_tok")).distinct()
        exploded = exploded.where(~F.col("_tok").isin(list(extra_stop))) if extra_stop else exploded
        exploded = exploded.join(stop, on="_tok", how="left_anti")
    if lexicon is not None:
        mapping = _lemma_map(exploded, lexicon, exceptions)
        exploded = exploded.join(mapping.withColumnRenamed("token", "_tok"), on="_tok", how="left").select(
            *key, "_pos", F.coalesce("lemma", "_tok").alias("_tok")
        )
    return _regroup(df, exploded, key, tokens, out)
