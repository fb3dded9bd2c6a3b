"""Language profiles from labelled samples, and detection by naive Bayes over character n-grams.

Grams of a text are the substrings of one to three characters inside each
maximal run of Unicode letters of its lower-cased form, after links are
deleted.  Profiles are counts per (language, gram); detection sums log
probabilities of a post's grams per language with the shared linear scorer,
so profiles are joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import patterns as P
from postsift.functions import text as T
from postsift.operators import bayes as NB
from postsift.session import materialize

UNKNOWN = "N/A"
MAX_GRAM = 3


def char_grams(text: Column | str, max_n: int = MAX_GRAM) -> Column:
    """1- to ``max_n``-character substrings inside letter runs of the lower-cased, link-free text.

    Each length is one regular-expression pass: a lookahead capturing n
    letters matches at every position where n letters follow, which yields
    every n-letter substring of every letter run, overlapping ones included.
    """
    c = F.col(text) if isinstance(text, str) else text
    clean = T.strip_urls(F.lower(F.coalesce(c, F.lit(""))))
    per_n = [F.regexp_extract_all(clean, F.lit(rf"(?=([{P.LETTER}]{{{n}}}))"), 1) for n in range(1, max_n + 1)]
    return F.concat(*per_n)


def fit_language_profiles(samples: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, count, log_prob), plus one row per language with gram '' holding its prior.

    log_prob = ln((count + 1) / (T(l) + V)), with T(l) the grams of the
    language and V the distinct grams of all samples; the prior is
    ln(samples of l / all samples), over samples with non-null text.
    """
    usable = samples.where(F.col(text).isNotNull())
    grams = usable.select(F.col(lang).alias("lang"), F.explode(char_grams(text)).alias("gram"))
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("_t"))
    v = counts.select(F.count_distinct("gram")).scalar()
    probs = counts.join(totals, on="lang").select(
        "lang", "gram", "count", F.log((F.col("count") + 1) / (F.col("_t") + v)).alias("log_prob")
    )
    n = usable.select(F.count(F.lit(1))).scalar()
    priors = usable.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("count")).select(
        "lang", F.lit("").alias("gram"), "count", F.log(F.col("count") / n).alias("log_prob")
    )
    return materialize(probs.unionByName(priors))


def profile_model(profiles: DataFrame) -> NB.LinearModel:
    """The scoring model of a profile table.

    A gram unseen in a language scores ln(1 / (T(l) + V)) there.
    """
    grams = profiles.where(F.col("gram") != "")
    vocab = grams.select("gram").distinct().withColumnRenamed("gram", "term")
    totals = grams.groupBy("lang").agg(F.sum("count").alias("_t"))
    v = vocab.select(F.count(F.lit(1))).scalar()
    langs = totals.select(F.array_sort(F.collect_set("lang"))).scalar()
    grid = vocab.select("term", F.explode(langs).alias("label"))
    seen = grams.select(F.col("lang").alias("label"), F.col("gram").alias("term"), "log_prob")
    coefs = grid.join(seen, on=["label", "term"], how="left").join(
        totals.withColumnRenamed("lang", "label"), on="label"
    )
    coef = F.coalesce(F.col("log_prob"), F.log(F.lit(1.0) / (F.col("_t") + v)))
    bias = profiles.where(F.col("gram") == "").select(F.col("lang").alias("label"), F.col("log_prob").alias("bias"))
    return NB.LinearModel(materialize(bias), materialize(coefs.select("label", "term", coef.alias("coef"))))


def detect_language(docs: DataFrame, key: Sequence[str], text: str, profiles: DataFrame, out: str = "language") -> DataFrame:
    """Add ``out``: the best-scoring language of ``text``, or 'N/A' without a known gram.

    score(l) = prior(l) + sum over grams (repeats counted) of log_prob(l, g);
    scores are rounded to 9 decimals and ties go to the smaller code.
    """
    grams = docs.select(*key, F.explode(char_grams(text)).alias("term"), F.lit(1.0).alias("weight"))
    return NB.predict_terms(profile_model(profiles), docs, grams, key, out=out, empty_label=UNKNOWN)
