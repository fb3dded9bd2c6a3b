"""Text quality by weak supervision: rules vote or abstain, their accuracies are learned.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
Expectation-maximisation estimates how far each rule can be trusted from how the
rules agree over the whole corpus, and a text is kept if the probability that it
is good, given all votes, reaches a threshold.  No single rule can reject a text.

Only the counts of distinct vote patterns (at most 3 to the number of rules) take
part in the estimation; every iteration is one aggregate over that small table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.tables import read_documents, words_of
from postsift.session import materialize

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# A word of letters alone, with at most one mark of punctuation behind it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"


def measure_texts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The measures that the rules look at, with the columns ``keep`` (all by default) in ``row``.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (of these, equal to an earlier one), n_repeat_words (words
    inside five-word windows that occur twice or more in the text), n_plain_words
    (letters and at most one mark of punctuation) and n_capitals (A-Z).
    A null text counts as empty and has zeros.
    """
    n = F.size("words")
    staged = (
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"),
        )
        .withColumn("words", words_of(F.col("body")))
        .withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn(
            "windows",
            F.when(
                n >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), n - WINDOW),
                    lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        # Only texts with a repeated window go through the sort below.
        .withColumn(
            "ordered",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn(
            "repeats",
            F.sort_array(
                F.transform(
                    F.filter(
                        "ordered",
                        lambda x, i: (x["hash"] == F.get("ordered", i - 1)["hash"])
                        | (x["hash"] == F.get("ordered", i + 1)["hash"]),
                    ),
                    lambda x: x["at"],
                )
            ),
        )
    )
    covered = F.aggregate(
        F.transform(
            "repeats",
            lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - at, F.lit(WINDOW))),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    return staged.select(
        "row",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("body", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count("body", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short to judge, or more than a fifth of the words in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def _vote(good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, -1 for no vote."""
    return F.when(bad, 0).when(good, 1).otherwise(-1)


def votes() -> dict[str, Column]:
    """The rules, over the columns of :func:`measure_texts`.

    Between its two limits a rule abstains, so that borderline texts are left to
    the other rules.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    length, copies = F.col("word_chars") / words, F.col("n_dup_lines") / lines
    capitals, plain = F.col("n_capitals") / chars, F.col("n_plain_words") / words
    return {
        "length": _vote(F.col("n_words") >= 30, F.col("n_words") < 10),
        "symbols": _vote(symbols < 0.05, symbols > 0.2),
        "plain_words": _vote(plain > 0.85, plain < 0.7),
        "word_length": _vote(length.between(3, 10), (length < 2.5) | (length > 14)),
        "lines": _vote((copies <= 0.1) & (F.col("n_lines") > 1), copies > 0.3),
        "repeats": _vote(repeats < 0.05, repeats > 0.2),
        "capitals": _vote(capitals < 0.15, capitals > 0.4),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and how often each rule is right about good and bad ones."""

    prior: float = 0.8
    right_if_good: dict[str, float] = field(default_factory=dict)
    right_if_bad: dict[str, float] = field(default_factory=dict)

    def posterior(self) -> Column:
        """Probability that a text is good, over columns named as the rules."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, good in self.right_if_good.items():
            bad = self.right_if_bad[rule]
            odds = odds + F.when(F.col(rule) == 1, math.log(good / (1 - bad))).when(
                F.col(rule) == 0, math.log((1 - good) / bad)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(voted: DataFrame, rules: list[str], rounds: int = 20) -> RuleModel:
    """Estimate the rule model from the votes of all texts.

    ``voted`` has one column of votes per rule.  A rule may turn out to say
    nothing, but never the opposite of what it means: it votes good for good texts
    at least as often as for bad ones.  This keeps the two classes from changing
    places.  The estimate starts at 0.8 for every rule; without rows it stays so.
    """
    patterns = materialize(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    model = RuleModel(0.8, dict.fromkeys(rules, 0.8), dict.fromkeys(rules, 0.8))
    for _ in range(rounds):
        good = F.col("n") * F.col("good")
        bad = F.col("n") - good
        sums = [F.sum(good).alias("good"), F.sum("n").alias("n")]
        for r in rules:
            voting = F.col(r) >= 0
            sums += [
                F.sum(F.when(voting, good)).alias(f"{r}_good"),
                F.sum(F.when(F.col(r) == 1, good)).alias(f"{r}_good_right"),
                F.sum(F.when(voting, bad)).alias(f"{r}_bad"),
                F.sum(F.when(F.col(r) == 0, bad)).alias(f"{r}_bad_right"),
            ]
        row = patterns.withColumn("good", model.posterior()).agg(*sums).first()
        if not row["n"]:
            break

        def share(right: float | None, of: float | None, least: float) -> float:
            # A hundredth of a vote at the starting accuracy: unused rules stay there.
            return round(min(0.99, max(least, ((right or 0) + 0.008) / ((of or 0) + 0.01))), 6)

        if_good = {r: share(row[f"{r}_good_right"], row[f"{r}_good"], 0.5) for r in rules}
        if_bad = {r: share(row[f"{r}_bad_right"], row[f"{r}_bad"], 1 - if_good[r]) for r in rules}
        after = RuleModel(round(min(0.99, max(0.5, row["good"] / row["n"])), 6), if_good, if_bad)
        if after == model:
            break
        model = after
    return model


def judge_texts(
    df: DataFrame, text: str = "text", keep: list[str] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Measures and verdict of every text: ``row``, the measures, ``base_failed``, ``quality``, ``kept``.

    ``row`` holds the columns named in ``keep`` (all by default) as a struct, so
    that no name can clash.  Null and empty texts fail the base rule, and texts that
    fail it take no part in the estimate.  Repeated
    rows are judged alike, each on its own.  ``quality`` is the probability that
    the text is good; a text is kept if it reaches ``threshold`` and passes the
    base rule.
    """
    rules = votes()
    measured = materialize(measure_texts(df, text, keep))
    voted = measured.select("*", *[vote.alias(rule) for rule, vote in rules.items()])
    base_failed = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    model = fit_rules(voted.where(~base_failed), list(rules))
    return (
        voted.withColumn("base_failed", base_failed)
        .withColumn("quality", model.posterior())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop(*rules)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_texts(read_documents(spark, data_dir), keep=["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *measures, "base_failed", "kept", "quality")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return judge_texts(docs).where("kept").select("row.*")
