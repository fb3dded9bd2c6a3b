"""Naive Bayes models and the shared linear scorer.

A fitted model is two DataFrames: per class a bias (the log prior, plus a
constant for Bernoulli models) and per (class, term) a coefficient.  Scoring
joins each document's sparse features to the per-term coefficient arrays,
sums per document, and takes the arg-max; documents with no known term score
the bias alone.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.features import explode_vectors, join_terms
from postsift.session import materialize


@dataclass
class LinearModel:
    """Per-class bias (label, bias) and per-term coefficients (label, term, coef)."""

    bias: DataFrame
    coefs: DataFrame

    def class_table(self) -> DataFrame:
        return self.bias.select("label", "bias")


def _class_grid(terms: DataFrame, classes: DataFrame) -> DataFrame:
    """Every (label, term) pair, built by exploding the (small) class list into each term row."""
    labels = classes.select(F.array_sort(F.collect_set("label"))).scalar()
    return terms.select("term", F.explode(labels).alias("label"))


def fit_multinomial_nb(
    rows: DataFrame,
    vectors: DataFrame,
    key: Sequence[str],
    vocab_terms: DataFrame,
    alpha: float = 1.0,
) -> LinearModel:
    """Multinomial naive Bayes on (possibly fractional) feature weights.

    ``rows`` holds every training row (key, label), including rows without
    features; ``vectors`` holds (key, features); ``vocab_terms`` the
    vocabulary (term).
    """
    weights = explode_vectors(vectors, key).join(rows.select(*key, "label"), on=list(key))
    return multinomial_nb(rows, weights.groupBy("label", "term").agg(F.sum("weight").alias("s")), vocab_terms, alpha)


def multinomial_nb(rows: DataFrame, sums: DataFrame, vocab_terms: DataFrame, alpha: float = 1.0) -> LinearModel:
    """Multinomial naive Bayes from the summed weight ``s`` of each (label, term) that occurs.

    ``rows`` holds the ``label`` of every training row.  bias = ln(n_c / n);
    coef = ln((S(c,t) + alpha) / (sum_t S(c,t) + alpha * V)).
    """
    sums = materialize(sums)
    n = rows.select(F.count(F.lit(1))).scalar()
    classes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    bias = classes.select("label", F.log(F.col("n_c") / n).alias("bias"))
    totals = sums.groupBy("label").agg(F.sum("s").alias("total"))
    v = vocab_terms.select(F.count(F.lit(1))).scalar()
    grid = _class_grid(vocab_terms, classes).join(sums, on=["label", "term"], how="left").join(
        totals, on="label", how="left"
    )
    coef = F.log((F.coalesce("s", F.lit(0.0)) + alpha) / (F.coalesce("total", F.lit(0.0)) + F.lit(alpha) * v))
    return LinearModel(materialize(bias), materialize(grid.select("label", "term", coef.alias("coef"))))


def fit_bernoulli_nb(docs: DataFrame, terms: str, vocab_terms: DataFrame, alpha: float = 1.0) -> LinearModel:
    """Bernoulli naive Bayes on the presence of terms in ``docs`` (label, terms).

    p = (df(c,t) + alpha) / (n_c + 2 alpha).  bias = ln(n_c / n) plus
    sum over the vocabulary of ln(1 - p); coef = ln(p / (1 - p)) for a
    present term.
    """
    n = docs.select(F.count(F.lit(1))).scalar()
    classes = materialize(docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c")))
    present = docs.select("label", F.explode(F.array_distinct(terms)).alias("term"))
    dfs = present.groupBy("label", "term").agg(F.count(F.lit(1)).alias("dfc"))
    grid = _class_grid(vocab_terms, classes).join(dfs, on=["label", "term"], how="left").join(classes, on="label")
    p = (F.coalesce("dfc", F.lit(0)) + alpha) / (F.col("n_c") + 2 * alpha)
    per_term = materialize(grid.select("label", "term", p.alias("p")))
    absent = per_term.groupBy("label").agg(F.sum(F.log(1 - F.col("p"))).alias("absent"))
    bias = classes.join(absent, on="label", how="left").select(
        "label", (F.log(F.col("n_c") / n) + F.coalesce("absent", F.lit(0.0))).alias("bias")
    )
    coefs = per_term.select("label", "term", (F.log(F.col("p")) - F.log(1 - F.col("p"))).alias("coef"))
    return LinearModel(materialize(bias), materialize(coefs))


def model_table(model: LinearModel) -> DataFrame:
    """(label, term, log_prob): coefficients plus one row per class with term '' holding the bias."""
    return model.coefs.select("label", "term", F.col("coef").alias("log_prob")).unionByName(
        model.bias.select("label", F.lit("").alias("term"), F.col("bias").alias("log_prob"))
    )


# Most classes a model may have; its per-class parameters are fetched to the driver.
MAX_CLASSES = 10_000


def class_parameters(model: LinearModel) -> tuple[list[str], list[float]]:
    """Class labels in sorted order and their biases (checked to be a small list)."""
    n = model.bias.count()
    if n > MAX_CLASSES:
        raise ValueError(f"{n} classes exceed the limit of {MAX_CLASSES}")
    if n == 0:
        raise ValueError("the model has no classes: no labelled training rows")
    rows = model.bias.orderBy("label").collect()
    return [r["label"] for r in rows], [float(r["bias"]) for r in rows]


def predict(
    model: LinearModel,
    docs: DataFrame,
    vectors: DataFrame,
    key: Sequence[str],
    decimals: int = 9,
    out: str = "prediction",
    empty_label: str | None = None,
) -> DataFrame:
    """Add ``out`` to every row of ``docs``: the class with the highest score for its ``vectors``."""
    return predict_terms(model, docs, explode_vectors(vectors, key), key, decimals, out, empty_label)


def predict_terms(
    model: LinearModel,
    docs: DataFrame,
    weights: DataFrame,
    key: Sequence[str],
    decimals: int = 9,
    out: str = "prediction",
    empty_label: str | None = None,
) -> DataFrame:
    """Add ``out`` to every row of ``docs``: the class with the highest score.

    ``weights`` has rows (key, term, weight); a term may have several, which add up.
    score(c) = bias(c) + sum_t x_t coef(c,t).  Scores are rounded to
    ``decimals`` before the arg-max; ties go to the alphabetically first class.
    With ``empty_label``, rows without any known feature get that label
    instead of the class with the largest bias.
    """
    labels, biases = class_parameters(model)
    per_term = model.coefs.groupBy("term").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("label", "coef"))), lambda e: e["coef"]).alias("coefs"),
        # The more frequent a term is in some class, the larger its coefficient there.
        (-F.max("coef")).alias("_rarity"),
    )
    # Texts add up their frequent terms before any shuffle.
    contrib = (
        join_terms(weights, materialize(per_term), "_rarity")
        .groupBy(*key)
        .agg(F.array(*[F.sum(F.col("weight") * F.get("coefs", F.lit(i))) for i in range(len(labels))]).alias("_c"))
    )
    scored = docs.join(contrib, on=list(key), how="left")
    totals = F.array(
        *[F.lit(bias) + F.coalesce(F.get("_c", F.lit(i)), F.lit(0.0)) for i, bias in enumerate(biases)]
    )
    ranked = F.transform(totals, lambda t, i: F.struct(F.round(t, decimals).alias("score"), (-i).alias("neg_i")))
    best = F.array_max(ranked)["neg_i"]
    choice = F.get(F.array(*[F.lit(x) for x in labels]), -best)
    if empty_label is not None:
        choice = F.when(F.col("_c").isNull(), F.lit(empty_label)).otherwise(choice)
    return scored.withColumn(out, choice).drop("_c")
