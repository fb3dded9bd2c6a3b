"""A fitted text classifier as two tables that can be stored, loaded and applied.

``terms`` has one row per vocabulary term: its IDF and a coefficient per class.
``classes`` has one row per class: its score for a text without terms.  Scoring joins
the terms of each text to the first table once and adds up per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.bayes import LinearModel, multinomial_nb
from postsift.operators.features import explode_vectors, fit_idf, join_terms, term_counts, tfidf_vectors
from postsift.session import is_published, materialize, publish, read_published


@dataclass
class TextModel:
    """``terms``: term, idf, coefs (in the order of the sorted labels); ``classes``: label, bias."""

    terms: DataFrame
    classes: DataFrame

    @classmethod
    def of(cls, vocabulary: DataFrame, model: LinearModel) -> TextModel:
        """Put a vocabulary (term, idf, kept) and the coefficients over it into one table."""
        coefs = model.coefs.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("label", "coef")))["coef"].alias("coefs"))
        return cls(materialize(vocabulary.where("kept").select("term", "idf").join(coefs, "term")), model.bias)

    def save(self, base: str) -> TextModel:
        """Publish the model below ``base``; returns the stored copy."""
        publish(self.terms, f"{base}/terms")
        publish(self.classes, f"{base}/classes")
        return self.load(self.terms.sparkSession, base)

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> TextModel:
        return cls(read_published(spark, f"{base}/terms"), read_published(spark, f"{base}/classes"))

    @staticmethod
    def is_saved(spark: SparkSession, base: str) -> bool:
        # The classes are written last.
        return is_published(spark, f"{base}/classes")

    def predict(self, docs: DataFrame, key: Sequence[str], terms: str = "terms", out: str = "prediction") -> DataFrame:
        """``docs`` with the class of the highest score in place of the column ``terms``.

        Weights are TF-IDF of length 1.  Scores are rounded to 9 decimals; ties go to the
        alphabetically first class, and a text without known terms gets the class that
        scores highest without any.
        """
        classes = self.classes.orderBy("label").collect()
        if not classes:
            raise ValueError("the model has no classes: no labelled training rows")
        weight = F.col("count") * F.col("idf")
        known = join_terms(term_counts(docs, key, terms), self.terms)
        sums = known.groupBy(*key).agg(
            F.sqrt(F.sum(weight * weight)).alias("_norm"),
            *[F.sum(weight * F.get("coefs", F.lit(i))).alias(f"_{i}") for i in range(len(classes))],
        )
        scored = docs.join(sums, list(key), "left")
        ranked = [
            F.struct(
                (-F.round(F.lit(c["bias"]) + F.coalesce(F.col(f"_{i}") / F.col("_norm"), F.lit(0.0)), 9)).alias("behind"),
                F.lit(c["label"]).alias("label"),
            )
            for i, c in enumerate(classes)
        ]
        best = F.array_min(F.array(*ranked))["label"]
        return scored.select(*[c for c in docs.columns if c != terms], best.alias(out))


def fit_on_tfidf(docs: DataFrame, max_df: float, key: Sequence[str] = ("line_no",)) -> tuple[DataFrame, LinearModel]:
    """The vocabulary of ``docs`` (key, label, terms), and multinomial naive Bayes on their TF-IDF."""
    vocabulary = fit_idf(docs, "terms", max_df)
    # The label goes with each vector, so weights need not be joined to the rows again.
    vectors = tfidf_vectors(docs, (*key, "label"), "terms", vocabulary)
    sums = explode_vectors(vectors, ["label"]).groupBy("label", "term").agg(F.sum("weight").alias("s"))
    return vocabulary, multinomial_nb(docs.select("label"), sums, vocabulary.where("kept").select("term"))


def fit_naive_bayes(docs: DataFrame, max_df: float, key: Sequence[str] = ("line_no",)) -> TextModel:
    """Multinomial naive Bayes on TF-IDF of ``docs`` (key, label, terms)."""
    return TextModel.of(*fit_on_tfidf(docs, max_df, key))
