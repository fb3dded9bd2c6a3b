"""Evaluation of predictions: accuracy, F1, binary reports and confusion matrices.

Each metric is one aggregate over (label, prediction) rows, grouped by any
extra columns (a model name, an event), so several models are scored in one
pass over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def evaluated(pred: DataFrame, label: str = "label") -> DataFrame:
    """Rows that can be scored: those with a non-null label."""
    return pred.where(F.col(label).isNotNull())


def accuracy(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, correct, accuracy and accuracy_pct (null when there are no rows)."""
    hit = F.col(label) == F.col(prediction)
    agg = evaluated(pred, label).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(hit, F.lit(False))).alias("correct")
    )
    acc = _ratio(F.col("correct"), F.col("rows"))
    return agg.select(*by, "rows", "correct", acc.alias("accuracy"), (acc * 100).alias("accuracy_pct"))


def confusion_counts(
    pred: DataFrame, positive: str, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """tp, fp, tn, fn with ``positive`` as the positive class and every other label negative."""
    y = F.col(label) == positive
    p = F.coalesce(F.col(prediction) == positive, F.lit(False))
    return evaluated(pred, label).groupBy(*by).agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )


def f1_from_counts(tp: Column, fp: Column, fn: Column, zero_when_undefined: bool = True) -> Column:
    """2tp / (2tp + fp + fn); 0 (or null) when the denominator is 0."""
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    return F.coalesce(f1, F.lit(0.0)) if zero_when_undefined else f1


def f1_scores(pred: DataFrame, classes: Sequence[str] = ("fake", "real"), by: Sequence[str] = ()) -> DataFrame:
    """One row per positive class: tp, fp, fn and F1 (0 when undefined); the predictions are read once."""
    p = F.coalesce("prediction", F.lit(""))
    counted = [
        F.struct(
            F.lit(c).alias("positive_class"),
            F.count_if((F.col("label") == c) & (p == c)).alias("tp"),
            F.count_if((F.col("label") != c) & (p == c)).alias("fp"),
            F.count_if((F.col("label") == c) & (p != c)).alias("fn"),
        )
        for c in classes
    ]
    rows = evaluated(pred).groupBy(*by).agg(F.array(*counted).alias("_counts")).select(*by, F.inline("_counts"))
    return rows.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def binary_report(pred: DataFrame, positive: str = "fake", negative: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1; null ratios on zero denominators.

    With ``negative`` given (the strict form), only rows labelled exactly
    ``positive`` or ``negative`` are counted.
    """
    rows = pred if negative is None else pred.where(F.col("label").isin(positive, negative))
    counts = confusion_counts(rows, positive, by)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    staged = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return staged.withColumn("f1", f1)


def count_outcomes(pred: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., label, prediction, n): the only pass over the predictions that all scores need."""
    return pred.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _scores_of_counts(counts: DataFrame, by: Sequence[str], positive: str, other: str) -> DataFrame:
    y, p = F.col("label"), F.coalesce("prediction", F.lit(""))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    sums = counts.where("label IS NOT NULL").groupBy(*by).agg(
        F.sum("n").alias("rows"),
        rows(y == p).alias("_correct"),
        rows((y == positive) & (p == positive)).alias("tp"),
        rows((y != positive) & (p == positive)).alias("fp"),
        rows((y != positive) & (p != positive)).alias("tn"),
        rows((y == positive) & (p != positive)).alias("fn"),
        rows((y == other) & (p == other)).alias("_tp"),
        rows((y != other) & (p == other)).alias("_fp"),
        rows((y == other) & (p != other)).alias("_fn"),
    )
    return sums.select(
        *by,
        "rows",
        _ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
        *("tp", "fp", "tn", "fn"),
        f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias(f"f1_{positive}"),
        f1_from_counts(F.col("_tp"), F.col("_fp"), F.col("_fn")).alias(f"f1_{other}"),
    )


def model_scores(pred: DataFrame, by: Sequence[str], positive: str = "fake", other: str = "real") -> DataFrame:
    """Per group: rows, accuracy, counts with ``positive`` as the positive class, and F1 of both classes.

    Groups without a labelled row have no row.
    """
    return _scores_of_counts(count_outcomes(pred, by), by, positive, other)


def confusion_matrices(counts: DataFrame, classes: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., actual, predicted, n) of every group for every ordered pair of ``classes`` (column ``label``).

    ``counts`` comes from ``count_outcomes``; pairs that do not occur have n = 0.
    """
    labels = classes.select(F.array_sort(F.collect_set("label"))).scalar()
    pairs = counts.select(*by).distinct().withColumn("actual", F.explode(labels)).withColumn("predicted", F.explode(labels))
    found = counts.select(*by, F.col("label").alias("actual"), F.col("prediction").alias("predicted"), "n")
    return pairs.join(found, [*by, "actual", "predicted"], "left").na.fill(0, ["n"])


def matrices_with_scores(counts: DataFrame, classes: DataFrame, by: Sequence[str]) -> DataFrame:
    """The confusion matrices with each group's rows, accuracy and F1 on all of its rows."""
    return confusion_matrices(counts, classes, by).join(_scores_of_counts(counts, by, "fake", "real"), list(by))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(actual, predicted, n) for every ordered pair of classes, zero cells included.

    Classes are the union of evaluated labels and predictions; the pair grid is
    generated from that small class list, then left-joined to the counts.
    """
    rows = evaluated(pred, label)
    counts = rows.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = (
        rows.select(F.col(label).alias("c"))
        .unionByName(rows.select(F.col(prediction).alias("c")))
        .where(F.col("c").isNotNull())
        .agg(F.array_sort(F.collect_set("c")).alias("cs"))
    )
    grid = classes.select(F.explode("cs").alias("actual"), "cs").select("actual", F.explode("cs").alias("predicted"))
    return grid.join(counts, on=["actual", "predicted"], how="left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
