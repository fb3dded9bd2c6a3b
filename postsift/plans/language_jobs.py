"""Language jobs: fitted profiles, detected languages, and counts and label mix per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.labels import remap_labels
from postsift.operators import language as LG
from postsift.sources.tables import read_language_samples, read_splits

KEY = ("split", "line_no")


def fit_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.fit_language_profiles(read_language_samples(spark, data_dir))


def detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits with ``language``."""
    profiles = LG.fit_language_profiles(read_language_samples(spark, data_dir))
    posts = read_splits(spark, data_dir).select(*KEY, "text", "label")
    return LG.detect_language(posts, KEY, "text", profiles)


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return detected(spark, data_dir).select(*KEY, "language")


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per detected language in each split, ranked by rows (ties to the smaller code)."""
    counts = detected(spark, data_dir).groupBy("split", "language").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("split").orderBy(F.col("rows").desc(), F.col("language"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def label_share_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix of posts per detected language in each split (humor merged into fake)."""
    labelled = detected(spark, data_dir).where(F.col("label").isNotNull()).withColumn("label", remap_labels("label"))
    counts = labelled.groupBy("split", "language", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("split", "language")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))
