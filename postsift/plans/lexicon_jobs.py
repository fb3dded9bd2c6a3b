"""Stop-word removal, lemmatisation and the published cleaned-text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.functions.labels import event_key, remap_labels
from postsift.operators.lexicon import process_tokens
from postsift.session import publish, state_path
from postsift.sources.tables import (
    read_lemma_exceptions,
    read_lemma_lexicon,
    read_posts,
    read_splits,
    read_stop_words,
)

KEY = ("split", "line_no")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text without tokens equal to any listed stop word (all languages together)."""
    posts = read_splits(spark, data_dir).select(*KEY, T.tokenize("text").alias("tokens"))
    out = process_tokens(posts, "tokens", "kept", KEY, stop_words=read_stop_words(spark, data_dir))
    return out.select(*KEY, T.join_tokens(F.col("kept")).alias("out"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token of post text replaced by its noun lemma."""
    posts = read_splits(spark, data_dir).select(*KEY, T.tokenize("text").alias("tokens"))
    out = process_tokens(
        posts,
        "tokens",
        "lemmas",
        KEY,
        lexicon=read_lemma_lexicon(spark, data_dir),
        exceptions=read_lemma_exceptions(spark, data_dir),
    )
    return out.select(*KEY, T.join_tokens(F.col("lemmas")).alias("out"))


def prepared_posts(spark: SparkSession, data_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Both splits with event, remapped label and standard clean_text.

    clean_text: standard cleaning, stop words of every language dropped
    (case-sensitive), noun lemmas, single spaces; null text stays null.
    """
    posts = posts if posts is not None else read_splits(spark, data_dir)
    base = posts.select(
        *KEY,
        "post_id",
        event_key("image_ids").alias("event"),
        remap_labels("label").alias("label"),
        T.tokenize(T.clean_standard("text")).alias("tokens"),
    )
    out = process_tokens(
        base,
        "tokens",
        "lemmas",
        KEY,
        stop_words=read_stop_words(spark, data_dir),
        lexicon=read_lemma_lexicon(spark, data_dir),
        exceptions=read_lemma_exceptions(spark, data_dir),
    )
    return out.select(*KEY, "post_id", "event", "label", T.join_tokens(F.col("lemmas")).alias("clean_text"))


def publish_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both splits with clean_text as a Parquet table partitioned by split.

    The table is under the shared checkpoint folder; a rerun replaces it for everyone
    who reads it with ``read_published``.
    """
    base = state_path(spark, "tables", "cleaned_posts", data_dir)
    return publish(prepared_posts(spark, data_dir), base, ["split"]).select(
        "split", "line_no", "post_id", "event", "label", "clean_text"
    )


def cleaned_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts whose cleaned, lemmatised text is shared by two or more rows."""
    train = read_posts(spark, data_dir, "train").withColumn("split", F.lit("train"))
    prepared = prepared_posts(spark, data_dir, train).select("line_no", F.coalesce("clean_text", F.lit("")).alias("clean_text"))
    raw = train.select("line_no", "text", "label")
    joined = prepared.join(raw, on="line_no")
    groups = joined.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("text").alias("distinct_texts"),
        F.min("line_no").alias("first_line_no"),
        F.count_distinct("label").alias("labels"),
    )
    return groups.where(F.col("rows") >= 2)
