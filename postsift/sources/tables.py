"""Readers for the Parquet tables a study works on.

Tables live as ``<data_dir>/<name>.parquet``.  Readers stay lazy: column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a post export, in stored order.
POST_COLUMNS = (
    "line_no",
    "post_id",
    "text",
    "user_id",
    "username",
    "image_ids",
    "posted_at",
    "label",
)
POST_SCHEMA = (
    "line_no BIGINT, post_id BIGINT, text STRING, user_id BIGINT, username STRING, "
    "image_ids STRING, posted_at TIMESTAMP, label STRING"
)
EXPORT_LINE_TABLE = "post_file_lines"
EXPORT_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_in_file BIGINT, line STRING"
TRAIN_TABLE = "train_posts"
TEST_TABLE = "test_posts"
SPLIT_TABLES = {"train": TRAIN_TABLE, "test": TEST_TABLE}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the training ('train') or test ('test') post export with its fixed schema."""
    return spark.read.schema(POST_SCHEMA).parquet(table_path(data_dir, SPLIT_TABLES[split]))


def load_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack training and test posts under one schema with a ``split`` column.

    Membership comes only from the source table: nothing is sampled or moved.
    """
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test"))
    )


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both post exports stacked, with ``split``."""
    return load_splits(read_posts(spark, data_dir, "train"), read_posts(spark, data_dir, "test"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_lemma_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_lexicon")


def read_lemma_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_exceptions")


def read_language_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_samples")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINE_TABLE)
