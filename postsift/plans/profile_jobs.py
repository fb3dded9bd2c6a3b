"""Profiling jobs over the two post exports: shapes, columns, counts, ranks, heads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import retweets as R
from postsift.functions.labels import event_key, remap_labels
from postsift.operators import profile as A
from postsift.operators import rows as W
from postsift.operators import sketches as SK
from postsift.sources.tables import POST_COLUMNS, SPLIT_TABLES, read_posts, read_splits


def _per_table(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    parts = [fn(read_posts(spark, data_dir, split), table) for split, table in SPLIT_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports stacked with a split column; nothing moved or sampled."""
    return read_splits(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_table(spark, data_dir, A.table_shape)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_table(spark, data_dir, A.column_info)


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_table(spark, data_dir, A.null_total)


def describe_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["text", "username", "image_ids", "label"]
    return _per_table(spark, data_dir, lambda df, t: A.describe_strings(df, t, cols))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct post ids per (split, event)."""
    return A.event_counts(read_splits(spark, data_dir)).select("split", "event", "posts")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct post ids per (split, raw label), before 'humor' is merged."""
    return A.label_counts(read_splits(spark, data_dir)).select("split", "label", "posts")


def event_count_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = A.event_counts(read_splits(spark, data_dir))
    return A.rank_counts(counts, "posts", "event", by=("split",)).select("split", "event", "posts", "rank")


def event_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and event: distinct posts, distinct fake and real posts, fake share."""
    posts = read_splits(spark, data_dir).where(F.col("image_ids").isNotNull() & F.col("label").isNotNull())
    label = remap_labels("label")
    out = (
        posts.withColumn("event", event_key("image_ids"))
        .withColumn("label", label)
        .groupBy("split", "event")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct(F.when(F.col("label") == "fake", F.col("post_id"))).alias("fake_posts"),
            F.count_distinct(F.when(F.col("label") == "real", F.col("post_id"))).alias("real_posts"),
        )
    )
    return out.withColumn("fake_share", F.col("fake_posts") / F.col("posts"))


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.value_counts(read_posts(spark, data_dir, "train"), "text", "rows")


def duplicate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_histogram(read_posts(spark, data_dir, "train"), "text")


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.first_rows(read_posts(spark, data_dir, "train"), "line_no", 5)


def event_sample(spark: SparkSession, data_dir: str, needle: str = "cyclonevera", limit: int = 61) -> DataFrame:
    """The first ``limit`` training posts whose image names contain ``needle``."""
    return W.filter_event(read_posts(spark, data_dir, "train"), needle, "line_no", limit)


def attach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_posts(spark, data_dir, "train").select("line_no", "text")
    return W.attach_frequency(train, "text").select("line_no", "text", "frequency")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dedup_keep_first(read_posts(spark, data_dir, "train"), ["text"], "line_no").select(*POST_COLUMNS)


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_posts(spark, data_dir, "train").where(F.col("label").isNotNull()).select("line_no")
    return W.positions(labelled, "line_no")


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts no default retweet test matches, renumbered in file order."""
    train = read_posts(spark, data_dir, "train")
    kept = train.where(~R.is_retweet("text"))
    return W.positions(kept, "line_no").select(*POST_COLUMNS, "position")


def retweet_share_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_posts(spark, data_dir, "train").where(F.col("image_ids").isNotNull())
    rt = R.is_retweet("text")
    return (
        train.withColumn("event", event_key("image_ids"))
        .withColumn("rt", rt)
        .groupBy("event")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("rt").alias("retweets"),
            F.count_if(F.col("rt") & F.col("label").isin("fake", "humor")).alias("fake_retweets"),
        )
        .select("event", "rows", "retweets", (F.col("retweets") / F.col("rows")).alias("share"), "fake_retweets")
    )


def approx_distinct_posts_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post ids per (split, event); small groups exact."""
    posts = with_event_rows(spark, data_dir)
    return SK.approx_distinct(posts, ("split", "event"), "post_id", "posts")


def with_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_splits(spark, data_dir).where(F.col("image_ids").isNotNull())
    return posts.select("split", event_key("image_ids").alias("event"), "post_id")


def approx_top_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most repeated training texts (at least 0.5% of rows), up to 20, with their counts."""
    return SK.heavy_hitters(read_posts(spark, data_dir, "train"), "text", 0.005, 20)


# Reference SQL (DuckDB) for the jobs above.
_EVENT = "split_part(image_ids, '_', 1)"
_SPLITS = "(SELECT 'train' AS split, * FROM train_posts UNION ALL SELECT 'test' AS split, * FROM test_posts)"

LOAD_SPLITS_SQL = f"SELECT * FROM {_SPLITS}"
TABLE_SHAPE_SQL = """
SELECT 'train_posts' AS table_name, count(*) AS rows, 8 AS columns FROM train_posts
UNION ALL SELECT 'test_posts', count(*), 8 FROM test_posts
"""
NULL_TOTAL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in POST_COLUMNS)
    + f" AS null_cells FROM {t}"
    for t in ("train_posts", "test_posts")
)
EVENT_COUNTS_SQL = f"""
SELECT split, {_EVENT} AS event, count(DISTINCT post_id) AS posts
FROM {_SPLITS} WHERE image_ids IS NOT NULL GROUP BY 1, 2
"""
LABEL_COUNTS_SQL = f"""
SELECT split, label, count(DISTINCT post_id) AS posts
FROM {_SPLITS} WHERE label IS NOT NULL GROUP BY 1, 2
"""
EVENT_COUNT_RANKING_SQL = f"""
SELECT split, event, posts,
       CAST(row_number() OVER (PARTITION BY split ORDER BY posts DESC, event) AS INTEGER) AS rank
FROM ({EVENT_COUNTS_SQL})
"""
EVENT_LABEL_SUMMARY_SQL = f"""
SELECT split, event, count(DISTINCT post_id) AS posts,
       count(DISTINCT post_id) FILTER (WHERE lbl = 'fake') AS fake_posts,
       count(DISTINCT post_id) FILTER (WHERE lbl = 'real') AS real_posts,
       (count(DISTINCT post_id) FILTER (WHERE lbl = 'fake')) / count(DISTINCT post_id) AS fake_share
FROM (SELECT split, post_id, {_EVENT} AS event,
             CASE WHEN label = 'humor' THEN 'fake' ELSE label END AS lbl
      FROM {_SPLITS} WHERE image_ids IS NOT NULL AND label IS NOT NULL)
GROUP BY 1, 2
"""
TEXT_VALUE_COUNTS_SQL = "SELECT text, count(*) AS rows FROM train_posts WHERE text IS NOT NULL GROUP BY 1"
DUPLICATE_HISTOGRAM_SQL = f"""
SELECT rows AS frequency, sum(rows) AS rows FROM ({TEXT_VALUE_COUNTS_SQL}) GROUP BY 1
"""
FIRST_ROWS_SQL = "SELECT * FROM train_posts ORDER BY line_no LIMIT 5"
EVENT_SAMPLE_SQL = (
    "SELECT * FROM train_posts WHERE contains(image_ids, 'cyclonevera') ORDER BY line_no LIMIT 61"
)
ATTACH_FREQUENCY_SQL = """
SELECT line_no, text,
       CASE WHEN text IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY text) END AS frequency
FROM train_posts
"""
DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY line_no) AS rn FROM train_posts) WHERE rn = 1
"""
RENUMBER_ROWS_SQL = """
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS position
FROM train_posts WHERE label IS NOT NULL
"""
COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
    f"'{'string' if c in ('text', 'username', 'image_ids', 'label') else 'timestamp' if c == 'posted_at' else 'bigint'}'"
    f" AS data_type, count({c}) AS non_null FROM {t}"
    for t in ("train_posts", "test_posts")
    for i, c in enumerate(POST_COLUMNS)
)
DESCRIBE_STRINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
        (SELECT count({c}) FROM {t}) AS non_null,
        (SELECT count(DISTINCT {c}) FROM {t}) AS distinct_values,
        (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
        coalesce((SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0)
          AS freq"""
    for t in ("train_posts", "test_posts")
    for c in ("text", "username", "image_ids", "label")
)
