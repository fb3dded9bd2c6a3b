"""Structured Streaming jobs: ingest, cleaning, running counts, hourly volumes and scoring.

Sources are Parquet files read as they arrive.  Every query keeps its progress
and state in a checkpoint under the shared checkpoint folder (one per job and
input), so a stop and a restart resume without loss.  Sinks only append:

* stateless results go to Spark's file sink, whose commit log gives
  exactly-once output;
* batches that a batch job works on, such as parsing and scoring, are appended under their
  number, so a batch that is tried again takes the place of the first try;
* stateful aggregates run in update mode and append each batch's changed
  rows with the batch id; the table's value for a key is the row of its
  latest batch, so a retried batch (same id, same rows) changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions import retweets as R
from postsift.functions.labels import event_key, remap_labels
from postsift.operators import features as FX
from postsift.operators.text_model import TextModel, fit_naive_bayes
from postsift.plans import lexicon_jobs as LX
from postsift.plans.bayes_jobs import training_terms
from postsift.session import append_batch, is_published, materialize, read_batches, state_path
from postsift.sources import exports as EX
from postsift.sources.tables import (
    EXPORT_LINE_SCHEMA,
    EXPORT_LINE_TABLE,
    POST_SCHEMA,
    SPLIT_TABLES,
    read_stop_words,
    table_path,
)


def post_stream(spark: SparkSession, data_dir: str, split: str, files_per_batch: int | None = None) -> DataFrame:
    """A post export read as a stream of Parquet files (``<table>*.parquet`` under ``data_dir``)."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pattern = table_path(data_dir, SPLIT_TABLES[split]).replace(".parquet", "*.parquet")
    return reader.parquet(pattern)


def _run_append(df: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_update(df: DataFrame, path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(path)

    query = (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read an update-mode table: for each key, the row of its latest batch."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in keys and c != "_batch"]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    return state_path(spark, "streams", name, data_dir) + "/table", state_path(spark, "streams", name, data_dir) + "/checkpoint"


def stream_clean_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean training posts as they arrive into an append-only table (exactly once)."""
    table, checkpoint = _paths(spark, "clean_posts", data_dir)
    posts = post_stream(spark, data_dir, "train", files_per_batch).withColumn("split", F.lit("train"))
    cleaned = LX.prepared_posts(spark, data_dir, posts)
    _run_append(cleaned, table, checkpoint)
    return spark.read.parquet(table).select("split", "line_no", "post_id", "event", "label", "clean_text")


def stream_event_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running distinct posts and rows per event over the training stream.

    Two stateful queries share the source: rows per event, and distinct
    (event, post id) pairs (de-duplication state) counted per event.
    """
    posts = post_stream(spark, data_dir, "train", files_per_batch).where(F.col("image_ids").isNotNull())
    keyed = posts.select(event_key("image_ids").alias("event"), "post_id")
    rows_table, rows_ckpt = _paths(spark, "event_rows", data_dir)
    _run_update(keyed.groupBy("event").agg(F.count(F.lit(1)).alias("rows")), rows_table, rows_ckpt)
    posts_table, posts_ckpt = _paths(spark, "event_posts", data_dir)
    distinct = keyed.where(F.col("post_id").isNotNull()).dropDuplicates(["event", "post_id"])
    _run_update(distinct.groupBy("event").agg(F.count(F.lit(1)).alias("posts")), posts_table, posts_ckpt)
    rows = latest_per_key(spark, rows_table, ["event"])
    distinct_posts = latest_per_key(spark, posts_table, ["event"])
    return rows.join(distinct_posts, on="event", how="left").select(
        "event", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), F.col("rows").cast("bigint")
    )


def stream_hourly_event_volume(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Posts and retweets per event and posting hour, late posts counted in their own hour.

    State is one row per (event, hour), bounded by the number of events times
    the hours the exports span, so every hour stays open for late rows.
    """
    posts = post_stream(spark, data_dir, "train", files_per_batch).where(
        F.col("image_ids").isNotNull() & F.col("posted_at").isNotNull()
    )
    hourly = posts.groupBy(
        event_key("image_ids").alias("event"), F.date_trunc("hour", "posted_at").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(R.is_retweet("text")).alias("retweets"))
    table, checkpoint = _paths(spark, "hourly_event_volume", data_dir)
    _run_update(hourly, table, checkpoint)
    return latest_per_key(spark, table, ["event", "hour_start"]).select(
        "event", "hour_start", F.col("rows").cast("bigint"), F.col("retweets").cast("bigint")
    )


def stream_score_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score test posts as they arrive with naive Bayes fitted beforehand on training posts.

    The model is fitted when the stream first starts and stored with its table; a restart
    loads it, so later changes of the training posts change no prediction.
    """
    table, checkpoint = _paths(spark, "score_posts", data_dir)
    saved = f"{table}/model"
    if not TextModel.is_saved(spark, saved):
        fit_naive_bayes(training_terms(spark, data_dir), 0.05).save(saved)
    model = TextModel.load(spark, saved)
    english = FX.english_stop_words(read_stop_words(spark, data_dir))

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = FX.analyze(batch.select("line_no", remap_labels("label").alias("label"), "text"), "text", ("line_no",), english)
        append_batch({"predictions": model.predict(docs.drop("text"), ("line_no",))}, table, batch_id)

    _run_batches(post_stream(spark, data_dir, "test", files_per_batch), score, checkpoint)
    return read_batches(spark, table, "predictions").select("line_no", "label", "prediction")


def export_line_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines read as a stream of Parquet files (``post_file_lines*.parquet``)."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(data_dir, EXPORT_LINE_TABLE).replace(".parquet", "*.parquet"))


def stream_ingest_exports(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse export lines as they arrive into tables of valid and of quarantined records.

    Lines must arrive in the order of ``line_id``.  A record whose quoted field is still
    open at the end of a batch is stored beside the tables and goes on in the next batch.
    It is final once another file begins; that of the last file counts as it stands when
    the stream stops, and grows on if more lines come after a restart.
    """
    tables, checkpoint = _paths(spark, "ingest_exports", data_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = EX.clean_lines(batch)
        if is_published(spark, tables):
            begun = read_batches(spark, tables, "unfinished", last_before=batch_id)
            lines = lines.unionByName(begun.withColumnRenamed("raw", "line"))
        records = materialize(EX.cut_records(lines))
        newest = batch.agg(F.max_by("file_name", "line_id")).first()[0]
        # A batch without lines leaves the open record as it is.
        unfinished = F.col("open") & F.col("file_name").eqNullSafe(F.coalesce(F.lit(newest), "file_name"))
        parsed = EX.parse_records(records.where(~unfinished))
        append_batch(
            {
                "records": EX.valid_records(parsed),
                "quarantine": EX.quarantined_records(parsed),
                "unfinished": records.where(unfinished).drop("open"),
            },
            tables,
            batch_id,
        )

    _run_batches(export_line_stream(spark, data_dir, files_per_batch), ingest, checkpoint)
    return ingested_records(spark, tables)


def _with_last_record(spark: SparkSession, tables: str, name: str, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
    last = EX.parse_records(read_batches(spark, tables, "unfinished", last_before=1 << 62))
    return read_batches(spark, tables, name).unionByName(part(last))


def ingested_records(spark: SparkSession, tables: str) -> DataFrame:
    """The valid records that a stream has written so far."""
    return _with_last_record(spark, tables, "records", EX.valid_records).select(*EX.VALID_COLUMNS)


def ingested_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The invalid records that a stream has written so far, with the rule that each breaks."""
    return _with_last_record(spark, tables, "quarantine", EX.quarantined_records)
