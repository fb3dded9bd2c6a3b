"""Spark session settings and shared working folders.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; the library reads that setting from
the session and never picks a machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a side of a join is small enough to be sent to every executor.
BROADCAST_ROWS = 200_000
# Whether Spark removes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A published table's log: which folder holds which batch (0 for tables written whole).
LOG = "batch long, version string"

# Settings every postsift job expects: adaptive execution re-plans joins and
# shuffles at run time (broadcast of small sides, skew splits, coalescing).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "postsift",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the postsift defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, since a job must not fall back to a
    folder that only one machine can see.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not path and current:
        # setCheckpointDir() adds a per-application folder; state must outlive the application.
        path = current.rstrip("/").rsplit("/", 1)[0]
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not current:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def state_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A folder under the checkpoint folder for one job over one input.

    The input location is hashed into the name, so the same job over two
    different inputs never shares state.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/postsift/{kind}/{name}-{digest}"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _log(spark: SparkSession, base: str, batch: int, version: str) -> None:
    row = spark.createDataFrame([(batch, version)], LOG)
    row.coalesce(1).write.mode("append").parquet(f"{base}/log")


def publish(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``base`` by ``df`` and return it read back.

    The rows go to a folder of their own; only when they are complete does a line in
    the table's log name it.  Readers use the folder named last, so a run that stops
    halfway changes nothing for them and a rerun adds no row twice.
    """
    version = _new_version()
    df.write.partitionBy(*partition_by or []).parquet(f"{base}/versions/{version}")
    _log(df.sparkSession, base, 0, version)
    return read_published(df.sparkSession, base)


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """The table that was last published at ``base``."""
    version = spark.read.schema(LOG).parquet(f"{base}/log").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{base}/versions/{version}")


def is_published(spark: SparkSession, base: str) -> bool:
    """Whether anything was ever published or appended at ``base``."""
    try:
        return not spark.read.schema(LOG).parquet(f"{base}/log").isEmpty()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def append_batch(tables: dict[str, DataFrame], base: str, batch: int) -> None:
    """Append a stream's batch to the tables below ``base``, all of them or none.

    A batch that is tried again after a failure takes the place of the first try.
    """
    version = _new_version()
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}/version={version}")
    _log(next(iter(tables.values())).sparkSession, base, batch, version)


def read_batches(spark: SparkSession, base: str, name: str, last_before: int | None = None) -> DataFrame:
    """All rows appended to the table ``name``, or only those of the last batch before ``last_before``."""
    log = spark.read.schema(LOG).parquet(f"{base}/log").groupBy("batch").agg(F.max("version").alias("version"))
    if last_before is not None:
        log = log.where(F.col("batch") < last_before).orderBy(F.col("batch").desc()).limit(1)
    return spark.read.parquet(f"{base}/{name}").join(log, "version", "left_semi").drop("version")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for fitted tables (vocabularies, model weights, profiles) that later
    steps read several times.  The data goes to the shared folder named by
    ``spark.checkpoint.dir``, so a lost executor does not force a refit.  What was
    shuffled for it is of no more use then and is removed at once, so a job of many
    steps never holds the shuffles of all of them on disk.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads the setting when a query is made, so this has to be a new one.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
