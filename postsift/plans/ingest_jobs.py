"""Export ingest jobs: typed post records and the quarantine of invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.session import materialize, publish, state_path
from postsift.sources import exports as EX
from postsift.sources.tables import read_export_lines


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the raw export lines, split and validated (reason null when valid)."""
    return materialize(EX.parse_records(EX.cut_records(EX.clean_lines(read_export_lines(spark, data_dir)))))


def ingest_post_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines; publish valid records (partitioned by split) and the quarantine.

    A rerun replaces both tables.
    Returns the valid records.
    """
    parsed = parsed_exports(spark, data_dir)
    publish(EX.quarantined_records(parsed), state_path(spark, "tables", "quarantined_exports", data_dir))
    return publish(EX.valid_records(parsed), state_path(spark, "tables", "post_records", data_dir), ["split"]).select(
        *EX.VALID_COLUMNS
    )


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid export records with the first failing rule, published as their own table."""
    parsed = parsed_exports(spark, data_dir)
    return publish(EX.quarantined_records(parsed), state_path(spark, "tables", "quarantined_exports", data_dir)).select(
        "file_name", "line_in_file", "reason", "raw"
    )
