"""Profiling aggregates over post tables.

Every aggregate is a hash aggregate with a map-side partial step, so a hot key
(a viral text, a dominant event) is collapsed inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postsift.functions.labels import event_key


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column counts of one table: (table_name, rows, columns)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def column_info(df: DataFrame, table_name: str) -> DataFrame:
    """Name, 1-based position, SQL type and non-null count of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        F.lit(table_name).alias("table_name"), "column_name", "position", "data_type", "non_null"
    )


def null_total(df: DataFrame, table_name: str) -> DataFrame:
    """Null cells over all columns of one table, repeats counted."""
    total = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("bigint"))
    return df.agg(total.alias("null_cells")).select(
        F.lit(table_name).alias("table_name"), F.col("null_cells").cast("bigint")
    )


def describe_strings(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Per string column: non-null count, distinct values, most common value and its count.

    Ties for the most common value go to the smallest value in code-point
    order.  A column without values has a null top and freq 0.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value"))))
    described = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"),
        top.alias("top"),
    )
    # An empty table still has its columns.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(described, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("top.value").alias("top"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("freq"),
    )


def with_event(df: DataFrame, image_col: str = "image_ids", out: str = "event") -> DataFrame:
    return df.withColumn(out, event_key(image_col))


def event_counts(df: DataFrame, by: tuple[str, ...] = ("split",)) -> DataFrame:
    """Exact distinct post ids per event (rows with null image names left out)."""
    return (
        with_event(df.where(F.col("image_ids").isNotNull()))
        .groupBy(*by, "event")
        .agg(F.count_distinct("post_id").alias("posts"))
    )


def label_counts(df: DataFrame, by: tuple[str, ...] = ("split",)) -> DataFrame:
    """Distinct post ids per label as stored (null labels left out)."""
    return (
        df.where(F.col("label").isNotNull())
        .groupBy(*by, "label")
        .agg(F.count_distinct("post_id").alias("posts"))
    )


def value_counts(df: DataFrame, col: str, out: str = "rows") -> DataFrame:
    """Rows per distinct non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def duplicate_histogram(df: DataFrame, col: str) -> DataFrame:
    """Rows (not values) per duplicate frequency: a value seen 3 times adds 3 to k = 3."""
    return (
        value_counts(df, col, "frequency")
        .groupBy("frequency")
        .agg(F.sum("frequency").alias("rows"))
    )


def rank_counts(df: DataFrame, count_col: str, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Dense 1..n ranks by count descending, ties to the smaller key.

    Use on aggregated tables (one row per key): the window sorts each ``by``
    group in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
