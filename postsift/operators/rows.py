"""Row-level operators: frequencies, first-row de-duplication, positions, head.

None of them sorts a whole table in one task: positions use range buckets
with per-bucket offsets, and de-duplication is an aggregate with a map-side
partial step, so a text repeated in a third of all rows is collapsed inside
each task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.profile import value_counts


def attach_frequency(df: DataFrame, col: str, out: str = "frequency") -> DataFrame:
    """Add the number of rows sharing this row's value of ``col``; null for null.

    A left equi-join to the value counts.  The counts are computed with a
    partial aggregate; the join itself is planned by the optimizer (broadcast
    when the counts are small, otherwise a skew-aware sort-merge join).
    """
    return df.join(value_counts(df, col, out), on=[col], how="left")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per distinct key, the row with the smallest ``order`` value.

    Null keys are equal to each other and form one group.  ``min_by`` is a
    declarative aggregate, so each task keeps only its earliest row per key
    before the shuffle.
    """
    cols = df.columns
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in cols])


def _bucket_bounds(df: DataFrame, order: str, buckets: int) -> list:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(order, probs, 0.001)
    return sorted(set(bounds))


def positions(
    df: DataFrame,
    order: str,
    by: Sequence[str] = (),
    out: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Gap-free 0-based positions in ``order`` within each ``by`` group.

    ``order`` must be numeric and unique within a group.  Rows are cut into
    range buckets at approximate quantiles of ``order``; each bucket numbers
    its rows with a window, and the per-bucket row counts (a table of
    groups x buckets rows) give each bucket its offset.  No task sorts more
    than one bucket of one group.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    bounds = _bucket_bounds(df, order, buckets)
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(order))) if bounds else F.lit(0)
    tagged = df.withColumn("_bucket", bucket)
    local = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(order)) - 1
    numbered = tagged.withColumn("_local", local)
    sizes = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, on=[*by, "_bucket"], how="inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )


def first_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-n)."""
    return df.orderBy(order).limit(n)


def filter_event(df: DataFrame, needle: str, order: str = "line_no", limit: int | None = None) -> DataFrame:
    """Rows whose image names contain ``needle`` (case-sensitive), optionally the first ``limit``."""
    hits = df.where(F.col("image_ids").contains(needle))
    return hits.orderBy(order).limit(limit) if limit is not None else hits
