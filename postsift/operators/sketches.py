"""Approximate aggregates for dashboards: distinct counts and most repeated values.

Both return results within stated error bounds without an exact count of
every group or value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups whose estimate is at most this are recounted exactly.
EXACT_BELOW = 1000
# HyperLogLog++ relative standard deviation.
RSD = 0.01


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str, rsd: float = RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct non-null ``col`` per group: HyperLogLog++ estimates, small groups exact.

    Large groups keep their sketch estimate (relative standard deviation
    ``rsd``); groups estimated at or below ``exact_below`` are recounted
    exactly, which only touches their (few) rows.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("_est"))
    small = est.where(F.col("_est") <= exact_below).select(*keys)
    exact = (
        df.join(small, on=list(keys), how="left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(col).alias("_exact"))
    )
    return est.join(exact, on=list(keys), how="left").select(
        *keys, F.coalesce("_exact", "_est").cast("bigint").alias(out)
    )


def heavy_hitters(
    df: DataFrame,
    col: str,
    min_share: float = 0.005,
    k: int = 20,
    sample_rows: int = 200_000,
    seed: int = 7,
) -> DataFrame:
    """The up to ``k`` most frequent non-null values holding at least ``min_share`` of the rows.

    Candidates come from a row sample (the whole table when it is small):
    any value above ``min_share / 2`` of the sample.  Only candidates are then
    counted exactly, with a semi-join to the small candidate table.
    """
    values = df.where(F.col(col).isNotNull()).select(col)
    n = values.count()
    if n == 0:
        return values.select(col, F.lit(0).cast("bigint").alias("rows")).limit(0)
    fraction = min(1.0, sample_rows / n)
    sample = values.sample(fraction=fraction, seed=seed) if fraction < 1.0 else values
    m = max(1, int(n * fraction))
    candidates = (
        sample.groupBy(col).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_share / 2 * m).select(col)
    )
    counted = values.join(candidates, on=col, how="left_semi").groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= min_share * n).orderBy(F.col("rows").desc(), F.col(col)).limit(k)
