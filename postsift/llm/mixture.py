"""Mixing sources to target weights by a curriculum that changes over training.

Every source has a target: how many words of it the training stream takes.  Its
schedule says at what pace, as straight lines between given weights over training
time from 0 to 1.  The documents of a source, in an order drawn from their ids,
are laid end to end, as often as the target needs; the schedule's integral is the
share of the target taken by a given time, so its inverse gives each document the
time at which it comes.  Sorting all documents by that time gives the stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postsift.llm.tables import read_documents
from postsift.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Pace of the sources in turn, at evenly spaced times: falling, rising, level.
SCHEDULES = ((3.0, 1.0, 1.0), (1.0, 1.0, 3.0), (1.0,))
# Documents of a source are summed up in groups of about this many.
GROUP_ROWS = 10_000


def allot(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        total -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def pace(schedule: tuple[float, ...]) -> list[tuple[float, float, float, float, float]]:
    """The schedule's parts: time and share taken at their start, pace there, its slope, share at their end.

    The schedule is scaled so that the whole target is taken at time 1.
    """
    knots = schedule if len(schedule) > 1 else schedule * 2
    step = 1 / (len(knots) - 1)
    area = sum((a + b) / 2 * step for a, b in zip(knots, knots[1:], strict=False))
    parts, share = [], 0.0
    for i, (a, b) in enumerate(zip(knots, knots[1:], strict=False)):
        after = share + (a + b) / 2 * step / area
        parts.append((i * step, share, a / area, (b - a) / step / area, after))
        share = after
    return parts


def _time_of(share: Column, parts: Column) -> Column:
    """When a source has given out ``share`` of its target: the inverse of the schedule's integral."""
    part = F.coalesce(F.get(F.filter(parts, lambda p: share < p["until"]), F.lit(0)), F.element_at(parts, -1))
    more = share - part["share"]
    root = F.sqrt(F.greatest(part["pace"] * part["pace"] + 2 * part["slope"] * more, F.lit(0.0)))
    return F.least(F.lit(1.0), part["time"] + 2 * more / F.greatest(part["pace"] + root, F.lit(1e-12)))


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Say how often, and when, the training stream takes each document.

    Returns ``row`` (the columns ``keep``, all by default), ``size`` in words,
    ``source_size``, ``target`` (both of its source), ``taken`` (words taken, repeats
    counted) and ``passes``: a struct of ``time`` and ``words`` for each time that the
    document comes.  A document comes whole but for the last one that a source's
    target reaches, which is cut.  Null is a source of its own, null texts and texts
    without words are never taken.  The order within a source depends on the key
    and nothing else, so a rerun gives the same stream.
    """
    spark = df.sparkSession
    sized = df.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.struct(F.xxhash64(F.col(f"`{key}`")).alias("a"), F.xxhash64(F.col(f"`{text}`")).alias("b")).alias("draw"),
        F.regexp_count(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weights = [float(WEIGHTS[i % len(WEIGHTS)]) for i in range(len(totals))]
    sizes = [r["size"] for r in totals]
    targets = allot(sizes, weights, float(sum(sizes)))
    sources = spark.createDataFrame(
        [
            (r["source"], r["size"], t, math.ceil(r["rows"] / GROUP_ROWS), pace(SCHEDULES[i % len(SCHEDULES)]))
            for i, (r, t) in enumerate(zip(totals, targets, strict=True))
        ],
        "name string, source_size long, target double, groups int, "
        "parts array<struct<time:double,share:double,pace:double,slope:double,until:double>>",
    )
    drawn = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # The upper bits of the draw choose the group, so that groups follow each other in its order.
    unit = (F.shiftrightunsigned("draw.a", 11).cast("double")) / float(1 << 53)
    drawn = drawn.withColumn("unit", unit).withColumn("group", F.floor(F.col("unit") * F.col("groups")).cast("int"))
    in_source = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(
        drawn.groupBy("source", "group")
        .agg(F.sum("size").alias("size"))
        .select(
            F.col("source").alias("of"),
            F.col("group").alias("nth"),
            F.coalesce(F.sum("size").over(in_source), F.lit(0)).alias("before"),
        )
    )
    in_group = (
        Window.partitionBy("source", "group")
        .orderBy("unit", "draw", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("before") + F.col("inside")
    start = lambda i: i * F.col("source_size") + offset
    passes = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)),
            lambda i: F.struct(
                _time_of(start(i) / F.col("target"), F.col("parts")).alias("time"),
                F.least(F.col("size"), F.round(F.col("target") - start(i)).cast("long")).alias("words"),
            ),
        ),
        lambda p: p["words"] > 0,
    )
    return (
        drawn.withColumn("inside", F.coalesce(F.sum("size").over(in_group), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("nth")))
        .withColumn(
            "passes",
            F.when((F.col("target") > 0) & (F.col("size") > 0), passes).otherwise(F.slice(passes, 1, 0)),
        )
        .select(
            "row",
            "size",
            "source_size",
            "target",
            F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"),
            "passes",
        )
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, in the order of its first use."""
    mixed = mix_sources(read_documents(spark, data_dir), keep=["doc_id"])
    times = F.transform("passes", lambda p: p["time"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", "taken", times.alias("times")
    ).orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")


def training_stream(docs: DataFrame, text: str = "text") -> DataFrame:
    """The training stream: documents with ``position`` (0 to 1), sorted by it over all partitions.

    A document comes once for each pass, with its whole text.  The one at which its
    source's target is reached comes if that ends nearer the target than leaving it out.
    A column ``position`` that the documents have is replaced.
    """
    mixed = mix_sources(docs, text=text).select("row", "size", F.explode("passes").alias("pass"))
    whole = mixed.where(2 * F.col("pass.words") >= F.col("size"))
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "position"]
    return whole.select(*columns, F.col("pass.time").alias("position")).orderBy("position")
