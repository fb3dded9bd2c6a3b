"""What an author had posted before each post.

A post counts from the first time that it appears, so distinct posts become a running sum
of first appearances.  The sum is taken per author and day, and within each day; so an
account that relays a large part of all posts is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def author_history(rows: DataFrame, history: DataFrame, key: tuple[str, ...], fake_labels: tuple[str, ...] = ("fake", "humor")) -> DataFrame:
    """``key``, ``prior_posts`` and ``prior_fake_posts`` for every row of ``rows``.

    Both count distinct ``post_id`` values of ``history`` with the same ``user_id`` and a
    strictly earlier ``posted_at``; the second only rows with a label of ``fake_labels``.
    They are 0 without such rows, and null where the row's own user or time is null.
    """
    time = F.unix_micros("posted_at").alias("time")
    known = F.col("user_id").isNotNull() & F.col("posted_at").isNotNull()
    fake = F.when(F.col("label").isin(*fake_labels), F.unix_micros("posted_at"))
    first = history.where(known).groupBy("user_id", "post_id").agg(F.min(F.unix_micros("posted_at")).alias("post"), F.min(fake).alias("fake"))
    # One row per time at which an author's posts, or fakes, become more.
    moments = first.select("user_id", F.explode(F.array(
        F.struct(F.col("post").alias("time"), F.lit(1).alias("posts"), F.lit(0).alias("fakes")),
        F.struct(F.col("fake").alias("time"), F.lit(0).alias("posts"), F.lit(1).alias("fakes")),
    )).alias("m")).select("user_id", "m.*").where("time IS NOT NULL")
    moments = moments.groupBy("user_id", "time").agg(F.sum("posts").alias("posts"), F.sum("fakes").alias("fakes"))

    asked = rows.where(known).select("user_id", time, F.struct(*key).alias("_row"))
    both = moments.unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.col("time") / DAY))
    # Rows of the same moment are no history of one another.
    earlier = Window.partitionBy("user_id", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("user_id", F.floor(F.col("time") / DAY).alias("day")).agg(F.sum("posts").alias("posts"), F.sum("fakes").alias("fakes"))
    asked_days = asked.select("user_id", F.floor(F.col("time") / DAY).alias("day")).distinct()
    days = asked_days.join(days, ["user_id", "day"], "full")
    days = days.select("user_id", "day", *[F.sum(c).over(before).alias(f"_{c}") for c in ("posts", "fakes")])
    within = both.select("user_id", "day", "_row", *[F.sum(c).over(earlier).alias(c) for c in ("posts", "fakes")])
    found = within.where("_row IS NOT NULL").join(days, ["user_id", "day"]).select(
        "_row.*",
        *[
            (F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(out)
            for c, out in (("posts", "prior_posts"), ("fakes", "prior_fake_posts"))
        ],
    )
    unknown = rows.where(~known).select(*key, *[F.lit(None).cast("long").alias(c) for c in ("prior_posts", "prior_fake_posts")])
    return found.unionByName(unknown)
