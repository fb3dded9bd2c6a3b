"""Finding benchmark passages in a corpus by a prefix-filtered join.

An item is cut into windows of consecutive words.  A document that holds a window
holds every word of it, so it is enough to look for one word per window: the one
that is rarest in the corpus.  Each place where such a word stands in a document
gives one possible start of the window; it is dropped if the window would reach
over either end of the text, and otherwise compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.tables import read_documents, small_side
from postsift.session import materialize
from postsift.sources.tables import read_table

WINDOW = 13
# Everything but digits, letters and signs beyond ASCII parts words, once A-Z are in lower case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """Lower-case words of a text without punctuation; an empty array for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, GAP), "")


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct window: ``window`` (words) and ``items`` (ids that hold it).

    An item with fewer words than a window is one window; one without words has none.
    """
    words = items.select(F.col(f"`{item_id}`").alias("item"), plain_words(F.col(f"`{text}`")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, WINDOW))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _rarest_words(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to each window its rarest word in the corpus and where it stands: ``word``, ``at``."""
    vocabulary = small_side(windows.select(F.explode("window").alias("word")).distinct())
    counts = (
        texts.select(F.explode("words").alias("word"))
        .join(vocabulary, "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")
    return (
        windows.select("window", "items", F.posexplode("window").alias("at", "word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(F.first("items").alias("items"), F.min(rank).alias("rarest"))
        .select("window", "items", "rarest.word", "rarest.at")
    )


def find_items(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Benchmark windows in each text: ``row``, ``n_words``, ``n_hit`` (words inside windows), ``items``.

    ``row`` holds the columns ``keep`` (all by default) as a struct.  Every input
    row gives one row, repeated ones too.  Null texts and texts without words have
    zeros and no items, and so has every text if there are no items.  ``key`` tells
    documents apart; it may be null or repeated.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep or df.columns])
    texts = df.select(kept.alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("body"))
    # Rows are told apart by key and text: copies of one text spread over all tasks.
    texts = texts.select(
        "row", F.xxhash64("key").alias("k1"), F.xxhash64("body").alias("k2"), plain_words(F.col("body")).alias("words")
    )
    windows = _rarest_words(materialize(item_windows(items, item_id, item_text)), texts)
    aligned = (
        texts.select("k1", "k2", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
        .join(small_side(windows.withColumn("length", F.size("window"))), "word")
        .withColumn("start", F.col("place") - F.col("at"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n")))
        .groupBy("k1", "k2")
        .agg(F.collect_set(F.struct("start", "window", "items")).alias("possible"))
    )
    found = F.filter("possible", lambda x: F.slice("words", x["start"] + 1, F.size(x["window"])) == x["window"])
    hit = F.flatten(
        F.transform("found", lambda x: F.sequence(x["start"], x["start"] + F.size(x["window"]) - 1))
    )
    item_ids = F.filter(F.flatten(F.transform("found", lambda x: x["items"])), lambda x: x.isNotNull())
    return (
        texts.join(aligned, ["k1", "k2"], "left")
        .withColumn("found", found)
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.coalesce(F.size(F.array_distinct(hit)), F.lit(0)).cast("long").alias("n_hit"),
            F.array_distinct(item_ids).alias("items"),
        )
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words, and one at least, stand in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark windows, and the items they come from."""
    items = read_table(spark, data_dir, "benchmark")
    found = find_items(read_documents(spark, data_dir), items, keep=["doc_id"])
    ids = F.sort_array(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(ids, ","), F.lit("")), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = find_items(docs, items)
    return found.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))).select("row.*")
