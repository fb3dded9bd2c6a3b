"""How far the vocabularies of a corpus's sources lie apart, per language.

Each source of a language has a smoothed share of every term, in billionths.  Sources are
compared by the sum over all terms of the chi-squared distance of their shares, in whole
numbers, so that every run gives the same ranks.

Most sources lack most terms.  The source-term counts are cut into blocks of terms; each
block becomes a quadtree whose empty quadrants are not stored.  The trees of two sources
are walked together: a quadrant that is empty in both has the same price for all its
terms, and only the leaves with a count in one of them are compared term by term.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.tables import read_documents
from postsift.llm.words import slices
from postsift.session import materialize

# Shares are counted in billionths.
UNIT = 10**9
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Terms and sources that a task counts before it hands them on.
HELD_TERMS = 500_000
# Counts in one block of terms, and sources compared with one another in one task.
BLOCK_COUNTS = 1 << 16
BAND_SOURCES = 128
# Pairs of shares compared in one step.
STEP = 1 << 20

COUNTS = "lang string, source string, term string, count long, docs long"
DISTANCES = "lang string, source string, item string, value long, columns long, blank long, terms long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each source of a language, and in how many documents; each source (term null)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> pa.RecordBatch:
        terms, count, within = [], [], []
        for key, found in counts.items():
            terms += [None, *found]
            count += [0, *found.values()]
            within += [0, *map(docs[key].__getitem__, found)]
        names = np.repeat(np.arange(len(counts)), [1 + len(found) for found in counts.values()])
        lang, source = (pa.array(part, pa.string()).take(pa.array(names)) for part in zip(*counts, strict=True))
        counts.clear()
        docs.clear()
        columns = [lang, source, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(count), pa.array(within)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        langs, sources = (pc.fill_null(batch.column(i), "").to_pylist() for i in (0, 1))
        for first, texts in slices(batch.column(2)):
            for key, text in zip(zip(langs[first:], sources[first:], strict=True), texts.to_pylist(), strict=False):
                # Lower-casing bytes changes A to Z only.
                terms = TERM.findall((text or "").encode().lower())
                counts[key].update(terms)
                docs[key].update(set(terms))
            if len(counts) + sum(map(len, counts.values())) > HELD_TERMS:
                yield held()
    if counts:
        yield held()


def share(count: str, total: str = "total") -> Column:
    """A term's share of a text with ``total`` terms, one added to the count of each of ``terms`` terms."""
    size = f"cast(greatest({total} + terms, 1) as decimal(20, 0))"
    return F.expr(f"1 + cast({count} + 1 as decimal(27, 0)) * {UNIT}BD div {size}")


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class TermTree:
    """A quadtree over sources and terms whose leaves are runs of terms of one source."""

    def __init__(self, source: np.ndarray, term: np.ndarray, shares: np.ndarray, absent: np.ndarray, terms: int):
        """``absent`` is each source's share of a term that it lacks."""
        self.absent = absent
        self.depth = max(4, int(len(absent) - 1).bit_length())
        side = 1 << self.depth
        self.width = max(1, -(-terms // side))
        self.columns = side * self.width
        # Terms in many sources come first, so that the others leave large quadrants empty.
        order = np.argsort(-np.bincount(term, minlength=terms), kind="stable")
        place = np.empty(terms, np.int64)
        place[order] = np.arange(terms)
        run, inside = np.divmod(place[term], self.width)
        filled, leaf = np.unique(source * side + run, return_inverse=True)
        self.shares = np.repeat(absent[filled // side], self.width).reshape(-1, self.width)
        self.shares[leaf, inside] = shares
        self.leaf = np.full(side * side, -1)
        self.leaf[filled] = np.arange(len(filled))
        self.leaf = self.leaf.reshape(side, side)
        self.levels = [self.leaf >= 0]
        while len(self.levels[0]) > 1:
            half = len(self.levels[0]) // 2
            self.levels.insert(0, self.levels[0].reshape(half, 2, half, 2).any((1, 3)))

    def run_of(self, source: np.ndarray, run: np.ndarray) -> np.ndarray:
        found = self.leaf[source, run]
        shares = np.repeat(self.absent[source][:, None], self.width, 1)
        shares[found >= 0] = self.shares[found[found >= 0]]
        return shares

    def distances(self) -> np.ndarray:
        """The distance of every source from every other one over all columns, unused ones included."""
        side = 1 << self.depth
        empty, total = np.zeros((side, side), np.int64), np.zeros((side, side), np.int64)
        a = b = run = np.zeros(1, np.int64)
        for level, used in enumerate(self.levels):
            size = side >> level
            both = ~(used[a, run] | used[b, run])
            blank = np.zeros((side // size, side // size), np.int64)
            np.add.at(blank, (a[both], b[both]), size * self.width)
            empty += np.kron(blank, np.ones((size, size), np.int64))
            a, b, run = a[~both], b[~both], run[~both]
            if size > 1:
                i, j, k = (x.ravel()[:, None] for x in np.indices((2, 2, 2)))
                a, b, run = ((2 * x + half).ravel() for x, half in ((a, i), (b, j), (run, k)))
                last = (len(self.absent) - 1) // (size // 2)
                near = (a <= b) & (b <= last)
                a, b, run = a[near], b[near], run[near]
        step = max(1, STEP // self.width)
        for at in range(0, len(a), step):
            x, y, z = (v[at : at + step] for v in (a, b, run))
            p, q = self.run_of(x, z), self.run_of(y, z)
            np.add.at(total, (x, y), distance(p, q).sum(1))
            np.add.at(total, (y, x), np.where(x == y, 0, distance(q, p).sum(1)))
        n = len(self.absent)
        upper = np.triu(empty[:n, :n])
        empty = upper + np.triu(upper, 1).T
        return total[:n, :n] + empty * distance(self.absent[:, None], self.absent[None, :])


def compare_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Distances of the sources of two bands over the terms of one block."""
    lang, _, low, high = (k.as_py() for k in key)
    listed = table.filter(pc.is_null(table["term"])).sort_by("source")
    cells = table.filter(pc.is_valid(table["term"]))
    names = listed["source"].combine_chunks()
    term = pc.dictionary_encode(cells["term"].combine_chunks())
    absent = listed["share"].to_numpy()
    source = pc.index_in(cells["source"].combine_chunks(), names).to_numpy().astype(np.int64)
    tree = TermTree(source, term.indices.to_numpy().astype(np.int64), cells["share"].to_numpy(), absent, len(term.dictionary))
    blank = distance(absent[:, None], absent[None, :])
    # The columns without a term were priced as if every source lacked one.
    value = tree.distances() - (tree.columns - len(term.dictionary)) * blank
    band = listed["band"].to_numpy()
    across = (np.minimum(band[:, None], band) == low) & (np.maximum(band[:, None], band) == high)
    a, b = np.nonzero(across & ~np.eye(len(absent), dtype=bool))
    return pa.table(
        {
            "lang": pa.array([lang] * len(a), pa.string()),
            "source": names.take(pa.array(a)),
            "item": names.take(pa.array(b)),
            "value": value[a, b],
            "columns": np.full(len(a), len(term.dictionary)),
            "blank": blank[a, b],
            "terms": listed["terms"].to_numpy()[a],
        }
    )


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    Part 'pair' has the distance from every other source of the language, part 'term' the
    ``top`` terms that the source uses more than the language as a whole.  Terms are runs
    of letters, A to Z in lower case, in at least ``min_docs`` documents of the language.
    Null texts, languages and sources count as empty; repeated rows count again; sources
    without terms are compared too.  An empty table gives no rows.
    """
    chosen = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    # Dealt out by term once; tasks have merged what they saw, so a frequent term has few rows.
    merged = chosen.mapInArrow(count_terms, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source")
    term = Window.partitionBy("lang", "term")
    counted = merged.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")).select(
        "lang",
        "source",
        "term",
        "count",
        F.sum("count").over(term).alias("everywhere"),
        F.sum("docs").over(term).alias("within"),
        (F.col("source") == F.min("source").over(term)).alias("first"),
    )
    counted = materialize(counted.where(F.col("term").isNull() | (F.col("within") >= min_docs)).drop("within"))
    cells = counted.where("term IS NOT NULL")

    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if("first").alias("firsts"))
    sources = counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").na.fill(0)
    language = Window.partitionBy("lang")
    sources = sources.withColumn("terms", F.sum("firsts").over(language)).withColumn("whole", F.sum("total").over(language))
    sources = materialize(sources.drop("firsts"))
    shares = cells.join(sources, ["lang", "source"]).withColumn("share", share("count"))

    marked = shares.withColumn("usual", share("everywhere", "whole")).where("share > usual").select(
        "lang",
        "source",
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        F.expr("(share - usual) * (share - usual) div usual").alias("value"),
    )
    pairs = _ranked(_pairs(shares, sources, cells.count()))
    return pairs.unionByName(_ranked(marked).where(F.col("rank") <= top))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(shares: DataFrame, sources: DataFrame, cells: int) -> DataFrame:
    """Distances between all sources of a language, block by block of terms and band by band of sources."""
    blocks = -(-cells // BLOCK_COUNTS) or 1
    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    bands = -(-most // BAND_SOURCES) or 1
    band = F.pmod(F.xxhash64("source"), F.lit(bands)).cast("int").alias("band")
    columns = ("lang", "source", "term", "share", "terms")
    found = shares.select(*columns, band, F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    lacking = sources.withColumn("term", F.lit(None).cast("string")).withColumn("share", share("0"))
    lacking = lacking.select(*columns, band, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = found.unionByName(lacking).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
    dealt = dealt.withColumn("low", F.least("band", "other")).withColumn("high", F.greatest("band", "other")).drop("other")
    partial = dealt.groupBy("lang", "block", "low", "high").applyInArrow(compare_block, DISTANCES)
    missing = (F.max("terms") - F.sum("columns")) * F.max("blank")
    return partial.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg((F.sum("value") + missing).alias("value"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms that mark each source."""
    return source_divergence(read_documents(spark, data_dir))
