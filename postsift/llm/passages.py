"""Removing passages that an earlier document already has, found by difference-cover anchors.

A window is a run of 13 words.  Hashing every window of a corpus would move as
many rows as it has words.  Instead, runs of seven words are hashed at three of
every seven positions: 0, 1 and 3 modulo 7 form a difference cover, so wherever
two windows with the same words stand, they have an anchor at the same distance
from their start.  Only windows with an anchor that some other document has too
are then compared in full.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.exchange import among, part_count, received, send, senders
from postsift.llm.tables import read_documents
from postsift.llm.words import hash_runs, hashed_words, slices

WINDOW, PERIOD, COVER = 13, 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


class _Part:
    """Word hashes of the documents of one part, with each word's document and place in it."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("key").combine_chunks()
        text = self.table.column("text")
        text = text.chunk(0) if text.num_chunks else pa.array([], pa.string())
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, part in slices(text):
            found, rows = hashed_words(part)
            hashes.append(found)
            counts.append(np.diff(rows))
        self.words, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)
        self.place = np.arange(len(self.words)) - self.first[self.row]
        self.keys = self.table.column("key").to_numpy()

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start of every run of words within one document, and its hash."""
        start = np.flatnonzero(self.row[: max(0, len(self.words) - length + 1)] == self.row[length - 1 :])
        return start, hash_runs(self.words, length)[start].view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        start, hashes = self.runs(ANCHOR)
        chosen = np.isin(self.place[start] % PERIOD, COVER)
        return start[chosen], hashes[chosen]


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the first and the last row that has each; rows must not fall."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    ends = np.append(begins[1:], len(ordered)) - 1 if len(begins) else begins
    return ordered[begins], rows[order[begins]], rows[order[ends]]


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove words inside windows that also start in a document with a smaller key.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the kept words joined by
    one blank.  Windows are judged on the texts as given, not on what is left of
    them.  Keys are whole numbers; rows with the same key count as one document and
    leave each other alone, a null key comes after all others.  Null texts have no
    words.  Windows are compared by 64-bit hashes.
    """
    last = (1 << 63) - 1
    texts = df.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(last)).alias("key"), F.col(f"`{text}`").alias("text")
    )
    parts = part_count(texts, "text")
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")).groupBy("part")

    def bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)

    def rows(of: tuple, used: np.ndarray, columns: list[pa.Array], names: list[str]) -> pa.Table:
        part = pa.array(np.full(len(used), of[0].as_py(), np.int32))
        return pa.Table.from_arrays([pa.array(used.astype(np.int32)), part, *columns], names)

    def list_anchors(of: tuple, table: pa.Table) -> pa.Table:
        """Distinct anchors of a part; twice those that two of its documents have."""
        part = _Part(table)
        start, hashes = part.anchors()
        hashes, first, final = _distinct(hashes, part.keys[part.row[start]])
        hashes = np.concatenate([hashes, hashes[first != final]])
        used, columns = send(bucket(hashes).astype(np.int64), parts, hashes)
        return rows(of, used, columns, ["bucket", "part", "hashes"])

    def answer_shared(table: pa.Table) -> pa.Table:
        """The anchors seen more than once, to every part that has them."""
        (hashes,) = received(table, "hashes")
        sender = table.column("part").to_numpy()[senders(table, "hashes")]
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
        used, columns = send(sender[shared], parts, hashes[shared])
        return pa.Table.from_arrays([pa.array(used.astype(np.int32)), *columns], ["part", "hashes"])

    def list_windows(of: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Distinct windows with a shared anchor, each with the smallest key that has it."""
        part = _Part(table)
        start, hashes = part.anchors()
        shared, _ = among(hashes, np.sort(received(answers, "hashes")[0]))
        near = np.zeros(len(part.words) + 1, np.int64)
        near[start[shared] + 1] = 1
        near = np.cumsum(near)
        start, hashes = part.runs(WINDOW)
        chosen = near[start + PERIOD] > near[start]
        keys = part.keys[part.row[start[chosen]]]
        hashes, first, final = _distinct(hashes[chosen], keys)
        order = np.argsort(first, kind="stable")  # like keys side by side pack well
        hashes, first, several = hashes[order], first[order], (first != final)[order]
        used, columns = send(bucket(hashes).astype(np.int64), parts, hashes, first, several)
        return rows(of, used, columns, ["bucket", "part", "hashes", "first", "several"])

    def answer_first(table: pa.Table) -> pa.Table:
        """The smallest key of each window, to every part that has a larger one."""
        hashes, first, several = received(table, "hashes", "first", "several")
        sender = table.column("part").to_numpy()[senders(table, "hashes")]
        order = np.lexsort((first, hashes))
        hashes, own, several, sender = hashes[order], first[order], several[order], sender[order]
        begins = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        least = own[np.flatnonzero(begins)][np.cumsum(begins) - 1] if len(own) else own
        told = np.flatnonzero((least < own) | several)
        told = told[np.argsort(least[told], kind="stable")]
        used, columns = send(sender[told], parts, hashes[told], least[told])
        return pa.Table.from_arrays([pa.array(used.astype(np.int32)), *columns], ["part", "hashes", "first"])

    def cut(of: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(table)
        known, first = received(answers, "hashes", "first")
        order = np.argsort(known)
        start, hashes = part.runs(WINDOW)
        found, at = among(hashes, known[order])
        start, at = start[found], at[found]
        start = start[first[order][at] < part.keys[part.row[start]]]
        cover = np.zeros(len(part.words) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + WINDOW, -1)
        keep = np.cumsum(cover[:-1]) == 0
        removed = np.bincount(part.row[~keep], minlength=len(part.counts))
        kept = []
        for i, text in enumerate(part.table.column("text")):
            words = (text.as_py() or "").encode().split()
            chosen = compress(words, keep[part.first[i] : part.first[i + 1]]) if removed[i] else words
            kept.append(b" ".join(chosen))
        return pa.Table.from_arrays(
            [part.table.column("key"), pa.array(part.counts), pa.array(removed), pa.array(kept).cast(pa.string())],
            ["key", "n_words", "n_removed", "kept"],
        )

    sent = "bucket int, part int, hashes array<long>"
    shared = dealt.applyInArrow(list_anchors, sent).groupBy("bucket").applyInArrow(
        answer_shared, "part int, hashes array<long>"
    )
    earlier = (
        dealt.cogroup(shared.groupBy("part"))
        .applyInArrow(list_windows, f"{sent}, first array<long>, several array<boolean>")
        .groupBy("bucket")
        .applyInArrow(answer_first, "part int, hashes array<long>, first array<long>")
    )
    done = dealt.cogroup(earlier.groupBy("part")).applyInArrow(
        cut, "key long, n_words long, n_removed long, kept string"
    )
    return done.withColumn("key", F.nullif("key", F.lit(last))).withColumnRenamed("key", key)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that an earlier one already has, and a digest of the rest."""
    done = drop_repeated_passages(read_documents(spark, data_dir))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
