"""Asking the whole corpus about hashes, with each part of the corpus asking once per hash.

Documents are dealt to parts by their key.  A part lists the distinct hashes of
its documents and sends them to buckets, in one row per bucket; a bucket sees each
hash once per part at most, however often it occurs, and answers the parts that
sent it.  So neither a hot hash nor a large group of copies meets in one task.
Rows hold arrays, which keeps them few while parts are few; at any size they are
no more than the hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text in one part.
PART_BYTES = 8 << 20


def part_count(texts: DataFrame, text: str, each: int = PART_BYTES) -> int:
    """How many parts hold about ``each`` bytes of text."""
    size = texts.select(F.sum(F.octet_length(text))).first()[0]
    return max(1, math.ceil((size or 0) / each))


def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """A column of arrays: row i has the values from offset i to offset i + 1."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def send(rows_of: np.ndarray, rows: int, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Gather values by the row that each goes to: the rows with any, and a column of arrays per input."""
    # Numbers of 16 bits are sorted in one pass over their digits.
    order = np.argsort(rows_of.astype(np.uint16) if rows <= 1 << 16 else rows_of, kind="stable")
    counts = np.bincount(rows_of, minlength=rows)
    used = np.flatnonzero(counts)
    offsets = np.concatenate([[0], np.cumsum(counts[used])])
    return used, [lists(offsets, c[order]) for c in columns]


def received(table: pa.Table, *columns: str) -> tuple[np.ndarray, ...]:
    """All values of each column of arrays, one after another."""
    return tuple(_flat(table.column(c)) for c in columns)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def senders(table: pa.Table, column: str) -> np.ndarray:
    """The row that each value of a column of arrays came in."""
    lengths = [c.value_lengths().to_numpy(zero_copy_only=False) for c in table.column(column).chunks]
    return np.repeat(np.arange(table.num_rows), np.concatenate(lengths)) if lengths else np.zeros(0, np.int64)


def among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in an ordered array, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values, at
