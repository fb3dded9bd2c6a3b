"""The tree of all beginnings that conversations share, with what sharing them saves.

A turn becomes an id of fixed width: a fingerprint of role and text, then the length of
the text, both big-endian.  Each task reads its conversations in order and puts their ids
into an adaptive radix tree, which stores a run of bytes without a fork once; only depths
where a whole turn ends are nodes of the result.  So a beginning that many conversations
share leaves a task as one row.  Rows of the same node meet by a hash of the turns above it.

Sums over subtrees are needed only where conversations are shared: each step adds what
lies twice as far below, so their number grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.tables import small_side
from postsift.session import materialize

FINGERPRINT, LENGTH = 16, 4
WIDTH = FINGERPRINT + LENGTH
ROOT = bytes(FINGERPRINT)
# Turns of a conversation that go into a tree at once; what follows goes into a tree of its own.
SEGMENT = 256
# Key bytes that a task keeps in trees before it hands their nodes on.
HELD_BYTES = 16 << 20

NODES = "node binary, parent binary, depth long, size long, conv_id long, n_convs long, ends string, ends_from long"


class Branch:
    """A run of key bytes that all its conversations share, and the branches after it.

    Up to 16 branches lie in a list beside their first bytes; up to 48 are found through
    an index of all bytes; more have a place for every byte.
    """

    __slots__ = ("_bytes", "_next", "convs", "ends", "first", "path")

    def __init__(self, path: bytes, first: int, convs: int = 0):
        self.path, self.first, self.convs, self.ends = path, first, convs, []
        self._bytes, self._next = bytearray(), []

    def __iter__(self) -> Iterator[Branch]:
        return (b for b in self._next if b)

    def _place(self, byte: int) -> int:
        if len(self._next) == 256:
            return byte
        return self._bytes[byte] - 1 if len(self._bytes) == 256 else self._bytes.find(byte)

    def get(self, byte: int) -> Branch | None:
        place = self._place(byte)
        return self._next[place] if place >= 0 else None

    def put(self, branch: Branch) -> None:
        """Add a branch, or replace the one that begins with the same byte."""
        byte = branch.path[0]
        place = self._place(byte)
        if place >= 0:
            self._next[place] = branch
            return
        if len(self._next) == 16:
            index = bytearray(256)
            for i, b in enumerate(self._bytes, 1):
                index[b] = i
            self._bytes = index
        elif len(self._next) == 48:
            self._next = [self._next[i - 1] if i else None for i in self._bytes]
            self._next[byte] = branch
            return
        self._next.append(branch)
        if len(self._bytes) == 256:
            self._bytes[byte] = len(self._next)
        else:
            self._bytes.append(byte)


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from the start."""
    n = min(len(a), len(b))
    unlike = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (unlike.bit_length() + 7) // 8


def insert(root: Branch, key: bytes, conv: int, ends: bool) -> int:
    """Add a conversation to a tree; returns how many bytes the tree grew by."""
    branch, at, grown = root, 0, 0
    branch.convs += 1
    while at < len(key):
        found = branch.get(key[at])
        if not found:
            found = Branch(key[at:], conv)
            branch.put(found)
            grown = len(key) - at
        elif not key.startswith(found.path, at):
            same = shared_length(found.path, key[at : at + len(found.path)])
            upper = Branch(found.path[:same], found.first, found.convs)
            found.path = found.path[same:]
            upper.put(found)
            branch.put(upper)
            found = upper
        found.convs += 1
        branch, at = found, at + len(found.path)
    if ends:
        branch.ends.append(conv)
    return grown + 8 * ends


def below(node: bytes, turn: bytes) -> bytes:
    """The name of the node that a turn leads to."""
    return hashlib.blake2b(node + turn, digest_size=FINGERPRINT).digest()


class Trees:
    """The trees of one task, and the conversation that it is reading."""

    def __init__(self):
        self._trees: dict[tuple[bytes, int], Branch] = {}
        self.held = 0
        self._conv = None

    def read(self, conv: int, key: bytes) -> None:
        """Go on with a conversation; a new one ends the one before.  They come in ascending order."""
        if conv != self._conv:
            self.end()
            self._conv, self._start, self._rest = conv, (ROOT, 0), b""
        self._rest += key
        part = SEGMENT * WIDTH
        while len(self._rest) > part:
            self._insert(self._rest[:part], False)
            node, depth = self._start
            for i in range(0, part, WIDTH):
                node = below(node, self._rest[i : i + WIDTH])
            self._start, self._rest = (node, depth + SEGMENT), self._rest[part:]

    def end(self) -> None:
        if self._conv is not None:
            self._insert(self._rest, True)
        self._conv = None

    def _insert(self, key: bytes, ends: bool) -> None:
        root = self._trees.setdefault(self._start, Branch(b"", self._conv))
        self.held += insert(root, key, self._conv, ends)

    def hand_on(self) -> Iterator[pa.RecordBatch]:
        """The nodes of all trees, which are then empty."""
        rows = []
        for (start, depth), root in self._trees.items():
            if start == ROOT:
                rows.append((ROOT, None, 0, 0, root.first, root.convs, *_ends(root)))
            waiting = [(b, start, depth, b"") for b in root]
            while waiting:
                branch, node, depth, before = waiting.pop()
                key = before + branch.path
                whole = len(key) - len(key) % WIDTH
                for i in range(0, whole, WIDTH):
                    turn, parent = key[i : i + WIDTH], node
                    node, depth = below(parent, turn), depth + 1
                    ends = _ends(branch) if i + WIDTH == len(key) else (None, None)
                    size = int.from_bytes(turn[FINGERPRINT:])
                    rows.append((node, parent, depth, size, branch.first, branch.convs, *ends))
                waiting += [(b, node, depth, key[whole:]) for b in branch]
                if len(rows) >= 50_000:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)
        self._trees, self.held = {}, 0


def _ends(branch: Branch) -> tuple[str | None, int | None]:
    return (",".join(map(str, branch.ends)), branch.ends[0]) if branch.ends else (None, None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.int64())
    names = [c.split()[0] for c in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the conversations in one partition, which come in order with their turns."""
    trees = Trees()
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column(0).to_numpy()
        turns = batch.column(1).cast(pa.large_binary())
        ends = np.cumsum(turns.is_valid().to_numpy(zero_copy_only=False)) * WIDTH
        keys = b"".join(turns.drop_null().to_pylist())
        lasts = np.append(np.flatnonzero(convs[1:] != convs[:-1]), len(convs) - 1)
        at = 0
        for last in lasts.tolist():
            trees.read(int(convs[last]), keys[at : int(ends[last])])
            at = int(ends[last])
            if trees.held > HELD_BYTES:
                yield from trees.hand_on()
    trees.end()
    yield from trees.hand_on()


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations; its parts come one after another, in order."""
    node, digest = None, None

    def done(nodes: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        nodes, digests = [], []
        for found, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if found == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = found, hashlib.sha256(ends.encode())
        yield done(nodes, digests)
    if digest:
        yield done([node], [digest.hexdigest()])


def turn_id(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))

    def length(c: Column) -> Column:
        return F.lpad(F.hex(F.octet_length(c)), 2 * LENGTH, "0")

    return F.unhex(F.concat(F.md5(F.concat(length(role), role, text).cast("binary")), length(text)))


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of every node with those of all nodes below it."""
    current = materialize(shared.select("node", F.col("parent").alias("up"), "leaves", "saved"))
    while not current.where("up IS NOT NULL").isEmpty():
        added = current.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        further = small_side(current.select(F.col("node").alias("up"), F.col("up").alias("further")))
        summed = current.join(added, "node", "left").join(further, "up", "left")
        current = materialize(
            summed.select(
                "node",
                F.col("further").alias("up"),
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            )
        )
    return current.drop("up")


def shared_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    sequence without its last turn, ``n_convs`` how many begin so, ``n_children`` how many
    longer sequences follow directly, ``n_leaves`` how many end the tree below.
    ``saved_tokens`` counts the bytes of text that need not be read again if every shared
    turn below is read once, and ``ends_sha256`` is the hash of the conversations that end
    here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; ties, such as repeated rows, are ordered by
    their content's hash and all count.  Null roles and texts are empty.  Rows without
    ``conv_id`` are left out.  Ids in ``conversations`` count even if they have no turns.
    Empty tables give no rows.
    """
    conv, position = F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").alias("position")
    keyed = turns.select(conv, position, turn_id(F.col(f"`{role}`"), F.col(f"`{text}`")).alias("id"))
    if conversations is not None:
        ids = conversations.select(conv).distinct()
        keyed = keyed.unionByName(ids, allowMissingColumns=True)
    ordered = keyed.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("position").asc_nulls_first(), "id").select("conv_id", "id")
    parts = materialize(ordered.mapInArrow(grow_trees, NODES))

    same = [F.any_value(c).alias(c) for c in ("parent", "depth", "size")]
    nodes = materialize(parts.groupBy("node").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")
    )
    # Below a node of one conversation there is one leaf, and nothing is shared.
    shared = nodes.where("n_convs > 1").join(children, "node", "left").na.fill(0, ["n_children", "single"])
    leaves = F.col("single") + (F.col("n_children") == 0).cast("long")
    sums = _subtree_sums(shared.select("node", "parent", leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))

    ends = parts.where("ends IS NOT NULL").select("node", "ends_from", "ends").repartition("node")
    digests = ends.sortWithinPartitions("node", "ends_from").mapInArrow(digest_ends, "node binary, ends_sha256 string")
    parents = small_side(nodes.where("n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv")))
    full = nodes.join(children, "node", "left").join(sums, "node", "left").join(digests, "node", "left").join(parents, "parent", "left")
    # A parent of one conversation has the same one.
    parent_conv = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv", "conv_id"))
    return full.select(
        "conv_id",
        "depth",
        parent_conv.alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
