"""Shared beginnings of made-up conversations against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from postsift.llm import prefix_tree


def plain(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs_of in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any((*n, t) in members for t in {m[len(n)] for m in under if len(m) > len(n)})]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in convs_of if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((convs_of[0], len(node), parent, len(convs_of), len(children), len(leaves), saved, digest))
    return out


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats over few texts, so that many begin alike; some are copies, one is long."""
    draw = random.Random(seed)
    texts = ["", "hello", "héllo", "and then?", "x" * 300]
    convs = {c: [(draw.choice(["user", "assistant", ""]), draw.choice(texts[: 2 + c % 4])) for _ in range(draw.randrange(1, 7))] for c in range(60)}
    convs |= {c: convs[7] for c in range(100, 130)}
    long = [("user", str(i % 3)) for i in range(45)]
    return convs | {200: long, 201: long[:44], 202: [*long, ("user", "end")], -3: long[:2]}


@pytest.mark.parametrize("small", [False, True])
def test_nodes_match_all_prefixes(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(prefix_tree, "SEGMENT", 4)
        monkeypatch.setattr(prefix_tree, "HELD_BYTES", 500)
    convs = made_up(3 + small)
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", b"y") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", b"y")], "conv_id long, turn long, role string, text string, ends string, node binary")
    everyone = spark.createDataFrame([(c,) for c in (*convs, 5, 300)], "conv_id long")
    found = prefix_tree.shared_beginnings(turns.repartition(5), everyone).collect()
    assert {tuple(r) for r in found} == plain(convs | {300: []})
    assert len(found) == len({tuple(r) for r in found})


def test_branches_change_their_layout():
    root = prefix_tree.Branch(b"", 0)
    for n in range(256):
        byte = n * 37 % 256
        prefix_tree.insert(root, bytes([byte, 1]), n, True)
        prefix_tree.insert(root, bytes([byte, 2]), n, True)
        assert len(list(root)) == n + 1
        assert all(root.get(i * 37 % 256).convs == 2 for i in range(n + 1))
        assert root.get((n + 1) * 37 % 256) is None or n == 255


def test_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    twice = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], schema)
    assert {tuple(r) for r in prefix_tree.shared_beginnings(twice).collect()} == plain({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_tree.shared_beginnings(twice.limit(0), twice.limit(0)).count() == 0
