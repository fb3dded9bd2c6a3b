"""Distances between sources against a plain count over all pairs and terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from postsift.llm import divergence


def plain(rows: list[tuple], top: int = 200) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c: Counter, kept: list = kept) -> list[int]:
            total = sum(c[t] for t in kept)
            return [1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept]

        found = {s: shares(c) for s, c in groups.items()}
        usual = shares(sum(groups.values(), Counter()))
        for s, p in found.items():
            pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p, q, strict=True)), o.encode()) for o, q in found.items() if o != s]
            own = [(-((x - y) ** 2 // y), t.encode()) for t, x, y in zip(kept, p, usual, strict=True) if groups[s][t] and x > y]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)}
    return out


def made_up(seed: int, sources: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    words = [a + b for a in ("Ka", "lo", "mí", "ren", "ß", "tal") for b in ("da", "fel", "gi", "NOR", "pu", "ш")]
    rows = []
    for i in range(n):
        source = draw.randrange(sources)
        usable = words[source % 9 :: 1 + source % 4]
        rows.append((i, " ".join(draw.choices(usable, k=draw.randrange(30))), draw.choice(["en", "de", None]), f"s{source}"))
    odd = [(n, None, "en", None), (n + 1, "", "fr", "s1"), (n + 2, "12 _ -", "fr", ""), (0, "Kada Kada", "en", "s0"), (0, "Kada Kada", "en", "s0")]
    return rows + odd


def compared(spark, rows: list[tuple], **options) -> None:
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, share int")
    found = divergence.source_divergence(docs, **options).collect()
    assert {tuple(r) for r in found} == plain(rows, **options)
    assert len(found) == len({tuple(r) for r in found})


def test_distances_match_a_plain_count(spark):
    compared(spark, made_up(1, 7, 300))
    compared(spark, made_up(2, 40, 400), top=5)


def test_many_blocks_and_bands(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 50)
    monkeypatch.setattr(divergence, "BAND_SOURCES", 6)
    monkeypatch.setattr(divergence, "STEP", 64)
    compared(spark, made_up(3, 20, 300))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
