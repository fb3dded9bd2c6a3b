"""Language profiles and detection against a brute-force Python version."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import regex

from postsift.operators import language as LG
from postsift.plans import language_jobs as LJ
from tests.conftest import data_root

URL = regex.compile(r"http[^\t-\r\x1c-\x1f\x85\p{Z}]+")
LETTERS = regex.compile(r"\p{L}+")


def grams(text):
    if text is None:
        return []
    out = []
    for run in LETTERS.findall(URL.sub("", text.lower())):
        for n in (1, 2, 3):
            out += [run[i : i + n] for i in range(len(run) - n + 1)]
    return out


def brute_force(folder):
    samples = pq.read_table(os.path.join(folder, "language_samples.parquet")).to_pylist()
    samples = [s for s in samples if s["text"] is not None]
    counts = {}
    for s in samples:
        counts.setdefault(s["lang"], Counter()).update(grams(s["text"]))
    vocab = set().union(*counts.values())
    totals = {lang: sum(c.values()) for lang, c in counts.items()}
    n_lang = Counter(s["lang"] for s in samples)
    prior = {lang: math.log(n_lang[lang] / len(samples)) for lang in n_lang}

    def detect(text):
        gs = [g for g in grams(text) if g in vocab]
        if not gs:
            return "N/A"
        best = None
        for lang in sorted(counts):
            score = prior[lang] + sum(
                math.log((counts[lang].get(g, 0) + 1) / (totals[lang] + len(vocab))) for g in gs
            )
            key = (-round(score, 9), lang)
            best = key if best is None or key < best else best
        return best[1]

    return counts, detect


def test_char_grams_odd_texts(spark):
    df = spark.createDataFrame([("12345 !!!",), ("",), (None,), ("Ab ÉtÉ http://x.y zz",)], "text string")
    got = [r[0] for r in df.select(LG.char_grams("text")).collect()]
    assert got[:3] == [[], [], []]
    assert sorted(got[3]) == sorted(grams("Ab ÉtÉ http://x.y zz"))


def test_profiles_and_detection_match_brute_force(spark):
    folder = os.path.join(data_root(), "sf0.001")
    counts, detect = brute_force(folder)
    profiles = {(r.lang, r.gram): r["count"] for r in LJ.fit_language_profiles(spark, folder).collect() if r.gram}
    assert profiles == {(lang, g): n for lang, c in counts.items() for g, n in c.items()}
    posts = pq.read_table(os.path.join(folder, "train_posts.parquet")).to_pylist()
    want = {p["line_no"]: detect(p["text"]) for p in posts}
    got = {r.line_no: r.language for r in LJ.detect_language(spark, folder).where("split = 'train'").collect()}
    assert got == want
