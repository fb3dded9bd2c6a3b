"""Lemmas of whole batches of token arrays."""

from __future__ import annotations

from postsift.operators.lexicon import Lemmatizer


def test_each_distinct_token_is_looked_up_once(spark):
    lemmas = Lemmatizer(["bus", "wolf", "wolves", "man", "foot"], {"feet": ["foot"]})
    assert [lemmas.lemma(t) for t in ("buses", "wolves", "men", "feet", "xs", "")] == ["bus", "wolf", "man", "foot", "xs", ""]
    rows = [(["men", "feet", "men"],), ([],), (None,), (["buses"],)]
    found = spark.createDataFrame(rows, "t array<string>").select(lemmas.apply("t")).collect()
    assert [r[0] for r in found] == [["man", "foot", "man"], [], None, ["bus"]]
