"""Terms are counted, looked up and lemmatised where their posts are, without shuffling them."""

from __future__ import annotations

from postsift.functions.text import char_bigrams
from postsift.operators import features as FX
from postsift.plans import feature_jobs as FJ
from postsift.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _docs(spark):
    rows = [(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["c", "b"])]
    return spark.createDataFrame(rows, "line_no long, terms array<string>")


def test_terms_are_counted_without_a_shuffle(spark):
    found = FX.term_counts(_docs(spark), ["line_no"], "terms")
    assert "Exchange" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, "a", 2), (1, "b", 1), (4, "b", 1), (4, "c", 1)]


def test_terms_of_a_post_are_counted_once(spark, sf0001):
    for job in (FJ.bag_of_words_counts, FJ.char_bigram_counts):
        optimised = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        # Both splits have their own scan.
        assert optimised.count("count_terms(") <= 2


def test_bigrams_of_a_batch_stay_with_their_text(spark):
    texts = ["A  b", None, "", " \n", "é😱"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    found = {r.n: r.b for r in rows.select("n", char_bigrams("text").alias("b")).collect()}
    assert found == {0: [" a", "a ", " b", "b "], 1: None, 2: [], 3: [], 4: [" é", "é😱", "😱 "]}


def test_rare_terms_are_joined_like_frequent_ones(spark):
    counts = FX.term_counts(_docs(spark), ["line_no"], "terms")
    table = materialize(spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 3.0)], "term string, idf double"))
    expected = sorted(map(tuple, counts.join(table, "term").collect()))
    for most in (0, 1, 2, 3, 4):
        assert sorted(map(tuple, FX.join_terms(counts, table, most=most).collect())) == expected
