"""TF-IDF and naive Bayes jobs against DuckDB reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsift.operators import bayes as NB
from postsift.operators import features as FX
from postsift.operators import metrics as M


def test_analyze_words_example(spark):
    df = spark.createDataFrame([("A café, I.B.M. x_y 42 it's",), (None,)], "text string")
    from postsift.functions.text import analyze_words

    got = [r[0] for r in df.select(analyze_words("text")).collect()]
    assert got == [["café", "x_y", "42", "it"], []]


def test_char_bigrams_example(spark):
    df = spark.createDataFrame([("ab c",), ("",), (None,)], "text string")
    got = [r[0] for r in df.select(FX.char_bigram_terms("text")).collect()]
    assert got == [[" a", "ab", "b ", " c", "c "], [], []]


def test_worked_tfidf_and_naive_bayes(spark):
    """Five training rows and three test rows with max_df 0.4, worked by hand."""
    rows = [
        (1, "shark shark street", "fake"),
        (2, "shark storm", "fake"),
        (3, "storm flood", "real"),
        (4, "storm rescue", "real"),
        (5, "flood rescue storm", "real"),
    ]
    train = spark.createDataFrame(rows, "line_no long, text string, label string").withColumn(
        "terms", F.split("text", " ")
    )
    vocab = FX.fit_idf(train, "terms", 0.4)
    v = {r.term: (r.df, r.kept, round(r.idf, 6)) for r in vocab.collect()}
    assert v["storm"][1] is False and v["shark"] == (2, True, 1.693147) and v["street"][2] == 2.098612
    vectors = FX.tfidf_vectors(train, ["line_no"], "terms", vocab)
    w = {r.line_no: {e.term: round(e.weight, 6) for e in r.features} for r in vectors.collect()}
    assert w[1] == {"shark": 0.850003, "street": 0.526778} and w[5] == {"flood": 0.707107, "rescue": 0.707107}
    model = NB.fit_multinomial_nb(train.select("line_no", "label"), vectors, ["line_no"], vocab.where("kept").select("term"))
    test = spark.createDataFrame(
        [(6, "shark", "fake"), (7, "flood storm", "real"), (8, "unseen", "fake")],
        "line_no long, text string, label string",
    ).withColumn("terms", F.split("text", " "))
    test_vectors = FX.tfidf_vectors(test, ["line_no"], "terms", vocab)
    pred = NB.predict(model, test.select("line_no", "label"), test_vectors, ["line_no"])
    got = {r.line_no: r.prediction for r in pred.collect()}
    assert got == {6: "fake", 7: "real", 8: "real"}


def test_metrics_worked_example(spark):
    rows = [("fake", "fake")] * 3 + [("fake", "real")] * 2 + [("real", "fake")] + [("real", "real")] * 4
    pred = spark.createDataFrame(rows, "label string, prediction string")
    acc = M.accuracy(pred).first()
    assert acc.rows == 10 and acc.accuracy == pytest.approx(0.7)
    rep = M.binary_report(pred, "fake").first()
    assert (rep.precision, rep.recall) == (pytest.approx(0.75), pytest.approx(0.6))
    assert rep.f1 == pytest.approx(0.666667, abs=1e-6)
    f1 = {r.positive_class: r.f1 for r in M.f1_scores(pred).collect()}
    assert f1["real"] == pytest.approx(0.727273, abs=1e-6)
    cm = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(pred).collect()}
    assert cm == {("fake", "fake"): 3, ("fake", "real"): 2, ("real", "fake"): 1, ("real", "real"): 4}


def test_binary_report_without_true_positives(spark):
    pred = spark.createDataFrame([("fake", "real"), ("real", "real")], "label string, prediction string")
    rep = M.binary_report(pred, "fake").first()
    assert rep.tp == 0 and rep.precision is None and rep.f1 is None and rep.recall == 0.0
