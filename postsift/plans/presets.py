"""The four study presets: how posts are cleaned, filtered and de-duplicated before a model.

* standard: standard cleaning, stop words, lemmas; one training row per
  distinct processed text; TF-IDF (max_df 0.05) and multinomial naive Bayes.
* lowercased: lower-cased cleaning, stop words and punctuation tokens, lemmas;
  one training row per distinct link-stripped raw text; TF-IDF (max_df 0.2).
* minimal: light cleaning of training text only; TF-IDF (max_df 0.1);
  accuracy in percent and a strict fake-class report.
* originals: retweets dropped, originals cleaning of training text only,
  stop words and punctuation tokens, lemmas; a linear SVM on TF-IDF
  (max_df 0.2), or the bag-of-words, character-bigram and Bernoulli variants.

Every preset labels every test post.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import retweets as R
from postsift.functions import text as T
from postsift.functions.labels import remap_labels
from postsift.functions.patterns import PUNCT_TOKENS
from postsift.operators import bayes as NB
from postsift.operators import features as FX
from postsift.operators import metrics as M
from postsift.operators.lexicon import process_tokens
from postsift.operators.linear import MAX_FITTING_ROWS, linear_svm, log_spaced_cs, logistic_cv, predict_with
from postsift.operators.rows import dedup_keep_first
from postsift.operators.text_model import fit_naive_bayes
from postsift.plans.linear_jobs import tfidf_features
from postsift.session import materialize, publish, state_path
from postsift.sources.tables import (
    read_lemma_exceptions,
    read_lemma_lexicon,
    read_posts,
    read_stop_words,
)

KEY = ("line_no",)


def process_text(
    spark: SparkSession,
    data_dir: str,
    df: DataFrame,
    cleaner: Callable[[Column], Column],
    extra_stop: tuple[str, ...] = (),
    out: str = "clean_text",
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Clean, drop stop words (every language) and ``extra_stop``, lemmatise, rejoin.

    Null text counts as empty, so it becomes ''.
    """
    tokens = df.withColumn("_tokens", T.tokenize(cleaner(F.coalesce(F.col("text"), F.lit("")))))
    done = process_tokens(
        tokens,
        "_tokens",
        "_tokens",
        key,
        stop_words=read_stop_words(spark, data_dir),
        extra_stop=extra_stop,
        lexicon=read_lemma_lexicon(spark, data_dir),
        exceptions=read_lemma_exceptions(spark, data_dir),
    )
    return done.withColumn(out, T.join_tokens(F.col("_tokens"))).drop("_tokens")


def _labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_posts(spark, data_dir, "train").where(F.col("label").isNotNull())
    return train.withColumn("label", remap_labels("label"))


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, data_dir, "test").withColumn("label", remap_labels("label"))


def fit_predict(
    spark: SparkSession,
    data_dir: str,
    train: DataFrame,
    test: DataFrame,
    features: str = "tfidf",
    max_df: float | None = None,
) -> DataFrame:
    """Fit naive Bayes on ``train`` (line_no, label, doc) and label every ``test`` row.

    ``features``: 'tfidf' (TF-IDF, multinomial), 'counts' (raw counts over
    every training term, multinomial), 'bigrams' (character bigram counts,
    multinomial) or 'presence' (kept TF-IDF terms, Bernoulli).
    """
    # Cleaned texts are read several times.
    train = materialize(train.select("line_no", "label", "doc"))
    if features == "bigrams":
        tr = train.select("line_no", "label", FX.char_bigram_terms("doc").alias("terms"))
        te = test.select("line_no", "post_id", "label", FX.char_bigram_terms("doc").alias("terms"))
    else:
        english = FX.english_stop_words(read_stop_words(spark, data_dir))
        tr = FX.analyze(train, "doc", KEY, english).drop("doc")
        te = FX.analyze(test.select("line_no", "post_id", "label", "doc"), "doc", KEY, english).drop("doc")
    if features == "tfidf":
        return fit_naive_bayes(tr, max_df).predict(te, KEY)
    if features in ("counts", "bigrams"):
        counts = FX.occurrences(tr, ["label"], "terms").groupBy("label", "term").agg(F.sum("weight").alias("s"))
        counts = materialize(counts)
        model = NB.multinomial_nb(tr, counts, counts.select("term").distinct())
        found = FX.occurrences(te, KEY, "terms")
    elif features == "presence":
        vocab = FX.fit_idf(tr, "terms", max_df)
        model = NB.fit_bernoulli_nb(tr, "terms", vocab.where("kept").select("term"))
        found = FX.occurrences(te, KEY, F.array_distinct("terms"))
    else:
        raise ValueError(f"unknown features {features!r}")
    return NB.predict_terms(model, te.drop("terms"), found, KEY).select("line_no", "post_id", "label", "prediction")


def compare_on_tfidf(
    spark: SparkSession,
    data_dir: str,
    train: DataFrame,
    test: DataFrame,
    max_df: float,
    folds: int,
    max_iter: int,
    max_rows: int = MAX_FITTING_ROWS,
) -> dict[str, DataFrame]:
    """Predictions of naive Bayes and of logistic regression on TF-IDF of the same texts.

    The logistic regression and its vocabulary are fitted on ``max_rows`` rows at most.
    """
    english = FX.english_stop_words(read_stop_words(spark, data_dir))
    tr = materialize(FX.analyze(train.select("line_no", "label", "doc"), "doc", KEY, english).drop("doc"))
    te = materialize(FX.analyze(test.select("line_no", "post_id", "label", "doc"), "doc", KEY, english).drop("doc"))
    features, test_features = tfidf_features(tr, te, max_df, max_rows)
    logistic = logistic_cv(features, folds, log_spaced_cs(), max_iter).model
    return {
        "naive_bayes": fit_naive_bayes(tr, max_df).predict(te, KEY),
        "logistic": predict_with(logistic, test_features).select("line_no", "post_id", "label", "prediction"),
    }


def publish_results(spark: SparkSession, data_dir: str, preset: str, predictions: dict[str, DataFrame]) -> DataFrame:
    """Publish every model's predictions, and its confusion matrix with its scores; returns the predictions with their ``model``."""
    stacked = reduce(DataFrame.unionByName, [p.withColumn("model", F.lit(m)) for m, p in predictions.items()])
    stored = publish(stacked, state_path(spark, "tables", f"{preset}_predictions", data_dir), ["model"])
    counts = materialize(M.count_outcomes(stored, ["model"]))
    classes = counts.select("label").union(counts.select("prediction")).distinct()
    scores = M.matrices_with_scores(counts, classes, ["model"])
    publish(scores, state_path(spark, "tables", f"{preset}_scores", data_dir))
    return stored


# --- standard -----------------------------------------------------------------------------------


def standard_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows, processed, one per distinct processed text (earliest line)."""
    train = process_text(spark, data_dir, _labelled_train(spark, data_dir), T.clean_standard)
    return dedup_keep_first(train.select("line_no", "post_id", "label", "clean_text"), ["clean_text"], "line_no")


def standard_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row, processed."""
    test = process_text(spark, data_dir, _test(spark, data_dir), T.clean_standard)
    return test.select("line_no", "post_id", "label", "clean_text")


def standard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = standard_training(spark, data_dir).withColumnRenamed("clean_text", "doc")
    test = standard_test(spark, data_dir).withColumnRenamed("clean_text", "doc")
    return fit_predict(spark, data_dir, train, test, "tfidf", 0.05)


# --- lowercased ---------------------------------------------------------------------------------


def lowercased_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows, one per distinct text without links (earliest line), processed.

    ``frequency`` counts the rows with that text, null for null text.  One aggregate both
    counts and keeps the first row, so only kept texts are processed.
    """
    first = F.min_by(F.struct("line_no", "post_id", "label", "text"), "line_no")
    kept = _labelled_train(spark, data_dir).groupBy(T.strip_urls("text").alias("_raw")).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    rows = kept.select("_first.*", F.when(F.col("_raw").isNotNull(), F.col("_rows")).alias("frequency"))
    done = process_text(spark, data_dir, rows, T.clean_lowercased, PUNCT_TOKENS)
    return done.select("line_no", "post_id", "label", "frequency", "clean_text")


def lowercased_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its processed text as ``doc``."""
    test = process_text(spark, data_dir, _test(spark, data_dir), T.clean_lowercased, PUNCT_TOKENS)
    return test.withColumnRenamed("clean_text", "doc")


def lowercased_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = lowercased_training(spark, data_dir).withColumnRenamed("clean_text", "doc")
    return fit_predict(spark, data_dir, train, lowercased_test(spark, data_dir), "tfidf", 0.2)


# --- minimal ------------------------------------------------------------------------------------


def minimal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = process_text(spark, data_dir, _labelled_train(spark, data_dir), T.clean_minimal)
    test = _test(spark, data_dir).withColumn("doc", F.col("text"))
    return fit_predict(spark, data_dir, train.withColumnRenamed("clean_text", "doc"), test, "tfidf", 0.1)


def minimal_report(pred: DataFrame) -> DataFrame:
    """One row: rows and accuracy_pct over labelled rows, then a strict fake-class report.

    The strict report counts only rows labelled exactly 'fake' or 'real'; its
    ratios are null on a zero denominator.  One aggregate computes it all.
    """
    rows = M.evaluated(pred)
    y, p = F.col("label") == "fake", F.coalesce(F.col("prediction") == "fake", F.lit(False))
    strict = F.col("label").isin("fake", "real")
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))).alias("_correct"),
        F.count_if(strict & y & p).alias("tp"),
        F.count_if(strict & ~y & p).alias("fp"),
        F.count_if(strict & ~y & ~p).alias("tn"),
        F.count_if(strict & y & ~p).alias("fn"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    staged = agg.withColumn("precision", precision).withColumn("recall", recall)
    return staged.select(
        "rows",
        (F.try_divide(F.col("_correct").cast("double"), F.col("rows").cast("double")) * 100).alias("accuracy_pct"),
        "tp", "fp", "tn", "fn", "precision", "recall",
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
    )


# --- originals ----------------------------------------------------------------------------------


def originals_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, non-retweet training rows with originals-cleaned, processed text."""
    train = _labelled_train(spark, data_dir).where(~R.is_retweet("text"))
    return process_text(spark, data_dir, train, T.clean_originals, PUNCT_TOKENS).withColumnRenamed("clean_text", "doc")


def originals_variant(spark: SparkSession, data_dir: str, features: str) -> DataFrame:
    test = _test(spark, data_dir).withColumn("doc", F.col("text"))
    return fit_predict(spark, data_dir, originals_training(spark, data_dir), test, features, 0.2)


def originals_svm(spark: SparkSession, data_dir: str, max_rows: int = MAX_FITTING_ROWS) -> DataFrame:
    """Predictions of a linear SVM; it and its vocabulary are fitted on ``max_rows`` rows at most."""
    english = FX.english_stop_words(read_stop_words(spark, data_dir))
    train = originals_training(spark, data_dir)
    train = FX.analyze(train.select("line_no", "label", "doc"), "doc", KEY, english).drop("doc")
    test = _test(spark, data_dir).select("line_no", "post_id", "label", F.col("text").alias("doc"))
    features, test_features = tfidf_features(train, FX.analyze(test, "doc", KEY, english).drop("doc"), 0.2, max_rows)
    model = linear_svm(features.select("line_no", "label", "features"))
    return predict_with(model, test_features).select("line_no", "post_id", "label", "prediction")


def preset_scores(predictions: dict[str, DataFrame]) -> DataFrame:
    """Per preset: rows, accuracy, fake-positive counts and F1 for fake and real."""
    stacked = [p.select(F.lit(name).alias("preset"), "label", "prediction") for name, p in predictions.items()]
    return M.model_scores(reduce(DataFrame.unionByName, stacked), ["preset"])
