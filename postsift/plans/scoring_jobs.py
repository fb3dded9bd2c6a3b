"""The standard model at work: newly arrived export files, images, and the reasons for a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.functions.labels import remap_labels
from postsift.operators import features as FX
from postsift.operators import metrics as M
from postsift.operators.text_model import TextModel, fit_naive_bayes
from postsift.plans import presets as PR
from postsift.plans.ingest_jobs import parsed_exports
from postsift.session import materialize, publish, state_path
from postsift.sources import exports as EX
from postsift.sources.tables import read_export_lines, read_splits, read_stop_words

LINE = ("file_name", "line_in_file")


def _terms(spark: SparkSession, data_dir: str, posts: DataFrame, key: tuple[str, ...] = PR.KEY) -> DataFrame:
    english = FX.english_stop_words(read_stop_words(spark, data_dir))
    return FX.analyze(posts, "clean_text", key, english).drop("clean_text")


def save_standard_model(spark: SparkSession, data_dir: str) -> TextModel:
    """Fit the standard preset's naive Bayes on the training posts; returns the stored copy."""
    docs = _terms(spark, data_dir, materialize(PR.standard_training(spark, data_dir)))
    return fit_naive_bayes(docs, 0.05).save(state_path(spark, "models", "standard", data_dir))


def score_records(spark: SparkSession, data_dir: str, records: DataFrame, model: TextModel) -> DataFrame:
    """(file_name, line_in_file, post_id, label, prediction) of parsed export records."""
    posts = records.select(*LINE, "post_id", remap_labels("label").alias("label"), "text")
    clean = PR.process_text(spark, data_dir, posts, T.clean_standard, key=LINE).drop("text")
    return model.predict(_terms(spark, data_dir, clean, LINE), LINE)


def score_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every valid record of the export files with the saved standard model.

    Publishes the predictions and the quarantined records.
    """
    model = save_standard_model(spark, data_dir)
    parsed = parsed_exports(spark, data_dir)
    publish(EX.quarantined_records(parsed), state_path(spark, "tables", "quarantined_exports", data_dir))
    found = score_records(spark, data_dir, EX.valid_records(parsed), model)
    return publish(found, state_path(spark, "tables", "scored_exports", data_dir))


def merge_post_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts and those of the export files, each post and image once, its earliest record.

    Publishes the merged table and the quarantined records.  Stored posts come before new
    ones, so merging the same files again changes nothing.
    """
    parsed = parsed_exports(spark, data_dir)
    publish(EX.quarantined_records(parsed), state_path(spark, "tables", "quarantined_exports", data_dir))
    lines = read_export_lines(spark, data_dir).select(*LINE, F.col("line_id").alias("place"))
    new = EX.valid_records(parsed).join(lines, list(LINE)).withColumn("is_new", F.lit(True))
    stored = read_splits(spark, data_dir).withColumn("place", F.col("line_no")).withColumn("is_new", F.lit(False))
    post, values = ("split", "post_id", "image_ids"), ("text", "user_id", "username", "posted_at", "label", "is_new")
    both = stored.select(*post, *values, "place").unionByName(new.select(*post, *values, "place"))
    first = F.min_by(F.struct(*values), F.struct("is_new", "place")).alias("_first")
    merged = both.groupBy(*post).agg(first).select(*post, "_first.*")
    return publish(merged, state_path(spark, "tables", "merged_posts", data_dir))


def _most_posts(votes: DataFrame, choice: str) -> DataFrame:
    """Per image, the non-null value of ``choice`` with the most distinct posts, ties to the first in code-point order."""
    counts = votes.where(F.col(choice).isNotNull()).groupBy("image", choice).agg(F.count_distinct("post_id").alias("n"))
    return counts.groupBy("image").agg(F.min_by(choice, F.struct(-F.col("n"), choice)).alias(choice))


def image_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each test image is fake or real, by the predictions of the distinct posts that carry it.

    Publishes the accuracy over the images with a label.
    """
    images = read_splits(spark, data_dir).where("split = 'test'").select("line_no", F.explode(F.split("image_ids", ",")).alias("image"))
    found = PR.standard_predictions(spark, data_dir)
    votes = found.join(images.where("image <> ''").distinct(), "line_no").select("image", "post_id", "label", "prediction")
    votes = publish(votes.distinct(), state_path(spark, "tables", "image_votes", data_dir))
    posts = votes.groupBy("image").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct(F.when(F.col("prediction") == "fake", F.col("post_id"))).alias("fake_posts"),
    )
    joined = posts.join(_most_posts(votes, "prediction"), "image").join(_most_posts(votes, "label"), "image", "left")
    verdicts = joined.select("image", "posts", "fake_posts", F.col("prediction").alias("verdict"), "label")
    publish(M.accuracy(verdicts, prediction="verdict"), state_path(spark, "tables", "image_accuracy", data_dir))
    return verdicts


def prediction_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test post and known term, how far the term moved the standard model towards fake.

    The evidence of a post's terms and the log odds of the classes add up to the lead of
    fake over real.
    """
    model = save_standard_model(spark, data_dir)
    docs = _terms(spark, data_dir, materialize(PR.standard_test(spark, data_dir)))
    labels = [r["label"] for r in model.classes.orderBy("label").collect()]
    # A class without training rows has the same share for every term.
    unseen = -F.log(F.lit(float(max(1, model.terms.count()))))

    def log_prob(label: str):
        return F.get("coefs", F.lit(labels.index(label))) if label in labels else unseen

    weight = F.col("count") * F.col("idf")
    terms = FX.join_terms(FX.term_counts(docs, PR.KEY, "terms"), model.terms)
    lead = (log_prob("fake") - log_prob("real")).alias("lead")
    # The terms of a post stay together until the end, so only posts are shuffled and joined.
    posts = terms.groupBy(*PR.KEY).agg(
        F.collect_list(F.struct("term", weight.alias("weight"), lead)).alias("_terms"),
        F.sqrt(F.sum(weight * weight)).alias("_length"),
    )
    found = model.predict(docs, PR.KEY).select(*PR.KEY, "label", "prediction")
    rows = posts.join(found, list(PR.KEY)).select("line_no", "label", "prediction", "_length", F.inline("_terms"))
    evidence = F.col("weight") / F.col("_length") * F.col("lead")
    return rows.select("line_no", "term", "label", "prediction", evidence.alias("evidence"))
