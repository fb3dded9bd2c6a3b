"""Held-out events, author history, saved models, merged exports and images against plain versions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from postsift.operators import metrics as M
from postsift.operators.history import author_history
from postsift.plans import ingest_jobs as IJ
from postsift.plans import presets as PR
from postsift.plans import scoring_jobs as SJ
from postsift.sources.tables import read_splits
from tests.oracle import rows_of_spark

FAKES = ("fake", "humor")


def test_history_leaves_out_the_same_moment(spark):
    # Made-up posts: 1 appears twice, first as real and later as fake; 2 and 3 share a moment.
    rows = [(1, 1, 9, 0, "real"), (2, 1, 9, 5, "fake"), (3, 2, 9, 5, "humor"), (4, 3, 9, 5, None), (5, 4, 9, 90_000, "real"), (6, 5, None, 7, "fake")]
    posts = spark.createDataFrame(rows, "line_no long, post_id long, user_id long, s long, label string")
    posts = posts.withColumn("posted_at", F.timestamp_seconds("s"))
    found = {r.line_no: (r.prior_posts, r.prior_fake_posts) for r in author_history(posts, posts, ("line_no",)).collect()}
    assert found == {1: (0, 0), 2: (1, 0), 3: (1, 0), 4: (1, 0), 5: (3, 2), 6: (None, None)}


def test_saved_model_scores_files_like_test_posts(spark, sf0001):
    found = SJ.score_export_files(spark, sf0001)
    valid = IJ.ingest_post_exports(spark, sf0001)
    assert rows_of_spark(found, ["file_name", "line_in_file"]) == rows_of_spark(valid, ["file_name", "line_in_file"])
    # The same texts as test posts get the same predictions.
    texts = valid.join(found, ["file_name", "line_in_file"]).select("text", "prediction").distinct()
    posts = read_splits(spark, sf0001).where("split = 'test'").select("line_no", "text")
    known = PR.standard_predictions(spark, sf0001).join(posts, "line_no").select("text", F.col("prediction").alias("other"))
    assert texts.count() == texts.select("text").distinct().count()
    assert texts.join(known, "text").where("prediction <> other").count() == 0
    assert M.accuracy(found).first().accuracy > 0.5


def test_evidence_adds_up_to_the_lead(spark, sf0001):
    found = SJ.prediction_evidence(spark, sf0001)
    classes = Counter(r.label for r in PR.standard_training(spark, sf0001).collect())
    lead = found.groupBy("line_no", "prediction").agg(F.sum("evidence").alias("lead")).collect()
    odds = math.log(classes["fake"] / classes["real"])
    sure = [r for r in lead if abs(r.lead + odds) > 1e-6 and r.prediction in ("fake", "real")]
    assert len(sure) > 50 and all((r.lead + odds > 0) == (r.prediction == "fake") for r in sure)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merge_keeps_the_earliest_record(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    merged = SJ.merge_post_exports(spark, data_dir)
    lines = {(r.file_name, r.line_in_file): r.line_id for r in spark.read.parquet(os.path.join(data_dir, "post_file_lines.parquet")).collect()}
    want = {}
    values = ("text", "user_id", "username", "posted_at", "label")
    stored = [(False, r.line_no, r) for r in read_splits(spark, data_dir).collect()]
    new = [(True, lines[r.file_name, r.line_in_file], r) for r in IJ.ingest_post_exports(spark, data_dir).collect()]
    for is_new, _, r in sorted(stored, key=lambda x: x[1]) + sorted(new, key=lambda x: x[1]):
        want.setdefault((r.split, r.post_id, r.image_ids), (*(r[v] for v in values), is_new))
    found = merged.collect()
    assert {(r.split, r.post_id, r.image_ids): (*(r[v] for v in values), r.is_new) for r in found} == want
    assert len(found) == len(want)


def test_images_are_judged_by_distinct_posts(spark, sf0001):
    pred = {r.line_no: r for r in PR.standard_predictions(spark, sf0001).collect()}
    votes = defaultdict(lambda: (set(), set()))
    for r in read_splits(spark, sf0001).where("split = 'test'").collect():
        for image in {i for i in (r.image_ids or "").split(",") if i}:
            votes[image][0].add((r.post_id, pred[r.line_no].prediction))
            votes[image][1].add((r.post_id, pred[r.line_no].label))

    def most(pairs):
        counts = Counter(value for _, value in pairs if value is not None)
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    want = {i: (len({p for p, _ in a}), sum(v == "fake" for _, v in a), most(a), most(b)) for i, (a, b) in votes.items()}
    found = SJ.image_verdicts(spark, sf0001).collect()
    assert {r.image: (r.posts, r.fake_posts, r.verdict, r.label) for r in found} == want
