"""Streaming jobs end equal to their batch counterparts, also across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
from postsift.functions.labels import event_key
from postsift.plans import ingest_jobs as IJ
from postsift.session import append_batch, is_published, read_batches, state_path
from postsift.streaming import jobs as SJ
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def _same(a, b):
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b.select(*cols), cols)


def _split_input(n_files: int) -> tuple[str, list[str]]:
    """Copy the sf0.001 tables, cutting train and test posts into several files."""
    src = os.path.join(data_root(), "sf0.001")
    dst = tempfile.mkdtemp(prefix="postsift-stream-")
    staged = tempfile.mkdtemp(prefix="postsift-stream-staged-")
    for name in os.listdir(src):
        if name not in ("train_posts.parquet", "test_posts.parquet"):
            shutil.copy(os.path.join(src, name), dst)
    later = []
    for name in ("train_posts", "test_posts"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        step = -(-table.num_rows // n_files)
        for i in range(n_files):
            target = dst if i < n_files // 2 else staged
            path = os.path.join(target, f"{name}-{i:03d}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            if target == staged:
                later.append(path)
    return dst, later


def test_ingest_goes_on_inside_a_record(spark):
    source = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(source, "post_file_lines.parquet")).sort_by("line_id")
    lines = table.column("line").to_pylist()
    # Cut where a quoted field is open: this line begins with an id and has one quotation mark.
    cut = next(i for i, line in enumerate(lines) if i > 50 and line.count('"') == 1 and line[:1].isdigit()) + 1
    folder = tempfile.mkdtemp(prefix="postsift-ingest-")
    bounds = [0, 20, cut, cut + 30, len(lines)]
    parts = list(zip(bounds, bounds[1:]))
    for run in (parts[:2], parts[2:]):
        for start, end in run:
            pq.write_table(table.slice(start, end - start), os.path.join(folder, f"post_file_lines-{start:06d}.parquet"))
            time.sleep(0.01)
        streamed = SJ.stream_ingest_exports(spark, folder, files_per_batch=1)
    _same(streamed, IJ.ingest_post_exports(spark, source))
    tables = state_path(spark, "streams", "ingest_exports", folder) + "/table"
    _same(SJ.ingested_quarantine(spark, tables), IJ.quarantined_export_lines(spark, source))
    again = SJ.stream_ingest_exports(spark, folder)
    assert again.count() == streamed.count()


def test_open_record_at_the_end_grows_on(spark):
    # Made-up lines: the quoted field is open when the first run ends.
    schema = "line_id long, file_name string, line_in_file long, line string"
    folder = tempfile.mkdtemp(prefix="postsift-open-")
    runs = [[(1, "head"), (2, '5\t"open')], [(3, "still")], [(4, 'shut"\t1\te\tu\t\treal'), (5, "6\tx\t1\te\tu\t\tfake")]]
    counts = []
    for n, run in enumerate(runs):
        rows = spark.createDataFrame([(k, "trainingset-1.tsv", k, line) for k, line in run], schema)
        rows.coalesce(1).write.parquet(f"{folder}/post_file_lines-{n}.parquet")
        found = SJ.stream_ingest_exports(spark, folder)
        tables = state_path(spark, "streams", "ingest_exports", folder) + "/table"
        counts.append((found.count(), SJ.ingested_quarantine(spark, tables).count()))
    assert counts == [(0, 1), (0, 1), (2, 0)]
    assert {r.text for r in found.collect()} == {"open\nstill\nshut", "x"}


def test_batch_tried_again_replaces_itself(spark):
    base = tempfile.mkdtemp(prefix="postsift-batches-") + "/t"
    assert not is_published(spark, base)
    for batch, value in ((0, 1), (1, 2), (1, 3)):
        append_batch({"rows": spark.createDataFrame([(value,)], "x int")}, base, batch)
    assert sorted(r.x for r in read_batches(spark, base, "rows").collect()) == [1, 3]
    assert [r.x for r in read_batches(spark, base, "rows", last_before=1).collect()] == [1]
