"""Export parsing against a reader that goes through each file character by character."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from postsift.plans import ingest_jobs as IJ
from postsift.sources import exports as EX
from tests.oracle import rows_of_spark

LINES = "line_id long, file_name string, line_in_file long, line string"


def read_fields(text: str) -> tuple[list[list[str]], list[str]]:
    """Records of a file's text after its header, each as fields and as raw text."""
    records, raws, i, n = [], [], 0, len(text)
    while i < n:
        if text[i] == "\n":
            i += 1
            continue
        begun, fields = i, []
        while True:
            value = ""
            if i < n and text[i] == '"':
                i += 1
                while i < n and (text[i] != '"' or text[i : i + 2] == '""'):
                    value += text[i]
                    i += 2 if text[i] == '"' else 1
                i += 1
            while i < n and text[i] not in "\t\n":
                value += text[i]
                i += 1
            fields.append(value)
            i += 1
            if i > n or text[i - 1] == "\n":
                break
        records.append(fields)
        raws.append(text[begun : min(i - 1, n)])
    return records, raws


def plain_records(rows: list[tuple]) -> dict:
    """(file, first line) -> (fields, raw) for rows of (line_id, file_name, line_in_file, line)."""
    out, files = {}, {}
    for _, name, k, line in sorted(rows):
        files.setdefault(name, []).append((k, line.removesuffix("\r")))
    for name, lines in files.items():
        body = [line for k, line in sorted(lines) if k > 1]
        fields, raws = read_fields("\n".join(body))
        at = 0
        for record, raw in zip(fields, raws, strict=True):
            while body[at] == "":
                at += 1
            out[name, at + 2] = (record, raw)
            at += raw.count("\n") + 1
    return out


def found_records(lines, chunk_lines: int) -> dict:
    cut = EX.cut_records(EX.clean_lines(lines), chunk_lines)
    return {(r.file_name, r.line_in_file): (r.fields, r.raw) for r in cut.withColumn("fields", EX.split_fields(cut.raw)).collect()}


def test_records_match_plain_reading(spark, sf001):
    path = f"{sf001}/post_file_lines.parquet"
    rows = [tuple(r[c] for c in ("line_id", "file_name", "line_in_file", "line")) for r in pq.read_table(path).to_pylist()]
    want = plain_records(rows)
    assert found_records(spark.read.parquet(path), 1000) == want


def test_random_quotes_in_small_chunks(spark):
    draw = random.Random(5)
    rows = []
    for f in range(40):
        lines = ["".join(draw.choices(['"', '""', "\t", "\t\"", "a", "b c", "", "\r"], k=draw.randrange(7))) for _ in range(25)]
        rows += [(f * 100 + k, f"trainingset-{f}.tsv", k, line) for k, line in enumerate(["head\ter", *lines], 1)]
    want = plain_records(rows)
    assert found_records(spark.createDataFrame(rows, LINES), 4) == want


def test_records_are_typed_or_quarantined(spark):
    # Made-up export lines with quotes across lines, blank lines, CR, a byte-order mark and an open quote.
    head = "﻿tweetId\ttweetText\tuserId\timageId(s)\tusername\ttimestamp\tlabel"
    a = [
        head,
        '1\t"two\r',
        "",
        'lines"\t5\tev_fake_1\tu\tMon Oct 29 22:34:01 +0000 2012\tFake ',
        "",
        '2\tsay "hi"\tNA\tev_real_2\tu\tnull\treal',
        '3\t"a ""q"" b"\t7\tev\tu\tMon Oct 29 22:34:01 +0000 2012\thumor',
        "x4\tbad\t1\tev\tu\t\treal",
        '5\t"never closed',
        "still\tinside",
    ]
    b = [head, "6\tok\t\tev\tu\tTue Oct 30 01:00:00 +0000 2012\t", "7\ttoo\tfew", "8\tt\t1\te\tu\tyesterday\treal", "9\tt\t1\te\tu\t\tmaybe"]
    rows = [("trainingset-001.tsv", i, line) for i, line in enumerate(a, 1)] + [("testset-001.tsv", i, line) for i, line in enumerate(b, 1)]
    lines = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], LINES)
    parsed = {(r.file_name[:5], r.line_in_file): r for r in EX.parse_records(EX.cut_records(EX.clean_lines(lines), 3)).collect()}
    first = parsed["train", 2]
    assert first.reason is None and first.text == "two\n\nlines" and first.label == "fake" and first.user_id == 5
    assert str(first.posted_at) == "2012-10-29 22:34:01" and first.split == "train"
    assert (parsed["train", 6].text, parsed["train", 6].user_id, parsed["train", 6].posted_at) == ('say "hi"', None, None)
    assert parsed["train", 7].text == 'a "q" b'
    assert parsed["train", 9].raw == '5\t"never closed\nstill\tinside'
    reasons = {k: r.reason for k, r in parsed.items() if r.reason}
    assert reasons == {
        ("train", 8): "bad_id",
        ("train", 9): "field_count",
        ("tests", 3): "field_count",
        ("tests", 4): "bad_timestamp",
        ("tests", 5): "bad_label",
    }
    assert parsed["tests", 2].split == "test"


def test_ingest_covers_every_record(spark, sf0001):
    valid, quarantine = IJ.ingest_post_exports(spark, sf0001), IJ.quarantined_export_lines(spark, sf0001)
    keys = rows_of_spark(valid, ["file_name", "line_in_file"]) + rows_of_spark(quarantine, ["file_name", "line_in_file"])
    rows = pq.read_table(f"{sf0001}/post_file_lines.parquet").to_pylist()
    want = plain_records([tuple(r[c] for c in ("line_id", "file_name", "line_in_file", "line")) for r in rows])
    assert sorted(keys) == sorted(want) and set(valid.columns) == set(EX.VALID_COLUMNS)
    assert quarantine.count() > 0
