"""Hand-written cases: expected values are typed in, not taken from the library's patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postsift.functions.text import char_bigrams
from postsift.operators.profile import describe_strings
from postsift.sources.exports import parse_records


def test_bigrams_keep_emoji_whole(spark):
    df = spark.createDataFrame([("a😱x",)], "text string")
    found = df.select(char_bigrams(F.col("text")).alias("b")).first()["b"]
    assert sorted(found) == sorted([" a", "a😱", "😱x", "x "])


def test_empty_table_has_its_columns_described(spark):
    found = describe_strings(spark.createDataFrame([], "label string"), "posts").collect()
    assert [tuple(r) for r in found] == [("posts", "label", 0, 0, None, 0)]


def test_export_times_are_utc_in_any_session(spark):
    # A made-up export record.
    raw = "1\thello\t2\tx_fake_1\tann\tMon Oct 29 22:34:01 +0000 2012\tfake"
    records = spark.createDataFrame([("a.tsv", 1, 1, raw)], "file_name string, line_id long, line_in_file long, raw string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = parse_records(records).select(F.unix_timestamp("posted_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == int(dt.datetime(2012, 10, 29, 22, 34, 1, tzinfo=dt.UTC).timestamp())
