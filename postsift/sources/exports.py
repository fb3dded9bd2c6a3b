"""Parse raw tab-separated post exports into typed records, quarantining invalid ones.

Input is one row per physical line: (line_id, file_name, line_in_file, line).  Line 1 of
each file is the header.  A field starting with '"' is quoted: it ends at the next lone
'"', '""' stands for '"', and it may run onto following lines, joined by a line feed.  A
trailing CR is dropped; tabs outside quotes split fields; blank lines outside quotes are
skipped.

Whether a line starts inside a quoted field depends on every line before it in its file.
Each line is summarised by where it ends when it starts outside and when it starts inside
a quoted field.  Files are cut into chunks of lines; a window resolves the lines of a chunk
for both possible starts, and a window over the chunks, one row each, tells which start is
the right one.  So a very large file is processed in parallel, and only records that span
several lines are regrouped.  All of it is native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.patterns import SPACE

POST_FIELDS = ("tweetId", "tweetText", "userId", "imageId(s)", "username", "timestamp", "label")
MISSING_TOKENS = ("", "NA", "null")
LABELS = ("real", "fake", "humor")
# 'Mon Oct 29 22:34:01 +0000 2012'
TIMESTAMP_FORM = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2}) \+0000 (\d{4})$"
DECIMAL = r"^[0-9]+$"
# What stands between the quotation marks of a field.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# Lines of a file that are put in order together.
CHUNK_LINES = 100_000


def ends_inside(line: Column) -> Column:
    """Whether a line that starts outside quotes ends inside a quoted field."""
    closed = F.regexp_replace(line, rf'(^|\t)"{QUOTED}"', "$1")
    return line.contains('"') & closed.rlike(r'(^|\t)"')


def split_fields(raw: Column) -> Column:
    """The fields of a record, without the quotation marks around them."""
    field = F.lit(rf'\t(?:"({QUOTED})"?+)?+([^\t]*+)')
    quoted, plain = (F.regexp_extract_all(F.concat(F.lit("\t"), raw), field, F.lit(i)) for i in (1, 2))
    joined = F.zip_with(quoted, plain, lambda q, p: F.concat(F.replace(q, F.lit('""'), F.lit('"')), p))
    return F.when(raw.contains('"'), joined).otherwise(F.split(raw, "\t", -1))


def clean_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_in_file, line) without headers and without the CR at a line's end."""
    text = F.regexp_replace("line", r"\r\z", "").alias("line")
    return lines.where("line_in_file > 1").select("file_name", "line_in_file", text)


def _inside_before(window: Window, start: Column) -> Column:
    """Whether a row starts inside quotes, given ``from_out`` and ``from_in`` of the rows before it.

    A row after which the state does not depend on the one before fixes it; every row
    since that swaps the two states turns it over.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.count_if("_swaps").over(before), F.lit(0))
    fixed = F.last("_fixed", ignorenulls=True).over(before)
    return (F.coalesce(fixed, start.cast("long")) + swaps) % 2 == 1


def _with_changes(rows: DataFrame, window: Window) -> DataFrame:
    rows = rows.withColumn("_swaps", F.col("from_out") & ~F.col("from_in"))
    swaps = F.count_if("_swaps").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("from_out") == F.col("from_in")
    return rows.withColumn("_fixed", F.when(same, (F.col("from_out").cast("long") + swaps) % 2))


def line_states(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Cleaned lines with their ``chunk`` and whether they start (``inside``) and end (``open``) in a quoted field."""
    line = F.col("line")
    moves = lines.select(
        "*",
        F.floor(F.col("line_in_file") / chunk_lines).alias("chunk"),
        ends_inside(line).alias("from_out"),
        (~line.contains('"') | ends_inside(F.concat(F.lit('"'), line))).alias("from_in"),
    )
    within = Window.partitionBy("file_name", "chunk").orderBy("line_in_file")
    moves = _with_changes(moves, within)
    for start in (False, True):
        moves = moves.withColumn(f"_if_{start}", _inside_before(within, F.lit(start)))

    def after(start: bool) -> Column:
        end = F.when(F.col(f"_if_{start}"), F.col("from_in")).otherwise(F.col("from_out"))
        return F.max_by(end, "line_in_file")

    chunks = moves.groupBy("file_name", "chunk").agg(after(False).alias("from_out"), after(True).alias("from_in"))
    over = Window.partitionBy("file_name").orderBy("chunk")
    starts = _with_changes(chunks, over).select("file_name", "chunk", _inside_before(over, F.lit(False)).alias("_start"))
    inside = F.when(F.col("_start"), F.col("_if_True")).otherwise(F.col("_if_False"))
    known = moves.join(starts, ["file_name", "chunk"]).withColumn("inside", inside)
    ends = F.when(F.col("inside"), F.col("from_in")).otherwise(F.col("from_out"))
    return known.select("file_name", "chunk", "line_in_file", "line", "inside", ends.alias("open"))


def cut_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per record of cleaned lines: file_name, line_in_file, raw, and whether its last field is ``open``."""
    states = line_states(lines, chunk_lines)
    whole = states.where("NOT inside AND NOT open AND line <> ''").select("file_name", "line_in_file", F.col("line").alias("raw"), "open")
    parts = states.where("inside OR open").withColumn("_first", F.when(~F.col("inside"), F.col("line_in_file")))
    # A line that continues a record belongs to the last one begun, in its chunk or in one before.
    begun = parts.groupBy("file_name", "chunk").agg(F.max("_first").alias("_last"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select("file_name", "chunk", F.max("_last").over(earlier).alias("_before"))
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_in_file")
    first = F.coalesce(F.max("_first").over(upto), F.col("_before"))
    owned = parts.join(begun, ["file_name", "chunk"]).withColumn("_record", first)
    pieces = F.array_sort(F.collect_list(F.struct("line_in_file", "line")))["line"]
    joined = owned.groupBy("file_name", F.col("_record").alias("line_in_file")).agg(
        F.array_join(pieces, "\n").alias("raw"), F.max_by("open", F.col("line_in_file")).alias("open")
    )
    return whole.unionByName(joined)


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def _value(c: Column) -> Column:
    return F.when(_missing(c), F.lit(None)).otherwise(c)


def parse_records(records: DataFrame) -> DataFrame:
    """Split and validate records: typed fields plus ``reason`` (null when valid)."""
    f = records.withColumn("_f", split_fields(F.col("raw")))
    fld = [F.get(F.col("_f"), i) for i in range(len(POST_FIELDS))]
    tweet_id, text, user_id, image_ids, username, stamp, label = [_value(c) for c in fld]
    ts_match = F.regexp_extract(stamp, TIMESTAMP_FORM, 2)
    year = F.regexp_extract(stamp, TIMESTAMP_FORM, 3)
    posted = F.try_to_timestamp(
        F.concat_ws(" ", ts_match, year, F.lit("+0000")), F.lit("MMM dd HH:mm:ss yyyy Z")
    )
    id_ok = tweet_id.isNotNull() & tweet_id.rlike(DECIMAL) & tweet_id.try_cast("bigint").isNotNull()
    user_ok = user_id.isNull() | (user_id.rlike(DECIMAL) & user_id.try_cast("bigint").isNotNull())
    ts_ok = stamp.isNull() | ((ts_match != "") & posted.isNotNull())
    norm_label = F.lower(F.regexp_replace(label, f"^[{SPACE}]+|[{SPACE}]+$", ""))
    label_ok = label.isNull() | norm_label.isin(*LABELS)
    reason = (
        F.when(F.size("_f") != len(POST_FIELDS), F.lit("field_count"))
        .when(~(id_ok & user_ok), F.lit("bad_id"))
        .when(~ts_ok, F.lit("bad_timestamp"))
        .when(~label_ok, F.lit("bad_label"))
    )
    return f.select(
        "file_name",
        "line_in_file",
        "raw",
        reason.alias("reason"),
        F.when(F.col("file_name").startswith("trainingset"), "train").otherwise("test").alias("split"),
        tweet_id.try_cast("bigint").alias("post_id"),
        text.alias("text"),
        user_id.try_cast("bigint").alias("user_id"),
        username.alias("username"),
        image_ids.alias("image_ids"),
        posted.alias("posted_at"),
        norm_label.alias("label"),
    )


VALID_COLUMNS = ("file_name", "line_in_file", "split", "post_id", "text", "user_id", "username", "image_ids", "posted_at", "label")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_in_file", "reason", "raw")
