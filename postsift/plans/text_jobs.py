"""Text jobs: one output row per post of both splits, keyed by (split, line_no)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import labels as L
from postsift.functions import patterns as P
from postsift.functions import retweets as R
from postsift.functions import text as T
from postsift.plans.sqltext import both_splits, rm
from postsift.sources.tables import read_posts, read_splits


def _per_post(spark: SparkSession, data_dir: str, **outputs: Column) -> DataFrame:
    return read_splits(spark, data_dir).select("split", "line_no", *[c.alias(n) for n, c in outputs.items()])


def _ws(expr: str) -> str:
    collapsed = f"regexp_replace({expr}, {repr_sql(P.SPACE_RUN)}, ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


def repr_sql(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard cleaning of every post (see ``functions.text.clean_standard``)."""
    return _per_post(spark, data_dir, out=T.clean_standard("text"))


def clean_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originals cleaning of every post."""
    return _per_post(spark, data_dir, out=T.clean_originals("text"))


def clean_lowercased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased cleaning of every post."""
    return _per_post(spark, data_dir, out=T.clean_lowercased("text"))


def clean_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal cleaning of every post."""
    return _per_post(spark, data_dir, out=T.clean_minimal("text"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_urls("text"))


def strip_escaped_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_escaped_urls("text"))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(
        spark, data_dir, out=T.strip_mentions("text"), out_bare=T.strip_mentions("text", bare_at=True)
    )


def strip_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(
        spark, data_dir, out=T.strip_entities("text"), out_greedy=T.strip_entities("text", greedy=True)
    )


def strip_escaped_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_escaped_newlines("text"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_punctuation("text"))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_digits("text"))


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.strip_emoji("text"), out_wide=T.strip_emoji("text", wide=True))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.normalize_whitespace("text"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, tokens=T.tokenize("text"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_post(spark, data_dir, out=T.lowercase("text"))


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's event key: its image names before the first '_'."""
    return _per_post(spark, data_dir, event=L.event_key("image_ids"))


def remap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label next to the label with 'humor' merged into 'fake'."""
    return _per_post(spark, data_dir, label_in=F.col("label"), label=L.remap_labels("label"))


def retweet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training post against the five retweet tests and the intended marker-word rule."""
    train = read_posts(spark, data_dir, "train")
    return train.select("line_no", *[c.alias(n) for n, c in R.retweet_flags("text").items()])


# Reference SQL (DuckDB) for the jobs above, over views train_posts and test_posts.
def _clean_sql(steps: list[str], lower_at: int | None = None) -> str:
    expr = "text"
    for i, pattern in enumerate(steps):
        if lower_at is not None and i == lower_at:
            expr = f"lower({expr})"
        expr = rm(expr, pattern)
    return both_splits(f"line_no, {_ws(expr)} AS out")


CLEAN_STANDARD_SQL = _clean_sql(
    [P.URL, P.ESCAPED_URL, P.MENTION, P.AMP, P.ESCAPED_NEWLINE, P.NON_WORD, P.DIGIT, P.EMOJI]
)
CLEAN_ORIGINALS_SQL = _clean_sql(
    [P.MENTION_OR_BARE_AT, P.EMOJI_WIDE, P.AMP_OR_ESCAPED_NEWLINE, P.URL, P.ESCAPED_URL]
)
CLEAN_LOWERCASED_SQL = _clean_sql(
    [P.URL, P.ENTITY, P.ESCAPED_NEWLINE, P.NON_WORD, P.MENTION, P.DIGIT, P.EMOJI_WIDE], lower_at=5
)
CLEAN_MINIMAL_SQL = _clean_sql([P.URL, P.ESCAPED_URL, P.MENTION, P.AMP_OR_ESCAPED_NEWLINE, P.EMOJI])
STRIP_URLS_SQL = both_splits(f"line_no, {rm('text', P.URL)} AS out")
STRIP_ESCAPED_URLS_SQL = both_splits(f"line_no, {rm('text', P.ESCAPED_URL)} AS out")
STRIP_MENTIONS_SQL = both_splits(
    f"line_no, {rm('text', P.MENTION)} AS out, {rm('text', P.MENTION_OR_BARE_AT)} AS out_bare"
)
STRIP_ENTITIES_SQL = both_splits(f"line_no, {rm('text', P.AMP)} AS out, {rm('text', P.ENTITY)} AS out_greedy")
STRIP_ESCAPED_NEWLINES_SQL = both_splits(f"line_no, {rm('text', P.ESCAPED_NEWLINE)} AS out")
STRIP_PUNCTUATION_SQL = both_splits(f"line_no, {rm('text', P.NON_WORD)} AS out")
STRIP_DIGITS_SQL = both_splits(f"line_no, {rm('text', P.DIGIT)} AS out")
STRIP_EMOJI_SQL = both_splits(f"line_no, {rm('text', P.EMOJI)} AS out, {rm('text', P.EMOJI_WIDE)} AS out_wide")
NORMALIZE_WHITESPACE_SQL = both_splits(f"line_no, {_ws('text')} AS out")
TOKENIZE_POSTS_SQL = both_splits(
    f"line_no, CASE WHEN text IS NULL THEN NULL ELSE regexp_extract_all(text, {repr_sql(P.TOKEN)}) END AS tokens"
)
EVENT_KEYS_SQL = both_splits("line_no, split_part(image_ids, '_', 1) AS event")
REMAP_LABELS_SQL = both_splits(
    "line_no, label AS label_in, CASE WHEN label = 'humor' THEN 'fake' ELSE label END AS label"
)


def _m(pattern: str) -> str:
    return f"coalesce(regexp_matches(text, {repr_sql(pattern)}), false)"


RETWEET_FLAGS_SQL = f"""
SELECT line_no,
       {_m(P.RT_PREFIX)} AS rt_prefix,
       {_m(P.RT_WORD)} AS rt_word,
       {_m(P.QUOTED_HANDLE)} AS quoted_handle,
       {_m(P.REPOST_HASHTAG)} AS repost_hashtag,
       {_m(P.VIA_MENTION)} AS via_mention,
       {_m(P.RT_WORD_INTENDED)} AS rt_word_intended,
       ({_m(P.RT_PREFIX)} OR {_m(P.RT_WORD)} OR {_m(P.QUOTED_HANDLE)} OR {_m(P.REPOST_HASHTAG)}
        OR {_m(P.VIA_MENTION)}) AS any_default
FROM train_posts
"""
