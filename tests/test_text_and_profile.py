"""Text and profiling jobs against DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from postsift.plans import profile_jobs as PJ
from postsift.plans import text_jobs as TJ
from tests.oracle import assert_same, duck

CASES = [
    (TJ.clean_standard, TJ.CLEAN_STANDARD_SQL),
    (TJ.clean_originals, TJ.CLEAN_ORIGINALS_SQL),
    (TJ.clean_lowercased, TJ.CLEAN_LOWERCASED_SQL),
    (TJ.clean_minimal, TJ.CLEAN_MINIMAL_SQL),
    (TJ.strip_urls, TJ.STRIP_URLS_SQL),
    (TJ.strip_escaped_urls, TJ.STRIP_ESCAPED_URLS_SQL),
    (TJ.strip_mentions, TJ.STRIP_MENTIONS_SQL),
    (TJ.strip_entities, TJ.STRIP_ENTITIES_SQL),
    (TJ.strip_escaped_newlines, TJ.STRIP_ESCAPED_NEWLINES_SQL),
    (TJ.strip_punctuation, TJ.STRIP_PUNCTUATION_SQL),
    (TJ.strip_digits, TJ.STRIP_DIGITS_SQL),
    (TJ.strip_emoji, TJ.STRIP_EMOJI_SQL),
    (TJ.normalize_whitespace, TJ.NORMALIZE_WHITESPACE_SQL),
    (TJ.tokenize_posts, TJ.TOKENIZE_POSTS_SQL),
    (TJ.event_keys, TJ.EVENT_KEYS_SQL),
    (TJ.remap_labels, TJ.REMAP_LABELS_SQL),
    (TJ.retweet_flags, TJ.RETWEET_FLAGS_SQL),
    (PJ.load_splits, PJ.LOAD_SPLITS_SQL),
    (PJ.table_shape, PJ.TABLE_SHAPE_SQL),
    (PJ.column_info, PJ.COLUMN_INFO_SQL),
    (PJ.null_total, PJ.NULL_TOTAL_SQL),
    (PJ.describe_strings, PJ.DESCRIBE_STRINGS_SQL),
    (PJ.event_counts, PJ.EVENT_COUNTS_SQL),
    (PJ.label_counts, PJ.LABEL_COUNTS_SQL),
    (PJ.event_count_ranking, PJ.EVENT_COUNT_RANKING_SQL),
    (PJ.event_label_summary, PJ.EVENT_LABEL_SUMMARY_SQL),
    (PJ.text_value_counts, PJ.TEXT_VALUE_COUNTS_SQL),
    (PJ.duplicate_histogram, PJ.DUPLICATE_HISTOGRAM_SQL),
    (PJ.first_rows, PJ.FIRST_ROWS_SQL),
    (PJ.event_sample, PJ.EVENT_SAMPLE_SQL),
    (PJ.attach_frequency, PJ.ATTACH_FREQUENCY_SQL),
    (PJ.dedup_keep_first, PJ.DEDUP_KEEP_FIRST_SQL),
    (PJ.renumber_rows, PJ.RENUMBER_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
