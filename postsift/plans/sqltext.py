"""Helpers that spell the library's Java patterns as DuckDB (RE2) SQL.

Reference SQL beside each job is used by the tests to check the Spark result
on the same tables with an independent engine.
"""

from __future__ import annotations


def q(s: str) -> str:
    """Quote a Python string as a SQL literal."""
    return "'" + s.replace("'", "''") + "'"


def rm(expr: str, pattern: str) -> str:
    """DuckDB: delete every match of ``pattern``."""
    return f"regexp_replace({expr}, {q(pattern)}, '', 'g')"


def both_splits(select: str) -> str:
    """Run one select list over both post tables with a split column."""
    return (
        f"SELECT 'train' AS split, {select} FROM train_posts "
        f"UNION ALL SELECT 'test' AS split, {select} FROM test_posts"
    )
