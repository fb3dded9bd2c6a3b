"""Column rules for event keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label merged into another, and its target.
HUMOR_LABEL = "humor"
FAKE_LABEL = "fake"
REAL_LABEL = "real"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_key(col: Column | str, sep: str = "_") -> Column:
    """Text before the first ``sep``, or the whole value when it has none.

    With several comma-separated image names only the first counts; case and
    spaces are kept; null stays null and '' stays ''.
    """
    return F.substring_index(_col(col), sep, 1)


def remap_labels(col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Replace exact label values; by default 'humor' becomes 'fake'.

    Other values, including variants such as 'Humor' or 'humor ', stay as stored.
    """
    mapping = mapping or {HUMOR_LABEL: FAKE_LABEL}
    c = _col(col)
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst)))
    return out.otherwise(c)
