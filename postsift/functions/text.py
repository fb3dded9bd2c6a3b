"""Column -> Column text rules.

Each removal deletes every non-overlapping match, scanning left to right, and
the neighbours join (``one\\ntwo`` becomes ``onetwo``).  All removals are native
Spark expressions, so they stay inside whole-stage code generation and never
leave the JVM; only character bigrams are taken by a function on Arrow batches.
A null text stays null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from postsift.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_pattern(col: Column | str, pattern: str) -> Column:
    """Delete every match of a caller-supplied Java regular expression."""
    return F.regexp_replace(_col(col), pattern, "")


def strip_urls(col: Column | str) -> Column:
    """Delete 'http' and the following non-white-space run, even mid-word."""
    return remove_pattern(col, P.URL)


def strip_escaped_urls(col: Column | str) -> Column:
    """Delete JSON-escaped link remnants (backslash, '/', non-white-space run)."""
    return remove_pattern(col, P.ESCAPED_URL)


def strip_mentions(col: Column | str, bare_at: bool = False) -> Column:
    """Delete '@handle'; with ``bare_at`` also delete a lone '@'."""
    return remove_pattern(col, P.MENTION_OR_BARE_AT if bare_at else P.MENTION)


def strip_entities(col: Column | str, greedy: bool = False) -> Column:
    """Delete '&amp;'; the greedy form deletes '&' and the non-white-space run after it."""
    return remove_pattern(col, P.ENTITY if greedy else P.AMP)


def strip_escaped_newlines(col: Column | str) -> Column:
    """Delete the two characters backslash and 'n'; real line breaks stay."""
    return remove_pattern(col, P.ESCAPED_NEWLINE)


def strip_amp_and_escaped_newlines(col: Column | str) -> Column:
    """Delete '&amp;' and backslash-'n' in a single left-to-right pass."""
    return remove_pattern(col, P.AMP_OR_ESCAPED_NEWLINE)


def strip_punctuation(col: Column | str) -> Column:
    """Keep only word characters (letters, numbers, '_') and white space."""
    return remove_pattern(col, P.NON_WORD)


def strip_digits(col: Column | str) -> Column:
    """Delete ASCII digits 0-9; other numerals stay."""
    return remove_pattern(col, P.DIGIT)


def strip_emoji(col: Column | str, wide: bool = False) -> Column:
    """Delete runs of emoji; ``wide`` adds dingbats and U+24C2..U+1F251."""
    return remove_pattern(col, P.EMOJI_WIDE if wide else P.EMOJI)


def lowercase(col: Column | str) -> Column:
    """Unicode lower case with full mappings, independent of locale."""
    return F.lower(_col(col))


def normalize_whitespace(col: Column | str) -> Column:
    """Trim and collapse white-space runs to one space; blank text gives ''."""
    collapsed = F.regexp_replace(_col(col), P.SPACE_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def tokenize(col: Column | str) -> Column:
    """Maximal runs of non-white-space, in order; never an empty token."""
    return F.regexp_extract_all(_col(col), F.lit(P.TOKEN), 0)


def join_tokens(tokens: Column) -> Column:
    """Join a token array with single spaces (null stays null)."""
    return F.array_join(tokens, " ")


def clean_standard(col: Column | str) -> Column:
    """Links, escaped links, mentions, '&amp;', backslash-n, punctuation, digits, emoji."""
    c = strip_urls(col)
    c = strip_escaped_urls(c)
    c = strip_mentions(c)
    c = strip_entities(c)
    c = strip_escaped_newlines(c)
    c = strip_punctuation(c)
    c = strip_digits(c)
    c = strip_emoji(c)
    return normalize_whitespace(c)


def clean_originals(col: Column | str) -> Column:
    """Mentions with a bare '@', wide emoji, '&amp;' and backslash-n, links, escaped links."""
    c = strip_mentions(col, bare_at=True)
    c = strip_emoji(c, wide=True)
    c = strip_amp_and_escaped_newlines(c)
    c = strip_urls(c)
    c = strip_escaped_urls(c)
    return normalize_whitespace(c)


def clean_lowercased(col: Column | str) -> Column:
    """Links, greedy entities, backslash-n, punctuation, mentions, lower case, digits, wide emoji.

    Punctuation goes before mentions, so the mention rule no longer matches and
    handles survive as words.
    """
    c = strip_urls(col)
    c = strip_entities(c, greedy=True)
    c = strip_escaped_newlines(c)
    c = strip_punctuation(c)
    c = strip_mentions(c)
    c = lowercase(c)
    c = strip_digits(c)
    c = strip_emoji(c, wide=True)
    return normalize_whitespace(c)


def clean_minimal(col: Column | str) -> Column:
    """Links, escaped links, mentions, '&amp;' and backslash-n, narrow emoji."""
    c = strip_urls(col)
    c = strip_escaped_urls(c)
    c = strip_mentions(c)
    c = strip_amp_and_escaped_newlines(c)
    c = strip_emoji(c)
    return normalize_whitespace(c)


CLEANERS = {
    "standard": clean_standard,
    "originals": clean_originals,
    "lowercased": clean_lowercased,
    "minimal": clean_minimal,
}


def analyze_words(col: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """The vectoriser's terms: runs of two or more word characters of the lower-cased text.

    Terms equal to one of ``stop_words`` are dropped (a hash-set lookup once the
    list is longer than a few words).  Null text gives an empty array.
    """
    terms = F.regexp_extract_all(F.coalesce(F.lower(_col(col)), F.lit("")), F.lit(P.TERM), 0)
    return drop_words(terms, stop_words)


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop array elements equal to one of ``words``, keeping order and repeats."""
    words = list(words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


@F.arrow_udf(ArrayType(StringType()))
def _adjacent_characters(texts: pa.Array) -> pa.Array:
    """Every two adjacent characters of each text except two spaces; the texts have no line breaks."""
    lines = texts.to_pylist()
    codes = np.frombuffer("\n".join(line or "" for line in lines).encode("utf-32-le"), np.uint32).astype(np.int64)
    left, right, row = codes[:-1], codes[1:], np.cumsum(codes == ord("\n"))[:-1]
    inside = (left != ord("\n")) & (right != ord("\n")) & ((left != ord(" ")) | (right != ord(" ")))
    pairs = pa.array((left << 32 | right)[inside]).dictionary_encode()
    names = pa.array([chr(p >> 32) + chr(p & 0xFFFFFFFF) for p in pairs.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(np.bincount(row[inside], minlength=len(lines)))
    first = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return pa.ListArray.from_arrays(first, names.take(pairs.indices), mask=texts.is_null())


# Spark would take the bigrams a second time to drop texts without any before it lists them.
_adjacent_characters = _adjacent_characters.asNondeterministic()


def char_bigrams(col: Column | str) -> Column:
    """Character bigrams inside space-padded, lower-cased white-space pieces.

    'ab c' gives ' a', 'ab', 'b ', ' c', 'c '.  The text is lower-cased, its
    white-space runs become single spaces and it is padded with a space on
    each side; every two adjacent characters except two spaces are then the
    bigrams, taken from a batch of texts at once.  Null text gives null.
    """
    return _adjacent_characters(F.concat(F.lit(" "), normalize_whitespace(F.lower(_col(col))), F.lit(" ")))
