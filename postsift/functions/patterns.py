"""Regular expressions shared by the text rules.

All patterns are Java regular expressions (Spark's ``regexp_replace`` and
``rlike``).  Python's ``\\w`` and ``\\s`` are Unicode-aware while Java's are
ASCII-only, so the word and white-space classes are spelled out explicitly:

* a word character is a Unicode letter, a Unicode number or ``_``;
* white space is tab to carriage return, U+001C to U+001F, U+0085 and every
  Unicode separator.
"""

# Bodies of the two character classes (without brackets).
WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# 'http' and the run of non-white-space after it, even inside a word.
URL = rf"http[^{SPACE}]+"
# JSON-escaped link remnants: a backslash, '/', then non-white-space.
ESCAPED_URL = rf"\\/[^{SPACE}]+"
# '@' and one or more word characters.
MENTION = rf"@[{WORD}]+"
# '@' and zero or more word characters (also removes a lone '@').
MENTION_OR_BARE_AT = rf"@[{WORD}]*"
# The HTML entity for '&'.
AMP = r"&amp;"
# Greedy entity: '&' and the run of non-white-space after it.
ENTITY = rf"&[^{SPACE}]+"
# The two characters backslash and 'n' (not a real line break).
ESCAPED_NEWLINE = r"\\n"
# '&amp;' or backslash-'n', removed in one left-to-right pass.
AMP_OR_ESCAPED_NEWLINE = r"&amp;|\\n"
# Anything that is neither a word character nor white space.
NON_WORD = rf"[^{WORD}{SPACE}]"
# ASCII digits only; other numerals stay.
DIGIT = r"[0-9]"
# A maximal run of non-white-space characters.
TOKEN = rf"[^{SPACE}]+"
# A run of white space.
SPACE_RUN = rf"[{SPACE}]+"
# A vectoriser term: two or more word characters.
TERM = rf"[{WORD}]{{2,}}"
# Unicode letters (used for language n-grams).
LETTER = r"\p{L}"

# Emoji blocks: emoticons, symbols and pictographs, transport and map, flags.
EMOJI_RANGES = r"\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}"
# The wide variant adds dingbats and U+24C2 to U+1F251 (which also covers CJK and Hangul).
EMOJI_WIDE_RANGES = EMOJI_RANGES + r"\x{2702}-\x{27B0}\x{24C2}-\x{1F251}"
EMOJI = rf"[{EMOJI_RANGES}]+"
EMOJI_WIDE = rf"[{EMOJI_WIDE_RANGES}]+"

# Retweet markers.
RETWEET_MARKERS = r"(RT|rt|MT|mt|RP|rp)"
# A marker, an optional ':', then ' @' (no word boundary: 'start @home' matches).
RT_PREFIX = RETWEET_MARKERS + r":? @"
# A marker between two backspace characters; ordinary text never matches.
RT_WORD = r"\x08" + RETWEET_MARKERS + r"\x08"
# The intended marker-word rule: a marker with no word character on either side.
RT_WORD_INTENDED = rf"(^|[^{WORD}])" + RETWEET_MARKERS + rf"($|[^{WORD}])"
# A mention followed by a colon.
QUOTED_HANDLE = rf"@[{WORD}]*:"
# Repost hashtags.
REPOST_HASHTAG = r"#(rt|RT|mt|MT|rp|[rR]etweet|modified[tT]weet|ModifiedTweet|[rR]epost)"
# 'via' attribution.
VIA_MENTION = r"via @"

# Punctuation tokens dropped next to stop words by two presets.
PUNCT_TOKENS = (":", ";", "[", "]", '"', "'", "(", ")", ".", "?", "#", "@", "...")

# Noun suffix rewrites tried by the lemmatiser, in order: (suffix, replacement).
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
