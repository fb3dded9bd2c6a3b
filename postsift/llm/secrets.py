"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings.  Any other long string of letters and digits is put to
a battery of randomness tests against the alphabet it seems to be written in:
evenness of its symbols (chi-squared), runs above and below the middle of the
alphabet, and correlation between neighbours.  It must pass all three, and its
pairs of neighbouring characters must be unlike those of ordinary text, which are
counted over the whole corpus.  The second condition is judged over all strings
together, so that at most a set share of those reported are expected to be ordinary.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.tables import read_documents
from postsift.session import materialize

# Per kind: a quick test of the text, the form, the group whose length counts, its least length.
KINDS = {
    "assign": (
        r"(?i)passw|secret|token|api_?key",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14}", r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16}", r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX, BASE32 = DIGITS + "abcdef", UPPER + "234567"
ALPHANUMERIC = DIGITS + UPPER + UPPER.lower()
BASE64 = ALPHANUMERIC + "+/_=-"
# Share of strings reported as random that may be ordinary text, and the level of each test.
FALSE_SHARE, TEST_LEVEL = 0.05, 0.001
# Share of the counted pairs in the chances of ordinary text, and how many pairs of a first sign it takes for half of it.
COUNTED, FEW_PAIRS = 0.9, 1000
MASK = "[secret]"
_BLOCK = 256


def _pieces(body: Column, gate: str, form: str, group: int) -> Column:
    """The text cut at every match: structs of the gap before it, the match and the group that counts.

    The last struct has the rest of the text and no match; null if the gate is shut.
    """
    return F.when(
        body.rlike(gate),
        F.arrays_zip(
            F.split(body, form, -1).alias("gap"),
            F.regexp_extract_all(body, F.lit(form), F.lit(0)).alias("hit"),
            F.regexp_extract_all(body, F.lit(form), F.lit(group)).alias("value"),
        ),
    )


def _running(start: Column, steps: Column) -> Column:
    """``start`` and, after each step, the total so far."""
    return F.aggregate(
        steps, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
    )


def _with_spans(df: DataFrame, kind: str) -> DataFrame:
    """Replace the pieces in column ``kind`` by spans in code points, end exclusive.

    Totals are run within blocks of pieces, so that long texts stay cheap.
    """
    block = lambda i: F.slice("steps", i * _BLOCK + 1, _BLOCK)
    return (
        df.withColumn(
            "steps", F.transform(kind, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0)))
        )
        .withColumn("blocks", F.sequence(F.lit(0), F.floor((F.size("steps") - 1) / _BLOCK).cast("int")))
        .withColumn(
            "offsets",
            _running(
                F.lit(0), F.transform("blocks", lambda i: F.aggregate(block(i), F.lit(0), lambda a, x: a + x))
            ),
        )
        .withColumn(
            "ends",
            F.flatten(
                F.transform("blocks", lambda i: F.slice(_running(F.get("offsets", i), block(i)), 2, _BLOCK))
            ),
        )
        .withColumn(
            kind,
            F.transform(
                kind,
                lambda x, i: F.struct(
                    (F.get("ends", i) - F.length(x["hit"])).alias("start"),
                    F.get("ends", i).alias("end"),
                    x["value"].alias("value"),
                ),
            ),
        )
        .drop("steps", "blocks", "offsets", "ends")
    )


def _normal(z: Column) -> Column:
    """Share of a normal distribution below ``z``, by a logistic curve fitted to it."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def _two_sided(z: Column) -> Column:
    return 2 * _normal(-F.abs(z))


def _alphabet(value: Column) -> Column:
    return (
        F.when(value.rlike("^[0-9a-f]+$"), HEX)
        .when(value.rlike("^[A-Z2-7]+$"), BASE32)
        .when(value.rlike("^[0-9A-Za-z]+$"), ALPHANUMERIC)
        .otherwise(BASE64)
    )


def _is_candidate(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def count_pairs(texts: DataFrame, text: str) -> dict[tuple[int, int], int]:
    """How often one sign of BASE64 follows another in ordinary strings; 0 stands for their start.

    Strings to be tested are left out, so that many random ones do not pass for ordinary.
    """
    word = F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit("[A-Za-z0-9+/_=-]+"), F.lit(0))).alias("word")
    words = texts.select(word).groupBy("word").count()
    words = words.where((F.length("word") < 20) | ~_is_candidate(F.col("word")))

    def at(i: Column) -> Column:
        return F.instr(F.lit(BASE64), F.substring("word", i, F.lit(1)))

    pairs = F.transform(
        F.sequence(F.lit(1), F.length("word")), lambda i: F.when(i > 1, at(i - 1)).otherwise(0) * 100 + at(i)
    )
    counts = words.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("n"))
    return {divmod(r["pair"], 100): r["n"] for r in counts.collect()}


def pair_chances(counts: dict[tuple[int, int], int]) -> list[float]:
    """Logarithm to base 10 of the chance of each sign after each other one in ordinary strings.

    The counts are mixed with a rule of thumb for signs that the corpus has seldom:
    letters of one case and digits keep to themselves.
    """
    groups = [range(1, 11), range(11, 37), range(37, 63), range(63, 68)]
    of = {i: g for g in groups for i in g}
    chances = []
    for a in range(68):
        total = sum(counts.get((a, b), 0) for b in range(1, 68))
        share = COUNTED * total / (total + FEW_PAIRS)
        for b in range(68):
            if a == 0 or a in groups[3]:
                usual = 1 / 67
            elif of.get(b) is of[a]:
                usual = 0.7 / len(of[a])
            else:
                usual = 0.15 / 5 if b in groups[3] else 0.15 / (62 - len(of[a]))
            chances.append(math.log10(share * counts.get((a, b), 0) / max(total, 1) + (1 - share) * usual))
    return chances


def _score(candidates: str, chances: list[float]) -> list[tuple[str, Column]]:
    """Columns to add in turn, so that ``candidates`` gets ``random`` and ``as_text``.

    ``random`` is the smallest p-value of the battery, times the number of tests;
    ``as_text`` bounds the chance that an ordinary string looks as random: it is the
    likelihood of the string by ``chances`` over that of a random string, which has
    any of the four alphabets.
    """
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in chances)), ",").cast("array<double>")
    total = lambda a, f: F.aggregate(F.transform(a, f), F.lit(0.0), lambda s, x: s + x)

    def with_codes(c: Column) -> Column:
        signs = _alphabet(c["value"])
        codes = F.transform(
            F.regexp_extract_all(c["value"], F.lit("."), F.lit(0)), lambda x: F.instr(signs, x).cast("double")
        )
        places = F.transform(F.regexp_extract_all(c["value"], F.lit("."), F.lit(0)), lambda x: F.instr(F.lit(BASE64), x))
        before = F.concat(F.array(F.lit(0)), F.slice(places, 1, F.size(places) - 1))
        usual = total(F.zip_with(before, places, lambda a, b: F.get(table, a * 68 + b)), lambda x: x)
        return F.struct(
            c["start"], c["end"], codes.alias("codes"), F.length(signs).alias("k"), usual.alias("usual")
        )

    def with_sums(c: Column) -> Column:
        n, middle = F.size(c["codes"]).cast("double"), (c["k"] + 1) / 2
        mean = total(c["codes"], lambda x: x) / n
        after = F.slice(c["codes"], 2, F.size(c["codes"]))
        before = F.slice(c["codes"], 1, F.size(c["codes"]) - 1)
        return F.struct(
            c["start"],
            c["end"],
            c["k"],
            c["usual"],
            n.alias("n"),
            total(
                F.array_distinct(c["codes"]),
                lambda s: F.pow(F.size(F.filter(c["codes"], lambda x: x == s)).cast("double"), F.lit(2.0)),
            ).alias("squares"),
            total(c["codes"], lambda x: F.when(x > middle, 1.0).otherwise(0.0)).alias("high"),
            total(
                F.zip_with(before, after, lambda a, b: (a > middle) != (b > middle)),
                lambda x: x.cast("double"),
            ).alias("turns"),
            total(c["codes"], lambda x: (x - mean) * (x - mean)).alias("spread"),
            total(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean)), lambda x: x).alias("serial"),
        )

    def with_chances(c: Column) -> Column:
        n, k = c["n"], c["k"]
        even = F.pow((k / n * c["squares"] - n) / (k - 1), F.lit(1 / 3))
        width = 2 / (9 * (k - 1))
        low = n - c["high"]
        expected = 2 * c["high"] * low / n
        runs = (c["turns"] - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        serial = c["serial"] / F.greatest(c["spread"], F.lit(1e-9)) * F.sqrt(n)
        worst = F.least(_normal((1 - width - even) / F.sqrt(width)), _two_sided(runs), _two_sided(serial))
        ratio = c["usual"] + n * F.log10(k.cast("double")) + math.log10(4)
        return F.struct(
            c["start"],
            c["end"],
            n.alias("n"),
            F.least(F.lit(1.0), 3 * worst).alias("random"),
            F.pow(F.lit(10.0), F.least(F.lit(0.0), ratio)).alias("as_text"),
        )

    return [(candidates, F.transform(candidates, f)) for f in (with_codes, with_sums, with_chances)]


def _level(c: Column) -> Column:
    """Evidence against ordinary text in steps of a tenth of a decade, weighted by length, 0 to 400."""
    evidence = -10 * F.log10(F.greatest(c["as_text"], F.lit(1e-38)) / c["n"])
    return F.least(F.lit(400), F.floor(evidence).cast("int"))


def random_level(scanned: DataFrame) -> int:
    """The least evidence at which strings are reported, by the rule of Benjamini and Hochberg.

    Longer strings weigh more, in proportion to their length.  Only the counts of
    the 401 levels of evidence are put in order.  401 if no string is reported.
    """
    found = scanned.select(F.explode(RANDOM).alias("c")).select(_level(F.col("c")).alias("level"), "c.n")
    counts = found.groupBy("level").agg(F.count("*").alias("strings"), F.sum("n").alias("n")).collect()
    strings, length = sum(r["strings"] for r in counts), sum(r["n"] for r in counts)
    best, above = 401, 0
    for row in sorted(counts, key=lambda r: -r["level"]):
        above += row["strings"]
        if math.pow(10, -row["level"] / 10) * length / strings <= FALSE_SHARE * above / strings:
            best = row["level"]
    return best


def _is_random(c: Column, level: int) -> Column:
    return (_level(c) >= level) & (c["random"] >= TEST_LEVEL)


def scan_texts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Spans of every kind in each text, with the columns ``keep`` (all by default) in ``row``.

    Each known kind has an array of structs with ``start`` and ``end`` in code
    points, end exclusive.  ``random`` has the strings to be tested with their
    chances; those that touch a known kind are left out.  Null texts count as
    empty; repeated rows are scanned each on its own.
    """
    body = F.col("body")
    scanned = df.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"),
    )
    forms = KINDS | {RANDOM: (CANDIDATE, CANDIDATE, 0, 20)}
    scanned = scanned.select(
        "row", *[_pieces(body, gate, form, group).alias(kind) for kind, (gate, form, group, _) in forms.items()]
    )
    for kind, (_, _, _, least) in forms.items():
        scanned = _with_spans(scanned, kind).withColumn(
            kind,
            F.coalesce(
                F.filter(kind, _long_enough(least)),
                F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)"),
            ),
        )
    known = F.concat(*KINDS)
    scanned = scanned.withColumn("known", known).withColumn(
        RANDOM,
        F.filter(
            RANDOM,
            lambda c: _is_candidate(c["value"])
            & ~F.exists("known", lambda x: (x["start"] < c["end"]) & (c["start"] < x["end"])),
        ),
    )
    for name, column in _score(RANDOM, pair_chances(count_pairs(df, text))):
        scanned = scanned.withColumn(name, column)
    return scanned.drop("known")


def find_secrets(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """All secrets of each text: ``row`` and ``spans`` (kind, start, end), by start, then kind."""
    scanned = materialize(scan_texts(df, text, keep))
    level = random_level(scanned)
    found = scanned.withColumn(RANDOM, F.filter(RANDOM, lambda c: _is_random(c, level)))
    of_kind = lambda i, kind: F.transform(
        kind, lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("rank"), x["end"].alias("end"))
    )
    names = F.array(*map(F.lit, [*KINDS, RANDOM]))
    spans = F.sort_array(F.concat(*[of_kind(i, kind) for i, kind in enumerate([*KINDS, RANDOM])]))
    return found.select(
        "row",
        F.transform(
            spans, lambda x: F.struct(F.get(names, x["rank"]).alias("kind"), x["start"], x["end"])
        ).alias("spans"),
    )


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def _long_enough(least: int) -> Callable[[Column], Column]:
    return lambda x: F.length(x["value"]) >= least


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each known kind, a digest of them, and all spans of every document."""
    found = find_secrets(read_documents(spark, data_dir), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        *[F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.filter("spans", lambda x: x["kind"] != RANDOM)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with every secret in ``text`` replaced by a mask; other texts stay as they are.

    Overlapping secrets share one mask.
    """
    found = find_secrets(docs, text)
    apart = F.aggregate(
        F.filter("spans", lambda x: x["end"] > x["start"]),
        F.expr("CAST(array() AS array<struct<start:int,end:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] > x["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(x["start"].alias("start"), x["end"].alias("end"))))),
    )
    body = F.col("row").getField(text)
    before = F.transform(
        "apart",
        lambda x, i: F.concat(
            F.substring(
                body,
                F.coalesce(F.get("apart", i - 1)["end"], F.lit(0)) + 1,
                x["start"] - F.coalesce(F.get("apart", i - 1)["end"], F.lit(0)),
            ),
            F.lit(MASK),
        ),
    )
    rest = F.substring(body, F.element_at("apart", -1)["end"] + 1, F.length(body))
    masked = F.when(F.size("apart") > 0, F.concat(F.array_join(before, ""), rest)).otherwise(body)
    return (
        found.withColumn("apart", apart)
        .select(*[(masked if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])
    )
