"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone, card and social-security numbers, IP addresses and names
of persons are found by their form.  Two to four capitalised words in a row count as
a person unless they are known as ordinary words; places and titles of works may
be replaced too, as a name that stays does more harm.  Each part of a name is then
replaced wherever it stands alone in the same document.  A surrogate is drawn with a secret key from the
value itself, so a value has the same surrogate wherever it stands, however it is
punctuated.  It keeps what the form says: the layout of a number, the validity of a
card's check digit, the gender of a given name, the script and the case of letters.
All surrogates of a corpus are compared: no two values share one, and none is a
value that the corpus itself has; the losers draw again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.tables import read_documents
from postsift.session import materialize

# Given names by script and gender: they tell a person's gender, and serve as surrogates.
GIVEN = {
    ("latin", "female"): "Alice Amelia Charlotte Clara Emily Grace Hannah Julia Laura Lucy Martha Nora Olivia Sophia",
    ("latin", "male"): "Arthur David Edward Felix George Henry Jacob Martin Oscar Paul Peter Robert Simon Thomas",
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Полина Татьяна",
    ("cyrillic", "male"): "Алексей Борис Виктор Дмитрий Иван Максим Николай Олег Павел Сергей",
}
# Syllables that surnames are made of.
SYLLABLES = {
    "latin": "bar den fal gor hal kel lin mar nor per ros sen tal ver wil",
    "cyrillic": "бар вел гор дан кол лин мар нов пет рос сав тар",
}
GENDER = {name: gender for (_, gender), names in GIVEN.items() for name in names.split()}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora|Господин|Госпожа"
# Words that are often capitalised and part no name of a person.
ORDINARY = set(
    """a about after all also although an and another any are as at because before but by can did do does during each
    for from had has have he her here his how however i if in into is it its many may more most my no not now of on once
    one only or other our over she since so some such than that the their then there these they this those though to
    today tomorrow two under again earlier even finally first last later maybe meanwhile next perhaps recently still yet until was we were what when where which while who why will with without yes yesterday you your
    monday tuesday wednesday thursday friday saturday sunday january february march april june july august september
    october november december north south east west northern southern eastern western new old great united
    academy act agreement airport association avenue bank bay bridge canal church city club college commission committee
    company congress corporation council county court department district foundation general government group hospital
    hotel house inc institute international island islands kingdom lake league library license limited ltd ministry
    mountain museum national ocean office park parliament party president prime minister public republic river road
    royal school sea senate society square state states station street theatre union university valley war world
    dear hello hi thanks contact call ask regards sincerely
    der die das den dem des ein eine und oder in im am von zu mit für auf ist nicht wir sie er es ich
    le la les un une des du et ou dans sur pour avec est il elle nous vous el los las una y en por con
    mr mrs ms miss dr prof herr frau madame monsieur señor señora господин госпожа
    в и на не с по из к о от за он она это""".split()
)
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
_WORD = rf"{_CAPITAL}[^\W\d_]+(?:['’-](?!s\b)[^\W\d_]+)*"
_PARTICLE = "(?:de|da|del|della|di|van|von|der|den|bin|al|la|le)"
FULL_NAME = re.compile(
    rf"{_CAPITAL}(?<![\w@'’-].)(?:{_WORD[len(_CAPITAL) :]}|\.)(?: (?:{_PARTICLE} ){{0,2}}(?:{_WORD}|{_CAPITAL}\.))+(?![\w@])"
)
_SIGNAL = re.compile(rf"[@\d]|{TITLES}|{'|'.join(GENDER)}")
_ALONE, _LETTERS = re.compile(rf"\b{_WORD}"), re.compile(r"[^\W\d_]+")
_NAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:['’-](?!s\b)[^\W\d_]+)*"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ENTITY = re.compile(
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    rf"|(?P<ip>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))"
    r"|(?P<phone>(?:\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<!\d)\d{3}[.-]\d{3}[.-]\d{4}(?!\d)|(?<!\d)(?<!\d[ -])\d{3} \d{3}[ -]\d{4}(?![ -]?\d)"
    r"|\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\.?\d))"
    r"|(?P<ssn>(?<!\d)\d{3}-\d{2}-\d{4}(?!\d))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))"
    rf"|\b(?:(?:{TITLES})\.? )?(?P<given>{'|'.join(GENDER)}) (?P<surname>{_NAME})"
    rf"|\b(?:{TITLES})\.? (?P<titled>{_NAME})"
)


def _value(kind: str, text: str) -> str:
    """What makes two mentions the same: digits of a number, letters regardless of case."""
    return re.sub(r"\D", "", text) if kind in ("phone", "ssn", "card") else text.lower()


def _persons(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Given names and surnames of persons who are named in full."""
    for found in FULL_NAME.finditer(text):
        words = [(found.start() + m.start(), m[0]) for m in _ALONE.finditer(found[0])]
        ordinary = [w.lower() in ORDINARY or (w.isupper() and len(w) < 4) for _, w in words]
        while words and ordinary[0]:
            del words[0], ordinary[0]
        while words and ordinary[-1]:
            del words[-1], ordinary[-1]
        initial = bool(words) and re.search(rf"{_CAPITAL}\. $", text[found.start() : words[0][0]])
        if any(ordinary) or not 2 - bool(initial) <= len(words) <= 4 or len({w for _, w in words}) < len(words):
            continue
        for i, (start, word) in enumerate(words):
            kind = "surname" if i == len(words) - 1 else GENDER.get(word.capitalize(), "given")
            yield start, start + len(word), kind, word.lower()


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of every entity of a text, in order."""
    persons = list(_persons(text))
    covered = {start for start, *_ in persons}
    others = []
    for found in ENTITY.finditer(text) if _SIGNAL.search(text) else ():
        for group, part in found.groupdict().items():
            if part is not None and found.start(group) not in covered:
                kind = {"given": GENDER.get(part, ""), "titled": "surname"}.get(group, group)
                others.append((*found.span(group), kind, _value(kind, part)))
    done, end = [], 0
    for mention in sorted(persons + others):
        if mention[0] >= end:
            done.append(mention)
            end = mention[1]
    names: dict[str, str] = {}
    for _, _, kind, value in done:
        if kind in ("given", "surname", "female", "male"):
            names.setdefault(value, kind)
    return sorted(done + list(_alone(text, done, names))) if names else done


def _alone(text: str, done: list[tuple[int, int, str, str]], names: dict[str, str]) -> Iterator[tuple[int, int, str, str]]:
    """Capitalised mentions of known names between the entities that are found already."""
    begin = 0
    for stop, after in [m[:2] for m in done] + [(len(text), 0)]:
        for word in _ALONE.finditer(text, begin, stop):
            whole = word[0].lower() in names
            for part in [word] if whole else _LETTERS.finditer(text, *word.span()):
                value = part[0].lower()
                if value in names and part[0][0].isupper():
                    yield *part.span(), names[value], value
        begin = after


def _check_digit(digits: str) -> int:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def draw(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """A surrogate for a value; later attempts draw from larger sets."""

    def stream(of: str, turn: int) -> Iterator[int]:
        block = 0
        while True:
            yield from hmac.digest(secret, f"{kind}\0{of}\0{turn}\0{block}".encode(), hashlib.sha256)
            block += 1

    def like(text: str, turn: int) -> str:
        dice = stream(text, turn)
        letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
        return "".join(
            digits[next(dice) % 10] if c.isdigit() else letters[next(dice) % 26] if c.isalpha() else c for c in text
        )

    dice = stream(value, attempt)
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{like(name + 'x' * (attempt // 3), attempt)}@{like(host, 0)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + next(dice) % 254) for _ in range(4))
    if kind in ("phone", "ssn", "card"):
        drawn = value[0] + "".join(str(next(dice) % 10) for _ in value[1:])
        if kind != "card":
            return drawn
        off = (int(value[-1]) - _check_digit(value[:-1])) % 10
        return drawn[:-1] + str((_check_digit(drawn[:-1]) + off) % 10)
    script = "cyrillic" if re.search("[а-яё]", value) else "latin"
    if kind in ("surname", "given"):
        parts, least = SYLLABLES[script].split(), 3 if kind == "surname" else 2
        return "".join(parts[next(dice) % len(parts)] for _ in range(least + attempt // 3)).capitalize()
    names = GIVEN[script, kind].split()
    return "-".join(names[next(dice) % len(names)] for _ in range(1 + attempt // 3))


def _lay_out(kind: str, mention: str, surrogate: str) -> str:
    """Give a surrogate the punctuation or the case of the mention that it replaces."""
    if kind in ("phone", "ssn", "card"):
        digits = iter(surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    return surrogate.upper() if mention.isupper() and len(mention) > 1 else surrogate


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Add ``surrogate`` to distinct ``kind`` and ``value``, unlike all others and all values."""
    waiting = entities = materialize(entities)
    values = entities.select("kind", F.col("value").alias("surrogate"))
    settled, attempt = None, 0
    while True:

        def propose(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds, found = (c.to_pylist() for c in batch.columns)
                drawn = [draw(secret, k, v, attempt) for k, v in zip(kinds, found, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], ["kind", "value", "surrogate"])

        drawn = waiting.mapInArrow(propose, "kind string, value string, surrogate string")
        taken = values if settled is None else values.union(settled.select("kind", F.lower("surrogate")))
        free = drawn.withColumn("name", F.lower("surrogate")).join(
            taken.withColumnRenamed("surrogate", "name"), ["kind", "name"], "left_anti"
        )
        won = free.groupBy("kind", "name").agg(F.min(F.struct("value", "surrogate")).alias("won"))
        won = won.select("kind", "won.value", "won.surrogate")
        settled = materialize(won if settled is None else settled.union(won))
        waiting = materialize(entities.join(settled, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_entities(df: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` with surrogates, and ``n_replaced``, for every input row.

    Texts without entities stay as they are, null ones too.  Keys may repeat or be null.
    """
    texts = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    texts = texts.select("*", F.xxhash64("key").alias("k1"), F.xxhash64("text").alias("k2"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2 = batch.column("k1").to_pylist(), batch.column("k2").to_pylist()
            rows = [
                (k1[i], k2[i], kind, value)
                for i, body in enumerate(batch.column("text"))
                for kind, value in sorted({m[2:] for m in mentions(body.as_py() or "")})
            ]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["k1", "k2", "kind", "value"]
            )

    found = materialize(texts.select("k1", "k2", "text").mapInArrow(find, "k1 long, k2 long, kind string, value string"))
    surrogates = assign_surrogates(found.select("kind", "value").distinct(), secret)
    named = found.join(surrogates, ["kind", "value"]).groupBy("k1", "k2")
    named = named.agg(F.collect_set(F.struct("kind", "value", "surrogate")).alias("names"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, counts = [], []
            for body, names in zip(batch.column("text"), batch.column("names"), strict=True):
                body, pieces, end = body.as_py(), [], 0
                names = {(n["kind"], n["value"]): n["surrogate"] for n in names.as_py() or ()}
                for start, stop, kind, value in mentions(body) if names else ():
                    pieces += [body[end:start], _lay_out(kind, body[start:stop], names[kind, value])]
                    end = stop
                bodies.append("".join([*pieces, body[end:]]) if pieces else body)
                counts.append(len(pieces) // 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(bodies, pa.string()), pa.array(counts, pa.int64())],
                ["key", "text", "n_replaced"],
            )

    kind = texts.schema["key"].dataType.simpleString()
    done = texts.join(named, ["k1", "k2"], "left").select("key", "text", "names")
    done = done.mapInArrow(replace, f"key {kind}, text string, n_replaced long")
    return done.select(F.col("key").alias(key), F.col("text").alias(text), "n_replaced")


def document_surrogates(spark: SparkSession, data_dir: str, secret: str = "change me") -> DataFrame:
    """Every document with its personal data replaced.

    Whoever knows ``secret`` can test guesses about what a surrogate stands for, so
    a corpus that is given away needs a secret of its own.
    """
    return replace_entities(read_documents(spark, data_dir), secret.encode())
