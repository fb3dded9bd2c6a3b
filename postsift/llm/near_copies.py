"""Near copies: documents whose sets of word shingles have at least a given Jaccard similarity.

Sets that similar differ in few shingles.  Every shingle belongs to one of several
segments by its hash; if there are more segments than differences, some segment is
the same in both sets, and its hash is a signature that both have.  A segment for which
the signatures after the deletion of any one shingle are listed too still matches with
one difference.  It counts for two, so there may be half as many segments, which hold
twice as many shingles: texts that only share a passage then rarely have one in common.
Segments without shingles say nothing, so there is something to spare: only a set with
more of them than that has signatures for them too.

Texts that share a signature are possible copies and are gathered into groups, in
which the sets themselves are compared.  Large groups are first told apart by their
rarest shingles.  Where signatures would outnumber the shingles themselves, as they do
when linked sets may differ in much, all texts are told apart by their rarest shingles
at once.  A group that is still too large for one task is split around one of its
members.  None of this loses a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.components import connected_components
from postsift.llm.exchange import among, lists, received, send
from postsift.llm.tables import read_documents, small_side
from postsift.llm.words import hash_runs, hashed_words, mix, slices
from postsift.session import materialize

# Shingles in a group that one task compares.
GROUP_SHINGLES = 6_000_000
# Signatures compared in one bucket.  Near copies share many signatures and are found
# once per bucket, so large buckets name each pair fewer times.
BUCKET_SIGNATURES = 4_000_000
# What segments are chosen for: so many other texts share passages with a text, with
# this Jaccard similarity.
RELATED_TEXTS = 10
RELATED_SIMILARITY = 0.25
# Work of comparing a shingle as a share of that of making and sending a signature.
COMPARED = 0.1
# The last bit of a signature tells whether a shingle was deleted for it.
ODD = np.uint64(1)
EVEN = ~ODD
# Text of a batch whose shingles are held at once.
PART_BYTES = 4 << 20


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that a part has little text unless a single text is long."""
    for batch in batches:
        for first, texts in slices(batch.column("text"), PART_BYTES):
            yield batch.slice(first, len(texts))


def may_repeat(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once; true for a few others too, as it is a quick sieve."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    sieve = np.zeros(1 << 22, bool)
    sieve[twice >> np.uint64(42)] = True
    return sieve[values >> np.uint64(42)]


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``shingle`` words of all texts, and the first of each text (one more than texts)."""
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for _, part in slices(texts):
        words, first = hashed_words(part, lower=True)
        row = np.repeat(np.arange(len(part)), np.diff(first))
        found = [hash_runs(words, shingle)]
        rows = [row[: len(found[0])]]
        inside = rows[0] == row[shingle - 1 :][: len(rows[0])]
        found[0], rows[0] = found[0][inside], rows[0][inside]
        for length in range(1, shingle):  # a shorter text is one shingle
            short = np.flatnonzero(np.diff(first) == length)
            found.append(hash_runs(words, length)[first[short]] if len(short) else hash_runs(words[:0], 1))
            rows.append(short)
        found, row = np.concatenate(found), np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        found, row = found[order], row[order]
        new = np.ones(len(found), bool)
        at = np.flatnonzero(may_repeat(mix(found + mix(row.astype(np.uint64)))))
        at = at[np.lexsort((found[at], row[at]))]
        new[at[1:][(found[at[1:]] == found[at[:-1]]) & (row[at[1:]] == row[at[:-1]])]] = False
        hashes.append(found[new])
        sizes.append(np.bincount(row[new], minlength=len(part)))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes) if sizes else [])]).astype(int)


def as_ratio(similarity: float) -> tuple[int, int]:
    """The similarity as a fraction of whole numbers, as it is written.

    With intersection I and union U, I / U >= s / t is (t - s) (I + U) >= (t + s) (U - I):
    the sizes of both sets together against the number of their differences.
    """
    return Fraction(str(similarity)).as_integer_ratio()


def band_edges(largest: int, alike: tuple[int, int]) -> np.ndarray:
    """Least set size of each band; linked sets are in the same band or in neighbouring ones."""
    s, t = alike
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * t // s + 1)
    return np.array(edges + [edges[-1] * t // s + 1])


def allot_segments(least: int, most: int, texts: int, alike: tuple[int, int]) -> tuple[int, int, int]:
    """Segments for pairs of sets of ``least`` to ``most`` shingles, how many get deletions, and what is to spare.

    A segment counts once, or twice if deletions are listed for it; together they count
    more than the differences that linked sets may have, by what is to spare.  The choice
    is the cheapest one: signatures of all texts, and the shingles of pairs that are
    compared in vain, because they share passages or have too many weak segments.
    """
    s, t = alike
    differences = 2 * most * (t - s) // (t + s)

    def cost(segments: int, spare: int) -> float:
        doubled = differences + 1 + spare - segments
        held = least / segments
        signed = texts * (segments + most * doubled / segments)
        weak = segments * math.exp(-held) * (1 + held * doubled / segments)
        many = spare // 2 + 1 if doubled else spare + 1
        chance = 1.0 if many <= weak else math.exp(many - weak + many * math.log(weak / many))
        apart = 2 * held * (1 - RELATED_SIMILARITY) / (1 + RELATED_SIMILARITY)
        related = RELATED_TEXTS * math.exp(-apart) * (segments + doubled * apart)
        # Groups stay small while a text is tied to less than one other in vain.
        in_vain = related / max(1 - related, 1 / max(texts, 1))
        return signed + texts * most * (COMPARED * in_vain + (texts - 1) / 2 * chance**2)

    options = []
    for spare in {0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64}:
        total = differences + 1 + spare
        fewest = (total + 1) // 2
        options += [(fewest + (total - fewest) * part // 8, spare) for part in range(9)]
    segments, spare = min(options, key=lambda option: (cost(*option), option))
    return segments, differences + 1 + spare - segments, spare


def signatures(
    hashes: np.ndarray, first: np.ndarray, edges: np.ndarray, allotted: np.ndarray, alike: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets and the set that each is of; those of deletions are odd numbers, the others even.

    ``allotted`` has what ``allot_segments`` chose for each band.  A set takes part in
    its own band and, if it is large enough for a link, in the next one.  A segment is
    weak if its signature may be that of no shingles: such signatures are only listed
    for sets with more weak segments than there are to spare.
    """
    s, t = alike
    sizes = np.diff(first)
    own = np.searchsorted(edges, sizes, side="right") - 1
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        band = np.maximum(own + step, 0)
        takes = (sizes > 0) & ((step == 0) | (t * sizes >= s * edges[band]))
        segments = np.where(takes, allotted[band, 0], 0)
        base = np.concatenate([[0], np.cumsum(segments)])
        row = np.repeat(np.arange(len(sizes)), sizes)
        used = takes[row]
        value, row = hashes[used], row[used]
        segment = (mix(value) % np.maximum(segments[row], 1).astype(np.uint64)).astype(np.int64)
        at = base[row] + segment
        low = np.bincount(at, weights=(value & np.uint64(0xFFFFFFFF)).astype(float), minlength=base[-1])
        high = np.bincount(at, weights=(value >> np.uint64(32)).astype(float), minlength=base[-1])
        total = (high.astype(np.uint64) << np.uint64(32)) + low.astype(np.uint64)
        owner = np.repeat(np.arange(len(sizes)), segments)
        number = np.arange(base[-1]) - base[owner]
        name = mix((band[owner] * (1 << 32) + number).astype(np.uint64))
        held = np.bincount(at, minlength=base[-1])
        doubled = number < allotted[band[owner], 1]
        weak = np.where(held == 0, 1 + doubled, (held == 1) & doubled)
        many_weak = np.bincount(owner, weights=weak, minlength=len(sizes)) > allotted[band, 2]
        told = (held > 0) | many_weak[owner]
        shorter = doubled[at] & ((held[at] > 1) | many_weak[row])
        at, value, row = at[shorter], value[shorter], row[shorter]
        found += [mix(total + name)[told] & EVEN, mix(total[at] - value + name[at]) | ODD]
        owners += [owner[told], row]
    return np.concatenate(found), np.concatenate(owners)


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
    return a[new], b[new]


def tie_first(marks: np.ndarray, keys: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Distinct pairs that tie the sets of each signature to its first one, and the signatures and keys left over.

    Two sets that both get a signature by a deletion are no possible copies by that
    alone, so only a signature that some set has without one ties others to that set.
    If there is none yet, all sets are left over; one that is tied to another set by
    some other signature is left over under that one's key, which stands for both.
    """
    shared = may_repeat(marks | ODD)
    alone = marks[~shared], keys[~shared]
    order = np.lexsort((keys[shared], marks[shared]))
    marks, keys = marks[shared][order], keys[shared][order]
    new = np.append(True, (marks[1:] | ODD) != (marks[:-1] | ODD))[: len(marks)]
    start = np.flatnonzero(new)[np.cumsum(new) - 1] if len(marks) else np.zeros(0, np.int64)
    whole, first = (marks[start] & ODD) == 0, keys[start]
    other = whole & (keys != first)
    pairs = _distinct(keys[other], first[other])
    open_marks, open_keys = marks[~whole], keys[~whole]
    tied, at = np.unique(pairs[0], return_index=True)
    known, place = among(open_keys, tied)
    open_keys[known] = pairs[1][at[place[known]]]
    open_marks, open_keys = _distinct(open_marks, open_keys)
    new &= whole
    return (
        pairs,
        np.concatenate([alone[0], marks[new], open_marks]),
        np.concatenate([alone[1], keys[new], open_keys]),
    )


@dataclass
class Plan:
    """Size bands and the segments allotted to each, with about how many signatures and shingles all texts have."""

    edges: np.ndarray
    allotted: np.ndarray
    signatures: float
    shingles: float


def plan_segments(texts: DataFrame, shingle: int, alike: tuple[int, int]) -> Plan:
    """Choose segments for the texts by how many there are of each size."""
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    n_shingles = F.greatest(n_words - (shingle - 1), F.lit(1))
    # Sizes in steps of about a tenth serve to estimate how many texts are in a band.
    step = F.round(F.log(n_shingles) * 10).cast("int")
    counts = {math.exp(r["step"] / 10): r["count"] for r in texts.groupBy(step.alias("step")).count().collect()}
    edges = band_edges(int(max(counts, default=1) * 1.1) + 1, alike)
    # The band before takes part with those of its sets that are large enough.
    least = [max(1, int(a) * alike[0] // alike[1]) for a in edges]
    near = [sum(n for size, n in counts.items() if a * 0.9 <= size <= b) for a, b in zip(least, edges[1:], strict=False)]
    allotted = [allot_segments(a, int(b) - 1, n, alike) for a, b, n in zip(least, edges[1:], near, strict=False)]
    signed = sum(n * (m + d * b / m) for n, (m, d, _), b in zip(near, allotted, edges[1:], strict=False))
    return Plan(edges, np.array([*allotted, (1, 0, 0)]), signed, sum(size * n for size, n in counts.items()))


def deal(numbers: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Send 64-bit numbers with their owners to buckets, a row for each.

    The upper bits choose the bucket; inside it the other 40 tell numbers apart but for
    a few, and what is tied by mistake is compared later on.
    """
    bucket = ((numbers >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    low, high = numbers.astype(np.uint32).view(np.int32), (numbers >> np.uint64(32)).astype(np.uint8).view(np.int8)
    used, columns = send(bucket, buckets, low, high, owners)
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *columns], ["bucket", "low", "high", "keys"])


DEALT = "bucket int, low array<int>, high array<tinyint>, keys array<long>"


def possible_links(texts: DataFrame, shingle: int, alike: tuple[int, int], plan: Plan) -> DataFrame:
    """Pairs ``a``, ``b`` of keys that connect all texts with a common signature.

    Within a batch, texts with a common signature are tied to the first of them and
    only that one is passed on, so a signature of very many texts stays small.
    """
    edges, allotted = plan.edges, plan.allotted
    buckets = math.ceil(plan.signatures / BUCKET_SIGNATURES) or 1

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            keys = batch.column("key").to_numpy()
            found, owner = signatures(*shingle_sets(batch.column("text"), shingle), edges, allotted, alike)
            tied, marks, keys = tie_first(found, keys[owner])
            pair = mix(mix(tied[0].astype(np.uint64)) + tied[1].astype(np.uint64)) & EVEN
            marks = np.concatenate([marks, pair, pair])
            keys = np.concatenate([keys, tied[0], tied[1]])
            yield deal(marks, keys, buckets)

    def tie(table: pa.Table) -> pa.Table:
        low, high, keys = received(table, "low", "high", "keys")
        low = low.astype(np.int32).view(np.uint32).astype(np.uint64)
        marks = (high.astype(np.int8).view(np.uint8).astype(np.uint64) << np.uint64(56)) | ((low & EVEN) << np.uint64(24))
        pairs, _, _ = tie_first(marks | (low & ODD), keys)
        return pa.Table.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    marked = texts.mapInArrow(mark, DEALT)
    return marked.groupBy("bucket").applyInArrow(tie, "a long, b long")


def _compare(table: pa.Table, alike: tuple[int, int]) -> pa.Table:
    """Links that connect the linked sets of one group: every set with the first one of its component.

    ``tokens`` are sets, or their differences from one and the same set; ``n`` is the
    size of the whole set either way.
    """
    s, t = alike
    table = table.sort_by("key")
    keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    (tokens,) = received(table, "tokens")
    _, tokens = np.unique(tokens, return_inverse=True)
    own = np.concatenate([c.value_lengths().to_numpy() for c in table.column("tokens").chunks])
    first = np.concatenate([[0], np.cumsum(own)])
    has = np.zeros(len(tokens) + 1, bool)
    left, component = np.arange(len(keys)), np.full(len(keys), -1)
    flat, begins = tokens, first
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting = [int(left[0])]
            component[left[0]] = left[0]
        now = waiting.pop()
        mine = tokens[first[now] : first[now + 1]]
        has[mine] = True
        shared = np.concatenate([[0], np.cumsum(has[flat])])
        shared = shared[begins[1:]] - shared[begins[:-1]]
        has[mine] = False
        linked = (component[left] < 0) & (
            (t + s) * (own[now] + own[left] - 2 * shared) <= (t - s) * (n[now] + n[left])
        )
        component[left[linked]] = component[now]
        waiting += left[linked].tolist()
        stay = component[left] < 0
        if not stay.all():
            flat = flat[np.repeat(stay, np.diff(begins))]
            left = left[stay]
            begins = np.concatenate([[0], np.cumsum(own[left])])
    tied = component != np.arange(len(keys))
    return pa.Table.from_arrays([pa.array(keys[tied]), pa.array(keys[component[tied]])], ["a", "b"])


def _split(groups: DataFrame, alike: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Links of each group's members with one of them, and smaller groups for the links still unknown.

    Members are described by their differences D from the chosen one.  Two members
    that have no difference in common can only be linked if both are linked with the
    chosen one, which then connects them.  All other pairs with a member that is not
    linked with it have more than s / (t + s) of the other one's D in common, for a
    similarity of s / t, so they meet in a group for one of the shingles in D; a linked
    member need not be in all of those.
    """
    s, t = alike
    chosen = groups.groupBy("group").agg(F.min(F.struct(F.xxhash64("key"), "key")).getField("key").alias("key"))
    middle = materialize(
        groups.join(chosen, ["group", "key"]).select(
            "group", F.col("key").alias("c_key"), F.col("n").alias("c_n"), F.col("tokens").alias("c_tokens")
        )
    )
    apart = F.sort_array(
        F.concat(F.array_except("tokens", "c_tokens"), F.array_except("c_tokens", "tokens"))
    )
    compared = materialize(
        groups.join(middle, "group")
        .withColumn("tokens", apart)
        .withColumn("linked", (t + s) * F.size("tokens") <= (t - s) * (F.col("n") + F.col("c_n")))
        .select("group", "key", "n", "tokens", "linked", "c_key")
    )
    links = compared.where("linked AND key <> c_key").select(F.col("key").alias("a"), F.col("c_key").alias("b"))
    size = F.size("tokens")
    met = F.when(F.col("linked"), F.slice("tokens", 1, size - F.floor(size * s / (t + s)).cast("int"))).otherwise(
        F.col("tokens")
    )
    smaller = compared.select(F.col("group").alias("whole"), "key", "linked", F.explode(met).alias("token")).select(
        "whole", "key", "linked", F.xxhash64("whole", "token").alias("group")
    )
    open_groups = smaller.groupBy("group").agg(F.count("*").alias("members"), F.min("linked").alias("all_linked"))
    open_groups = open_groups.where("members > 1 AND NOT all_linked").select("group")
    # Only keys are dealt to the smaller groups; the sets follow for those that stay open.
    members = smaller.join(open_groups, "group").select("whole", "group", "key")
    sets = compared.select(F.col("group").alias("whole"), "key", "n", "tokens")
    return links, materialize(members.join(sets, ["whole", "key"]).select("group", "key", "n", "tokens"))


def link_groups(
    groups: DataFrame, sizes: DataFrame, alike: tuple[int, int], most: int = GROUP_SHINGLES
) -> DataFrame:
    """Pairs ``a``, ``b`` that connect exactly the linked members of each group (group, key, n, tokens).

    ``sizes`` has the ``shingles`` and ``members`` of each group.  The sets are
    stored only if some group is too large for one task.
    """

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, alike)

    links = None
    while True:
        large = materialize(sizes.where((F.col("shingles") > most) & (F.col("members") > 2)).select("group"))
        any_large = not large.isEmpty()
        groups = materialize(groups) if any_large and links is None else groups
        small = groups.join(large, "group", "left_anti") if any_large else groups
        found = small.groupBy("group").applyInArrow(compare, "a long, b long")
        links = found if links is None else links.union(found)
        if not any_large:
            return links
        more, groups = _split(groups.join(large, "group"), alike)
        links = links.union(more)
        sizes = groups.groupBy("group").agg(F.sum(F.size("tokens")).alias("shingles"), F.count("*").alias("members"))


def list_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """The set of each text: ``group``, ``key``, its size ``n`` and its ``tokens``."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("key"), pa.array(np.diff(first)), lists(first, hashes.view(np.int64))],
                ["group", "key", "n", "tokens"],
            )

    return texts.select("group", "key", "text").mapInArrow(list_shingles, "group long, key long, n long, tokens array<long>")


def digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each set's hashes: equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def deal_shingles(texts: pa.Array, shingle: int, buckets: int) -> pa.RecordBatch:
    """Send every shingle of the texts to its bucket with the digest of its set; equal sets are sent once."""
    hashes, first = shingle_sets(texts, shingle)
    sets = digests(hashes, first)
    once = np.zeros(len(sets), bool)
    once[np.unique(sets, return_index=True)[1]] = True
    used = np.repeat(once, np.diff(first))
    return deal(hashes[used], np.repeat(sets, np.diff(first))[used], buckets)


def rank_shared(table: pa.Table, homes: int) -> pa.Table:
    """Number those shingles of a bucket that several sets have, the rarest lowest, and send them to their sets.

    Every set has one of ``homes``, where its numbers from all buckets meet.
    """
    low, high, sets = received(table, "low", "high", "keys")
    tokens = low.astype(np.int32).view(np.uint32).astype(np.uint64)
    tokens |= high.astype(np.int8).view(np.uint8).astype(np.uint64) << np.uint64(32)
    tokens = mix(tokens + (np.uint64(table.column("bucket")[0].as_py()) << np.uint64(40)))
    shared = may_repeat(tokens)
    tokens, sets = _distinct(tokens[shared], sets[shared])  # equal sets of other batches count once
    _, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
    count = count[place]
    # The upper bits have the count in steps of about a tenth, the others tell shingles apart.
    ranks = (np.log2(count) * 8).astype(np.int64) << 55 | (tokens >> np.uint64(9)).astype(np.int64)
    ranks, sets = ranks[count > 1], sets[count > 1]
    home = (mix(sets.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
    used, columns = send(home, homes, sets, ranks)
    return pa.Table.from_arrays([pa.array(used.astype(np.int32)), *columns], ["home", "sets", "ranks"])


def gather_ranks(table: pa.Table) -> pa.Table:
    """One row for each set of a home: its digest and the numbers of its shared shingles, the rarest first."""
    sets, ranks = received(table, "sets", "ranks")
    order = np.lexsort((ranks, sets))
    owners, begins = np.unique(sets[order], return_index=True)
    return pa.Table.from_arrays([pa.array(owners), lists(np.append(begins, len(sets)), ranks[order])], ["d1", "ranks"])


def rare_links(texts: DataFrame, classes: DataFrame, shingle: int, alike: tuple[int, int]) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the first texts of all ``classes`` with a common shingle among their rarest.

    Linked sets differ in so few shingles that the rarest ones of both, one more than a
    linked set may lack, have one in common.  Passages of many texts are not rare.
    Shingles are sent once, and only those that several sets have come back.
    """
    s, t = alike
    buckets = math.ceil((classes.agg(F.sum("n")).first()[0] or 0) / BUCKET_SIGNATURES) or 1

    def send_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield deal_shingles(batch.column("text"), shingle, buckets)

    def rank(table: pa.Table) -> pa.Table:
        return rank_shared(table, buckets)

    dealt = texts.select("text").mapInArrow(send_sets, DEALT)
    ranked = dealt.groupBy("bucket").applyInArrow(rank, "home int, sets array<long>, ranks array<long>")
    ranked = ranked.groupBy("home").applyInArrow(gather_ranks, "d1 long, ranks array<long>").join(classes, "d1")
    # Shingles that no other set has come first and take up a part of the rarest.  One more
    # is taken in case two shingles of a set were taken for the same.
    room = F.size("ranks") + 2 - F.ceil(F.col("n") * s / t - 1e-6).cast("int")
    rare = ranked.where(room > 0).select(F.col("first").alias("a"), F.explode(F.slice("ranks", 1, room)).alias("rank"))
    rare = materialize(rare)
    return rare.join(rare.groupBy("rank").agg(F.min("a").alias("b")), "rank").select("a", "b")


def possible_groups(texts: DataFrame, classes: DataFrame, shingle: int, alike: tuple[int, int], most: int) -> DataFrame:
    """Groups that hold all links: ``node``, ``component`` and ``n`` of the first text of each class.

    Long texts have many segments and share one by chance if they share passages.
    Groups that grow large by that are told apart by their rarest shingles.
    """
    members = classes.select(F.col("first").alias("node"), "n")
    plan = plan_segments(texts, shingle, alike)
    if plan.signatures > plan.shingles:
        found = connected_components(rare_links(texts, classes, shingle, alike))
        return materialize(members.join(found, "node").select("node", "component", "n"))
    found = connected_components(possible_links(texts, shingle, alike, plan))
    groups = materialize(members.join(found, "node").select("node", "component", "n"))
    sizes = groups.groupBy("component").agg(F.sum("n").alias("shingles"), F.count("*").alias("members"))
    large = materialize(sizes.where((F.col("shingles") > most) & (F.col("members") > 2)).select("component"))
    if large.isEmpty():
        return groups
    inside = materialize(groups.join(large, "component").select("node", "n"))
    nodes = inside.select(F.col("node").alias("first"))
    found = connected_components(rare_links(texts, classes.join(nodes, "first", "left_semi"), shingle, alike))
    finer = inside.join(found, "node").select("node", "component", "n")
    return materialize(groups.join(large, "component", "left_anti").select("node", "component", "n").union(finer))


def near_copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    most: int = GROUP_SHINGLES,
    shingle: int = 3,
    similarity: float = 0.9,
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component``: the smallest key reachable by links, itself included.

    Two documents are linked if their sets of runs of ``shingle`` words have a Jaccard
    similarity of at least ``similarity``, which is above 0 and at most 1.
    Keys are whole numbers; rows with a null key, and texts that are null or have no
    words, are linked with nothing.  Rows with the same key count as one document
    for links, and each gives one row.  A-Z count as lower case.
    """
    alike = as_ratio(similarity)
    texts = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            sums = [pa.array(digests(x, first)) for x in (hashes, mix(hashes))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(first)), *sums], ["key", "n", "d1", "d2"])

    sets = materialize(texts.mapInArrow(describe, "key long, n long, d1 long, d2 long"))
    usable = sets.where("key IS NOT NULL AND n > 0")
    classes = materialize(usable.groupBy("d1", "d2").agg(F.min("key").alias("first"), F.min("n").alias("n")))
    known = texts.where("key IS NOT NULL AND text IS NOT NULL")
    members = possible_groups(known, classes, shingle, alike, most)
    sizes = members.groupBy(F.col("component").alias("group")).agg(
        F.sum("n").alias("shingles"), F.count("*").alias("members")
    )

    gathered = known.join(small_side(members), F.col("key") == F.col("node")).select(F.col("component").alias("group"), "key", "text")
    gathered = list_sets(gathered, shingle)
    linked = connected_components(link_groups(gathered, sizes, alike, most))
    # Stored, so that Spark can split the rows of a text with very many copies in the join.
    named = materialize(
        classes.join(linked, F.col("first") == F.col("node"), "left").select(
            "d1", "d2", "first", F.coalesce("component", "first").alias("component")
        )
    )
    own = F.col("key").isNotNull() & (F.col("n") > 0)
    return (
        sets.join(named, ["d1", "d2"], "left")
        .select("key", F.col("n").alias("n_shingles"), F.when(own, F.col("component")).otherwise(F.col("key")).alias("component"))
        .withColumnRenamed("key", key)
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near copies that it is in."""
    found = near_copies(read_documents(spark, data_dir), shingle=3, similarity=0.9)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def keep_first_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, similarity: float = 0.9
) -> DataFrame:
    """The documents but for those that have a near copy with a smaller key, with their own columns.

    Of rows with the same key and the same text one stays.  Rows with a null key are
    compared like all others and come after those with a key.  Texts without words, or
    null, are copies of nothing but a repeated row.
    """
    # A null key is replaced by a number made from the text, above all usual keys.
    above = F.xxhash64(F.col(f"`{text}`")).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(f"`{key}`").cast("long"), above).alias("key"),
        F.col(f"`{text}`").alias("text"),
    )
    found = materialize(near_copies(rows, "key", "text", shingle=shingle, similarity=similarity))
    kept = rows.join(found.where("key <> component").select("key").distinct(), "key", "left_anti")
    repeated = found.where("key = component").groupBy("key").count().where("count > 1").select("key")
    repeated = materialize(repeated)
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key", "text"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(once)
    return kept.select("row.*")
