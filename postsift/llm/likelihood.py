"""Likelihood of documents under a subword model learned from the corpus.

The vocabulary is that of an existing SentencePiece model.  Its ranks give the
first scores; expectation-maximisation over the words of the training texts then
fits them.  A text's probability is that of its words, each summed over all its
segmentations, and of an end.  A smoothed count of whole words is given beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.exchange import among, lists, part_count, received, send, senders
from postsift.llm.lattice import Lattice
from postsift.llm.tables import read_documents, tokenizer_model, words_of
from postsift.llm.words import cut_words, hash_spans, slices, utf8_column
from postsift.session import materialize

BLANK = "▁"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PASSES = 2
# Added to the count of every word, and of one unseen word.
SMOOTHING = 0.1
_WORDS_AT_ONCE = 50_000


@dataclass(frozen=True)
class SubwordModel:
    """Pieces as bytes, a blank standing before a word; the natural logarithm of their shares, and the end's."""

    pieces: list[bytes]
    scores: np.ndarray
    end: float


def read_pieces(model_path: str) -> SubwordModel:
    """The vocabulary of a SentencePiece model, with shares that fall with the rank (Zipf's law)."""
    processor = sentencepiece.SentencePieceProcessor(model_file=str(Path(model_path)))
    ids = range(processor.get_piece_size())
    special = (processor.is_control, processor.is_byte, processor.is_unknown)
    texts = (processor.id_to_piece(i) for i in ids if not any(kind(i) for kind in special))
    pieces = [t.replace(BLANK, " ").encode() for t in texts if BLANK not in t[1:]]
    known = set(pieces)
    pieces += [bytes([b]) for b in range(256) if bytes([b]) not in known]
    shares = 1 / (10.0 + np.arange(len(pieces)))
    scores = np.log(shares / shares.sum())
    return SubwordModel(pieces, scores, float(scores[0]))


def _batches(words: list[bytes]) -> Iterator[slice]:
    return (slice(i, i + _WORDS_AT_ONCE) for i in range(0, len(words), _WORDS_AT_ONCE))


def fit_pieces(model: SubwordModel, words: DataFrame, texts: int, passes: int = PASSES) -> SubwordModel:
    """Fit the scores to ``words`` (word, n), the words of ``texts`` training texts."""
    lattice = Lattice(model.pieces)
    for _ in range(passes):
        scores = model.scores

        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(scores))
            for batch in batches:
                found = [b" " + w for w in batch.column("word").cast(pa.binary()).to_pylist()]
                counts = batch.column("n").to_numpy()
                for part in _batches(found):
                    total += lattice.expected_counts(found[part], counts[part], scores)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        expected = words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = np.full(len(scores), 0.01)
        for row in expected.collect():  # one row per piece of the vocabulary at most
            counts[row["piece"]] += row["n"]
        total = counts.sum() + texts + 0.01
        model = SubwordModel(model.pieces, np.log(counts / total), float(np.log((texts + 0.01) / total)))
    return model


class _Words:
    """The distinct words of one part, and which of them each document has."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()
        text = self.table.column("text")
        hashes, spans, rows = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
        for first, column in slices(text.chunk(0)) if text.num_chunks else ():
            data, offsets = utf8_column(column)
            starts, ends, begins = cut_words(data, offsets)
            found = hash_spans(data, starts, ends).view(np.int64)
            hashes.append(found)
            rows.append(first + np.repeat(np.arange(len(column)), np.diff(begins)))
            spans.append((data, starts, ends))
        every = np.concatenate(hashes)
        self.row = np.concatenate(rows)
        self.hashes, where, self.word = np.unique(every, return_index=True, return_inverse=True)
        self._where, self._spans = where, spans

    def texts(self) -> list[bytes]:
        """The distinct words in the order of their hashes, each behind a blank."""
        found = [b""] * len(self._where)
        first = 0
        for data, starts, ends in self._spans:
            raw = data.tobytes()
            here = np.flatnonzero((self._where >= first) & (self._where < first + len(starts)))
            own = self._where[here] - first
            for i, a, b in zip(here.tolist(), starts[own].tolist(), ends[own].tolist(), strict=True):
                found[i] = b" " + raw[a:b]
            first += len(starts)
        return found


def score_texts(
    df: DataFrame, training: Column, model_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns ``key``, ``training``, ``n_tokens`` (words and an end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (smoothed counts of
    words) and ``score`` (subwords).  A-Z count as lower case.  Null texts count as
    empty and consist of an end; every input row gives one row.
    """
    lowered = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), UPPER, UPPER.lower())
    texts = df.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(training, F.lit(False)).alias("training"), lowered.alias("text")
    )
    learned = texts.where("training")
    words = materialize(
        learned.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    )
    n_texts = learned.count()
    seen = words.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, kinds = seen["n"] + n_texts, seen["words"] + (n_texts > 0)
    model = fit_pieces(read_pieces(model_path), words, n_texts)
    lattice = Lattice(model.pieces)
    parts = part_count(texts, "text")
    # Rows are dealt by key and text, so that neither a repeated key nor copies meet.
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(parts)).cast("int")).groupBy("part")

    def ask(of: tuple, table: pa.Table) -> pa.Table:
        """Distinct words of a part, with their number in its training texts."""
        part = _Words(table)
        trained = part.table.column("training").to_numpy()[part.row]
        n = np.bincount(part.word[trained], minlength=len(part.hashes))
        to = (part.hashes.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
        used, columns = send(to.astype(np.int64), parts, part.hashes, n.astype(np.int32))
        own = pa.array(np.full(len(used), of[0].as_py(), np.int32))
        return pa.Table.from_arrays([pa.array(used.astype(np.int32)), own, *columns], ["bucket", "part", "hashes", "n"])

    def answer(table: pa.Table) -> pa.Table:
        """Number of each word in all training texts, to every part that has it."""
        hashes, n = received(table, "hashes", "n")
        _, word = np.unique(hashes, return_inverse=True)
        total = np.bincount(word, weights=n).astype(np.int64)[word]
        begins = np.concatenate([[0], np.cumsum(np.bincount(senders(table, "hashes"), minlength=table.num_rows))])
        return pa.Table.from_arrays(
            [table.column("part"), lists(begins, hashes), lists(begins, total)], ["part", "hashes", "n"]
        )

    def score(of: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Words(table)
        hashes, n = received(answers, "hashes", "n")
        order = np.argsort(hashes)
        found, at = among(part.hashes, hashes[order])
        count = np.where(found, n[order][at], 0) if len(n) else np.zeros(len(part.hashes), np.int64)
        floor = np.log10(tokens + SMOOTHING * (kinds + 1))
        words = part.texts()
        subwords = [lattice.log_probabilities(words[i], model.scores) for i in _batches(words)]
        subwords = np.concatenate([np.zeros(0), *subwords]) / np.log(10)
        each = lambda value, start: start + np.bincount(
            part.row, weights=value[part.word], minlength=part.table.num_rows
        )
        return pa.Table.from_arrays(
            [
                part.table.column("key"),
                part.table.column("training"),
                pa.array(each(np.ones(len(count)), 1).astype(np.int64)),
                pa.array(each(count > 0, n_texts > 0).astype(np.int64)),
                pa.array(np.full(part.table.num_rows, tokens, np.int64)),
                pa.array(each(np.log10(count + SMOOTHING) - floor, np.log10(n_texts + SMOOTHING) - floor)),
                pa.array(each(subwords, model.end / np.log(10))),
            ],
            ["key", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    answers = (
        dealt.applyInArrow(ask, "bucket int, part int, hashes array<long>, n array<int>")
        .groupBy("bucket")
        .applyInArrow(answer, "part int, hashes array<long>, n array<long>")
    )
    kind = texts.schema["key"].dataType.simpleString()
    return (
        dealt.cogroup(answers.groupBy("part"))
        .applyInArrow(
            score,
            f"key {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        .withColumnRenamed("key", key)
    )


def document_likelihood(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of training."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    scored = score_texts(read_documents(spark, data_dir), training, tokenizer_model(model_path))
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *counts, "base_score", "score")
