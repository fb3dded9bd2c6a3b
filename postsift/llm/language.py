"""Language of a text by a string kernel: which runs of one to three bytes it has.

The kernel of two texts is the number of distinct runs that both have, scaled by
how many each has.  A bounded sample of labelled texts serves for training; some
of them are landmarks, and every text is described by its kernel with these
(Nystroem's method).  Ridge regression of one language against the rest gives the
weights.  As the kernel is linear in the runs, landmarks and weights fold into one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postsift.llm.tables import read_documents
from postsift.llm.words import slices, utf8_column

UNKNOWN = "und"
# Labelled texts per language that the model learns from, and how many of them are landmarks.
SAMPLE_ROWS, LANDMARKS = 500, 60
RIDGE = 0.1
_CODES = (1 << 24) + (1 << 16) + (1 << 8)
_BATCH_BYTES = 256 << 10


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every run of one to three bytes, and the row that it is in."""
    data, offsets = utf8_column(pc.utf8_lower(texts.fill_null("")))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    byte = data.astype(np.int32)
    codes, places, code = [byte + (1 << 24) + (1 << 16)], [rows], byte
    for length, base in ((2, 1 << 24), (3, 0)):
        code = (code[:-1] << 8) | byte[length - 1 :]
        inside = rows[: len(code)] == rows[length - 1 :]
        codes.append(code[inside] + base)
        places.append(rows[: len(code)][inside])
    return np.concatenate(codes), np.concatenate(places)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the runs that the landmarks have, and a weight per run and language."""

    languages: list[str]
    runs: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score of every text and language, about -1 to 1."""
        place = np.zeros(_CODES, np.int32)
        place[self.runs] = np.arange(1, len(self.runs) + 1)
        scores = [np.zeros((0, len(self.languages)))]
        for _, part in slices(texts, _BATCH_BYTES):
            codes, rows = _runs(part)
            has = np.zeros((len(part), len(self.runs) + 1), np.float32)
            has[rows, place[codes]] = 1
            has = has[:, 1:]
            scores.append(has @ self.weights / np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1)))
        return np.concatenate(scores)


def _sample(df: DataFrame, rows: int) -> DataFrame:
    """Distinct runs of up to ``rows`` texts per language, chosen by their keys."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = (
        df.select("key", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows)
    )

    def distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.unique(_runs(batch.column("text").slice(i, 1))[0]) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("nth"), pa.array(runs, pa.list_(pa.int32()))],
                ["lang", "nth", "runs"],
            )

    texts = df.join(F.broadcast(chosen), ["key", "lang"]).select("lang", "nth", "text")
    return texts.mapInArrow(distinct_runs, "lang string, nth int, runs array<int>")


def fit_languages(df: DataFrame, rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from columns ``key``, ``text`` and ``lang`` of labelled texts.

    ``rows`` texts of each language are used at most, the first ``landmarks`` of
    them as landmarks.  Texts or labels that are null are left out.
    """
    labelled = df.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = sorted(_sample(labelled, rows).collect(), key=lambda r: (r["nth"], r["lang"], len(r["runs"])))
    languages = sorted({r["lang"] for r in sample})
    marks = [np.array(r["runs"], np.int64) for r in sample if r["nth"] <= landmarks and r["runs"]]
    if not marks:
        return LanguageModel(languages, np.zeros(0, np.int64), np.zeros((0, len(languages)), np.float32))
    runs = np.unique(np.concatenate(marks))
    has = np.zeros((len(sample), len(runs)), np.float32)
    for i, r in enumerate(sample):
        own = np.array(r["runs"], np.int64)
        at = np.searchsorted(runs, own).clip(max=len(runs) - 1)
        has[i, at[runs[at] == own]] = 1
    has /= np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))
    is_mark = np.array([r["nth"] <= landmarks and bool(r["runs"]) for r in sample])
    to_marks = (has @ has[is_mark].T).astype(np.float64)
    value, vector = np.linalg.eigh(to_marks[is_mark])
    root = vector / np.sqrt(np.maximum(value, 1e-6))
    features = to_marks @ root
    wanted = np.array([[1.0 if r["lang"] == x else -1.0 for x in languages] for r in sample])
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, runs, (has[is_mark].T @ (root @ weights)).astype(np.float32))


def predict_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to columns ``key`` and ``text``; the text is left out.

    A text that is null or has no letter is of unknown language, with score 0, and so
    is every text if the model has learned no language.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column("text"))
            best = scores.argmax(axis=1)
            score = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
            named = pa.array(model.languages, pa.string()).take(pa.array(best))
            known = batch.column("has_letter")
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pc.if_else(known, named, UNKNOWN), pc.if_else(known, pa.array(score), 0.0)],
                ["key", "lang_pred", "score"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = df.select("key", "text", has_letter.alias("has_letter"))
    if not len(model.runs):
        return texts.select("key", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(predict, f"key {kind}, lang_pred string, score double")


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the quarter held out."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text", "lang")
    model = fit_languages(docs.where(~_held_out(F.col("key"))))
    return predict_languages(docs, model).select(
        F.col("key").alias("doc_id"), _held_out(F.col("key")).alias("held_out"), "lang_pred", "score"
    )
