"""Token counts of a SentencePiece BPE model, most of them looked up instead of merged.

If no piece of the vocabulary has a blank behind another character, no merge can
reach over the start of a word, so every word can be counted by itself.  Which
words are one token is worked out beforehand for the whole vocabulary; a text's
words are then looked up, and only the others are merged, once per task and word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from postsift.llm.tables import read_documents, tokenizer_model

BLANK = "▁"
TOKEN_LIMIT = 4096
# Merged words that a task remembers; it begins anew when they are as many.
REMEMBERED = 400_000
_SEGMENT = re.compile(" +[^ ]*")


def words_stand_alone(model: bytes) -> bool:
    """Whether counting word by word gives what the model gives for the whole text."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    as_is = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
    marked = spec.add_dummy_prefix and spec.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
    return as_is and marked and not any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces)


def whole_tokens(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Every word that the model encodes as one token."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    words = [p[1:] for p in pieces if p.startswith(BLANK) and BLANK not in p[1:] and len(p) > 1]
    return {w: 1 for w, ids in zip(words, processor.encode(words, num_threads=1), strict=True) if len(ids) == 1}


class _Counts(dict):
    """Tokens of a word, merged when first asked for."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self._encode, self._whole = processor.encode, whole_tokens(processor)
        super().__init__(self._whole)

    def __missing__(self, word: str) -> int:
        if len(self) > len(self._whole) + REMEMBERED:
            self.clear()
            self.update(self._whole)
        self[word] = n = len(self._encode(word))
        return n


def token_counter(model: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if not words_stand_alone(model):
        return lambda text: len(processor.encode(text))
    count = _Counts(processor).__getitem__

    def of(text: str) -> int:
        if not text:
            return 0
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            # The model puts a blank before the text, and so before each part.
            return sum(count(part[1:]) if len(part) > 1 else 1 for part in _SEGMENT.findall(" " + text))
        return sum(map(count, text.split(" ")))

    return of


def count_tokens(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, without begin or end tokens.

    Null texts count as empty and have zeros.  Every input row gives one row.
    ``model_path`` is read where the session runs; the tasks get its contents.
    """
    model = Path(model_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(model)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pc.cast(pc.binary_length(texts), pa.int64()),
                    pa.array((tokens(t.as_py()) for t in texts), pa.int64()),
                ],
                ["key", "n_bytes", "n_tokens"],
            )

    chosen = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    counted = chosen.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than a training sequence holds."""
    counted = count_tokens(read_documents(spark, data_dir), tokenizer_model(model_path))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
