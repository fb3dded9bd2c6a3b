"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A model first rewrites the text by its compiled character map: at every position the
longest listed prefix is replaced.  Here each normalised byte remembers the source byte
that it came from, so the pieces, which lie end to end in the normalised text, can be
projected back onto the text as it was given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from postsift.llm.exchange import lists
from postsift.llm.tables import read_documents, tokenizer_model
from postsift.llm.words import slices

BLANK = "▁".encode()
USER_DEFINED, BYTE = 4, 6


class CharacterMap:
    """The compiled character map: a double-array trie over UTF-8 keys, then their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self._texts = blob[4 + size :]

    def _child(self, node: int, byte: int) -> tuple[int, bool] | None:
        """The node that a byte leads to, and whether a key ends there."""
        node ^= byte
        unit = self._units[node] if node < len(self._units) else 0
        if unit & 0x800000FF != byte:
            return None
        return node ^ self._offset(unit), bool(unit >> 8 & 1)

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    @property
    def _root(self) -> int:
        return self._offset(self._units[0])

    def starts(self) -> bytes:
        """A regular expression for the first one or two bytes of the keys."""
        found = []
        for first in range(1, 256):
            child = self._child(self._root, first)
            if child:
                node, ends = child
                second = b"".join(re.escape(bytes([b])) for b in range(1, 256) if self._child(node, b))
                found.append(re.escape(bytes([first])) + (b"" if ends else b"[" + second + b"]"))
        return b"|".join(found)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Where the longest key that begins at ``at`` ends, and what replaces it."""
        node, found = self._root, None
        for end in range(at, len(data)):
            child = self._child(node, data[end])
            if not child:
                break
            node, ends = child
            if ends:
                found = end + 1, self._units[node] & 0x7FFFFFFF
        if found:
            end, text = found
            return end, self._texts[text : self._texts.index(b"\0", text)]
        return None


class Normalizer:
    """What a model does to a text before cutting it into pieces, with the source of every byte."""

    def __init__(self, proto: sentencepiece_model_pb2.ModelProto):
        self._spec = proto.normalizer_spec
        self._suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self._map = CharacterMap(self._spec.precompiled_charsmap) if self._spec.precompiled_charsmap else None
        fixed = sorted((p.piece.encode() for p in proto.pieces if p.type == USER_DEFINED), key=len, reverse=True)
        # Symbols that the user defined are taken as they stand, before the map is asked.
        wanted = [b"(" + b"|".join(map(re.escape, fixed)) + b")"] if fixed else [b"((?!))"]
        self._next = re.compile(b"|".join([*wanted, *([self._map.starts()] if self._map else [])]), re.DOTALL)
        self._as_is = not fixed and not self._map

    def _mapped(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The bytes after the character map, and the source byte of each."""
        if self._as_is:
            return np.frombuffer(data, np.uint8), np.arange(len(data))
        texts, places, done, at = [], [], 0, 0
        while hit := self._next.search(data, at):
            at = hit.start()
            if hit[1]:
                at = hit.end()
                continue
            found = self._map.longest(data, at)
            if not found:
                at += 1
                continue
            end, text = found
            texts += [data[done:at], text]
            places += [np.arange(done, at), np.full(len(text), at)]
            done = at = end
        texts.append(data[done:])
        places.append(np.arange(done, len(data)))
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(places)

    def _trimmed(self, text: bytes) -> int:
        """The length without the blanks at the end; a blank's written form counts as one there."""
        last, marks = len(text), (b" ", BLANK) if self._spec.escape_whitespaces else (b" ",)
        while mark := next((m for m in marks if text.endswith(m, 0, last)), None):
            last -= len(mark)
        return last

    def __call__(self, data: bytes) -> tuple[int, np.ndarray]:
        """The normalised length, and the source byte of every normalised byte and of the end."""
        text, place = self._mapped(data)
        end, blank = len(data), text == 0x20
        if self._spec.remove_extra_whitespaces and len(text):
            last = self._trimmed(text.tobytes())
            end = int(place[last]) if last < len(text) else end
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            kept[last:] = False
            place, blank = place[kept], blank[kept]
        if not len(place):
            return 0, np.array([end])
        width = len(BLANK) if self._spec.escape_whitespaces else 1
        place = np.repeat(place, np.where(blank, width, 1))
        if self._spec.add_dummy_prefix:
            added = np.full(width, end if self._suffix else place[0])
            place = np.concatenate([place, added] if self._suffix else [added, place])
        return len(place), np.append(place, end)


class Encoder:
    """Ids of a text's pieces and the source bytes that each piece covers."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self._normalize = Normalizer(proto)
        self._lengths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces])
        self._unknown = self.processor.unk_id()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first bytes and ends; a piece from the middle of a replacement covers no byte."""
        ids = np.array(self.processor.encode(text), np.int32)
        lengths = self._lengths[ids]
        if (ids == self._unknown).any():
            lengths = np.array([len(p.encode()) for p in self.processor.encode(text, out_type=str)])
        size, place = self._normalize(text.encode())
        cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        if cuts[-1] != size:
            raise ValueError(f"the pieces cover {cuts[-1]} bytes of a normalised text of {size}")
        spans = place[cuts].astype(np.int32)
        return ids, spans[:-1], spans[1:]


def encode_texts(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids``, ``starts`` and ``ends``: the pieces of every text and the UTF-8 bytes they cover.

    There are no begin or end ids and nothing is sampled.  Every row of ``df`` gives one
    row, repeated rows and null keys too; null and empty texts have no pieces.
    ``model_path`` is read where the session runs; the tasks get its contents.
    """
    model = Path(model_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                found = [encoder(t or "") for t in texts.to_pylist()]
                offsets = np.cumsum([0, *(len(ids) for ids, _, _ in found)])
                columns = [lists(offsets, np.concatenate(part)) for part in zip(*found, strict=True)]
                keys = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([keys, *columns], ["key", "ids", "starts", "ends"])

    chosen = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    encoded = chosen.mapInArrow(encode, f"key {kind}, ids array<int>, starts array<int>, ends array<int>")
    return encoded.withColumnRenamed("key", key)


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the text that the model gives for the ids of each row; null ids give an empty text."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for column in batches:
            yield column.map(lambda found: processor.decode(found.tolist()) if found is not None and len(found) else "")

    return df.withColumn(out, decode(F.col(f"`{ids}`")))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids, of the bytes where its pieces end, and of the text decoded again."""
    path = tokenizer_model(model_path)
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir), path), path)

    def digest(numbers: str):
        return F.sha2(F.concat_ws(",", F.col(numbers).cast("array<string>")), 256)

    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        digest("ends").alias("ends_sha256"),
    )
