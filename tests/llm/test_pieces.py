"""Pieces against the library's own offsets, and texts encoded and decoded on Spark."""

from __future__ import annotations

import hashlib
import itertools

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from postsift.llm import pieces
from postsift.llm.tables import tokenizer_model

# Made-up texts with ligatures, half-width kana, composed letters, odd blanks and bytes without a piece.
TEXTS = [
    "  Hello   ｗｏｒｌｄ ①② ﬁne  ",
    "À é ㍍x　 y\t\nz",
    "½ ｶﾞ ½ ▁ ▁▁",
    "",
    "   ",
    "a",
    "emoji 👩‍🚀 and \U0010fffd, \x00 too\r\n",
    "long " * 3000,
]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize(("extra", "prefix"), list(itertools.product([True, False], repeat=2)))
def test_normaliser_keeps_sources(rule, extra, prefix):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=prefix, escape_whitespaces=True, remove_extra_whitespaces=extra
    )
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    normalize = pieces.Normalizer(proto)
    for text in TEXTS:
        want, offsets = library.normalize(text, with_offsets=True)
        size, place = normalize(text.encode())
        assert size == len(want.encode())
        # The library counts characters; ours are bytes, one for every byte of a normalised character.
        firsts = list(itertools.accumulate((len(c.encode()) for c in want), initial=0))
        assert [len(text.encode()[: place[i]].decode()) for i in firsts] == offsets


def test_pieces_tile_the_text_and_decode(spark):
    processor = sentencepiece.SentencePieceProcessor(model_file=tokenizer_model())
    rows = [*enumerate([*TEXTS, None]), (None, "no key"), (5, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "ids")
    encoded = pieces.encode_texts(docs.withColumnRenamed("ids", "doc_id"), tokenizer_model())
    found = pieces.decode_ids(encoded, tokenizer_model()).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        ids = processor.encode(text)
        assert row.ids == ids and row.decoded == (processor.decode(ids) if ids else "")
        assert row.starts[1:] == row.ends[:-1] and (not ids or (row.starts[0], row.ends[-1]) == (0, len(text.encode())))
    assert pieces.encode_texts(docs.limit(0), tokenizer_model(), key="ids").count() == 0


def test_document_digests(spark, sf0001):
    processor = sentencepiece.SentencePieceProcessor(model_file=tokenizer_model())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = pieces.document_pieces(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = processor.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((processor.decode(ids) if ids else "").encode()).hexdigest()
