"""SentencePiece ids and texts against the library itself."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from ledgercast.llm.common import tokenizer_file
from ledgercast.llm.piece_codec import PieceDecoder, PieceEncoder, decoded_text, encode_documents

PARTS = ["a", "b", " ", "  ", "▁", "th", "e", "ation", "in", "é", "中文", "😀", "\n", "\t", "\x00", "=", "==", "1", "</s>", "<0x41>", "́"]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


def test_same_ids_and_texts_as_the_library(path):
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(60))) for _ in range(3000)]
    texts += [" " * n + "b" for n in range(70)] + ["a" + " " * n for n in range(70)]
    texts += ["=" * 5000, "ab" * 4000, "中文" * 3000, " " * 100_001, "ation" * 3000, "".join(pick.choices("abcdef/+01", k=20_000)), ""]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = model.encode(texts, num_threads=1)
    encoder = PieceEncoder(path, limit=500)
    ids = [x for i in range(0, len(texts), 100) for x in encoder.encode(texts[i:i + 100])]
    assert [x.tolist() for x in ids] == expected
    assert PieceDecoder(path).decode(ids) == [model.decode(x) for x in expected]
    assert encoder.encode([]) == PieceDecoder(path).decode([]) == []


def test_documents(spark, path):
    rows = [(2 ** 60 + 1, "Ein Satz.", "x"), (2 ** 60 + 1, "Ein Satz.", "x"), (None, "two  words ", None), (3, None, "y"), (4, "w " * 300_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = encode_documents(df, path)
    got = out.select("doc_id", "decoded", decoded_text("ids", path).alias("again"), "ids").collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert all(r.again == r.decoded and bool(r.ids) == bool(r.decoded) for r in got)
    assert encode_documents(df.limit(0), path).count() == 0
