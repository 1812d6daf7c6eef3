"""SentencePiece ids against the public library; all texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from meterflow.llm import piece_bpe, queries

sentencepiece = pytest.importorskip("sentencepiece")
RANDOM = random.Random(5)


@pytest.fixture(scope="module")
def model():
    return piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], queries.MODEL_FILE))


def sample_texts():
    signs = ["aeio stnr▁", "ab", " ▁", "abc  \n\t", "éü日本語😀\0 x", "=- ", "0123 .", "qwertyuiopasdfghjklzxcvbnm"]
    short = ["".join(RANDOM.choices(RANDOM.choice(signs), k=RANDOM.choice([1, 5, 40, 300]))) for _ in range(600)]
    return [None, "", " ", "<s> <0x0A> </s><unk>", "a" * 50_001, " " * 50_001 + "x", "ab" * 20_000, "x\n " * 20_000,
            "".join(RANDOM.choices("abcdefghijklm", k=30_000)), *short]


def test_ids_equal_the_public_library_and_decode_back(spark, model):
    public = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    both = piece_bpe.encode_and_decode(F.col("text"), model)
    found = docs.repartition(3).select("doc_id", both.alias("t"), piece_bpe.encode(F.col("text"), model).alias("ids"))
    for row in found.withColumn("back", piece_bpe.decode(F.col("ids"), model)).collect():
        wanted = public.encode(texts[row.doc_id] or "")
        assert row.ids == row.t.ids == wanted, repr(texts[row.doc_id])[:80]
        assert row.back == row.t.decoded == public.decode(wanted).encode()


def test_any_ids_decode_as_in_the_public_library(model):
    import numpy as np
    public, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_bpe.Pieces(model)
    for _ in range(2000):
        ids = [RANDOM.choice([RANDOM.randrange(public.get_piece_size()), RANDOM.randrange(3, 259), 0, 1, 259])
               for _ in range(RANDOM.randrange(8))]
        assert own.decode(np.array(ids, np.int64)) == public.decode(ids).encode(), ids


def test_no_texts(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(piece_bpe.encode_and_decode(F.col("text"), model)).count() == 0
