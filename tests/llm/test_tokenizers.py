import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, token_store
from tessera.llm.queries import tokenizer_file
from tests.llm.brute import sentence, table

ODD = [None, "", " ", "J\u030c \u0391\u03a3 \u0130I\u0307 E\u0301, Don't. a., 3. \u00a0x\u2028y", "\n\n", "one two  three", "It's 42%!\r\n\tend\x01 \x01", "<|endoftext|> x", "é é 日本語 \U0001f600", "zz" * 30_000]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_merges_match_tiktoken(ranks):
    import tiktoken

    codec = byte_bpe.ByteBpe.of(ranks)
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(2)
    texts = [t for t in ODD if t] + ["".join(rng.choice("aaenthio n\n1'sß日.") for _ in range(rng.randint(1, 200))) for _ in range(500)]
    for text in texts:
        assert codec.encode(text) == known.encode_ordinary(text)


def test_ids_decode_to_the_text(spark, ranks):
    docs = table(spark, ODD)
    ids = byte_bpe.encode(docs, ranks).join(docs.select("doc_id", "text"), "doc_id")
    assert ids.count() == len(ODD) and byte_bpe.encode(docs.limit(0), ranks).count() == 0
    for r in ids.select("text", byte_bpe.decode_column(spark, F.col("ids"), ranks).alias("back")).collect():
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_both_ways_in_one_pass(spark, ranks):
    codec = byte_bpe.ByteBpe.of(ranks)
    rows = {r["doc_id"]: r for r in byte_bpe.encode_and_decode(table(spark, ODD * 60), ranks).collect()}
    for i, text in enumerate(ODD * 60):
        assert rows[i]["ids"] == codec.encode(text or "") and bytes(rows[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.encode_and_decode(table(spark, ODD).limit(0), ranks).count() == 0


def test_token_store_keeps_order_and_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + [sentence(rng, rng.randint(1, 300)) for _ in range(60)] + ["again", "again"]
    docs = table(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 12")).repartition(5)
    path = str(tmp_path / "store")
    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    token_store.write_token_store(docs, vocabulary, path, end_id=1, shards=4)
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    start = 0
    rows = sorted(token_store.read_token_store(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([*range(len(texts)), 12])
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)
    one = token_store.read_token_store(spark, path, doc_id=20).collect()
    assert len(one) == 1 and one[0] in rows


def test_empty_table_gives_an_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(table(spark, ["x"]).limit(0), tokenizer_file("word_bpe_49k.json").decode(), path, end_id=1)
    assert token_store.read_token_store(spark, path).count() == 0


def test_few_rows_train_the_dictionary_whatever_their_ids(spark):
    unnamed = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert 500 < token_store.dictionary_sample(unnamed, 20_000).count() < 1500
    alike = unnamed.withColumn("text", F.lit("x"))
    assert token_store.dictionary_sample(alike, 1).count() == 2 * token_store.DICTIONARY_DOCUMENTS


def test_every_letter_gets_the_library_s_ids():
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    encoder, plain = token_store.WordEncoder.of(vocabulary), Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    letters = [c for c in map(chr, range(1, 0x20000)) if not "\ud800" <= c <= "\udfff"]
    texts = ["a" + " a".join(letters[i:i + 64]) for i in range(0, len(letters), 64)]
    wrong = [t for t, known in zip(texts, plain.encode_batch_fast(texts, add_special_tokens=False))
             if np.frombuffer(encoder.encode(t), f"<u{encoder.width}").tolist() != known.ids]
    assert wrong == []
