from pyspark.sql import functions as F

from tessera.llm import language_id
from tests.llm.brute import table


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 5 <> 0"))
    held_out = docs.where("doc_id % 5 = 0")
    found = language_id.identify(held_out, model, F.col("doc_id"), F.col("text"), F.lit(None).cast("string"), F.lit(None).cast("string"))
    right = found.join(held_out, found["id"] == held_out["doc_id"]).where("language = lang").count()
    assert right > 0.98 * held_out.count()


def test_other_evidence_decides_where_the_text_does_not(spark):
    words = {"en": "the house that was there with them ", "de": "das haus und der hund sind nicht hier "}
    model = language_id.train(spark.createDataFrame([(t * 9, lang) for lang, t in words.items()] + [("x", None)], "text STRING, lang STRING"))
    pages = [(i, words["de"], "a.example.de", "de-DE") for i in range(8)] + [(i, words["en"], "b.example.com", "en") for i in range(8, 16)]
    pages += [(20, None, "a.example.de", None), (21, "", None, "en"), (22, "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0" * 20, "b.example.com", "en"), (23, None, None, None)]
    df = spark.createDataFrame(pages, "id BIGINT, text STRING, host STRING, declared STRING")
    got = {r["id"]: r for r in language_id.identify(df, model, *map(F.col, ("id", "text", "host", "declared"))).collect()}
    assert (got[20]["language"], got[21]["language"], got[22]["language"]) == ("de", "en", None)
    assert got[0]["language"] == "de" and got[8]["language"] == "en" and got[20]["text_language"] is None
    assert len(got) == len(pages)


def test_rejected_documents_go_and_columns_stay(spark):
    docs = table(spark, ["plain words in the only known language " * 5] * 30 + ["\u0416\u0424\u0429" * 200, None, ""])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 30, "en"))
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns and 30 not in {r["doc_id"] for r in kept.collect()} and kept.count() == 32
    assert language_id.in_known_language(docs.limit(0)).count() == 0


def test_a_document_is_judged_alike_by_models_of_any_size(spark):
    text = "the house that was there with them "
    made_up_key = "9f3k2q8z7x1v5j0w4y6b" * 3  # invented, opens nothing
    page = spark.createDataFrame([(1, text + made_up_key), (2, "\u0416\u0424\u0429" * 20)], "id BIGINT, text STRING")
    none = F.lit(None).cast("string")
    for size in (1, 100, 30_000):
        model = language_id.train(spark.createDataFrame([(text * size, "en")], "text STRING, lang STRING"))
        got = {r["id"]: r["language"] for r in language_id.identify(page, model, F.col("id"), F.col("text"), none, none).collect()}
        assert got == {1: "en", 2: None}, size


def test_rows_are_judged_by_themselves_whatever_their_ids(spark):
    good, bad = "plain words in the only known language " * 5, "\u0416\u0424\u0429" * 200
    docs = table(spark, [good] * 20 + [good, bad, bad, good]).withColumn("lang", F.when(F.col("doc_id") < 20, "en"))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 22, F.least("doc_id", F.lit(20))))  # 20 twice, then nulls
    for name in ("host", "seen", "id", "language"):
        docs = docs.withColumn(name, F.lit("mine"))
    left = language_id.in_known_language(docs)
    assert left.columns == docs.columns and [r["text"] for r in left.collect()] == [good] * 22
