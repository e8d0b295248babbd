"""Stages of the corpus pipeline on small rows built here."""

from pyspark.sql import functions as F

from avialytics.llm import quality
from avialytics.llm.queries import trusted_documents

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict[int, str]):
    return spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in texts.items()], SCHEMA)


def test_a_text_with_many_copies_stays_once(spark):
    # An invented text whose second line comes back as its last.
    text = "First line\nrefrain\nmore of it\nrefrain"
    docs = documents(spark, {**{i: text for i in range(3, 15)}, 20: "refrain\nof its own"})
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {row.doc_id: row.text for row in kept.collect()} == {3: text, 20: "of its own"}


def test_texts_without_words_go(spark):
    docs = documents(spark, {1: "\n \n\t", 2: "", 3: "one", **{i: "shared\n\r\n" for i in range(10, 20)}})
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == {3, 10}


def test_mix_takes_whole_texts(spark):
    texts = {i: f"{i} " + "word " * (20 + i % 7) for i in range(200)}
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in texts.items()]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert all(row.text == texts[row.doc_id] for row in mixed)
    words = {source: sum(len(row.text.split()) for row in mixed if row.source == source) for source in "ab"}
    total = sum(len(text.split()) for text in texts.values())
    assert abs(words["a"] - total / 3) <= 14 and abs(words["b"] - 2 * total / 3) <= 14
    # Targets are 6.7 and 13.3 words: each text once.
    lone = documents(spark, {1: "a b c d e f g h i j"}).union(documents(spark, {2: "k l m n o p q r s t"}).withColumn("source", F.lit("b")))
    assert sorted(row.doc_id for row in corpus_pipeline.mix(spark, lone, "").collect()) == [1, 2]


def test_toxic_text_is_not_trusted(spark, tmp_path):
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (5, 1, 0), (5, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(row.doc_id for row in trusted_documents(spark, str(tmp_path)).collect()) == [1, 4]


def test_long_texts_are_scored_in_parts(spark):
    rows = [(i, "the river runs over stones and under old bridges " * 20_000, "en") for i in range(12)] + [(20, None, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).withColumn("own", F.lit(1)).withColumn("of_lang", F.lit(2))
    rated = quality.rate_quality(table, table.select("doc_id"))
    assert rated.where("own = 1 and of_lang = 2").count() == 13
    assert rated.where("doc_id < 20").select(F.round("perplexity", 9)).distinct().count() == 1
