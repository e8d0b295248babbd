"""The operators of this package applied to the tables under a folder.

Each function takes ``(spark, folder)``, reads the table it is meant for in full and
returns one row per document, page, query hit or piece, with digests in place of long
texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avialytics.llm import (context_tree, exact_dedup, jaccard, licences, line_dedup, main_text, mixing, packing, quality, top_k, warc)
from avialytics.llm.columns import word_count
from avialytics.llm.labelled_pages import labelled_pages
from avialytics.session import shared_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_k.quantised("embedding").alias("vector"))
    return top_k.exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, the ids as a checksum."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from web archives written for it.

    The archives stay in the shared work folder, since the result is read from them.
    """
    archives = f"{shared_work_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    rows = warc.captures(warc.read_records(spark, archives))
    revisit = F.col("record_type") == "revisit"
    own = F.regexp_extract("declared_digest", "^sha1:(.*)$", 1)
    return rows.select(
        F.col("metadata.fields")["page-id"].try_cast("long").alias("page_id"),
        F.when(revisit, F.col("metadata.fields")["payload-bytes"].cast("long"))
        .otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, own).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", "response:(-?[0-9]*):", 1).try_cast(T.LongType()).alias("refers_to"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"),
                               word_count(), F.col("place") % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood under a byte model and a word model that learn from four
    fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = context_tree.text_likelihoods(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and nowhere as toxic."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(F.lit(1))).select("doc_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of the text labelled as good and not as toxic,
    and whether it is kept."""
    rated = quality.rate_quality(_table(spark, folder, "documents").select("doc_id", "lang", "text"),
                                 trusted_documents(spark, folder))
    return rated.select("doc_id", "lang", "perplexity", "threshold", "kept")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    labeller = main_text.BlockLabeller.train(labelled_pages())
    extracted = main_text.extract_main_text(_table(spark, folder, "pages"), labeller)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share nine tenths of their word triples."""
    grouped = jaccard.similar_documents(_table(spark, folder, "documents").select("doc_id", "text"),
                                        words=3, percent=90)
    return grouped.withColumnRenamed("n_ngrams", "n_shingles")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and the licences whose text or notice it holds."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text"), phrases)
    known, starts = F.col("phrases")["label"], F.col("phrases")["start"]

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(known).alias("base_labels"), listed(F.concat(known, F.col("licences")["label"])).alias("labels"),
                        F.col("coverage").alias("score"))
