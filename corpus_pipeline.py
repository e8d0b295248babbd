"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists ``(name, function)``.  Each function takes ``(spark, docs, folder)``: the
documents that the stage before kept and the folder of the tables.  All but the last return
documents with the same columns.  :func:`run` applies them in turn and writes every stage's
result to the shared work folder, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avialytics.llm import jaccard, line_dedup, mixing, packing, quality
from avialytics.llm.columns import WORD, word_count
from avialytics.llm.queries import tokenizer_file, trusted_documents
from avialytics.session import shared_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the ones labelled as good."""
    return quality.rate_quality(docs, trusted_documents(spark, folder)).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more share, except in the first of them; a document
    that is left without words goes."""
    kept = line_dedup.drop_repeated_lines(docs, keep_first=True).where(F.col("text").rlike(WORD))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its sequences of five words."""
    groups = jaccard.similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, always whole.

    The document where a source's share ends is taken once more or not, whichever is nearer to
    the share, so a source misses its target by half of its longest document at most."""
    mixed = mixing.mix_sources(docs, word_count(), F.col("place") % 3 + 1)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mixed.where("taken > 0").withColumn("copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length and cost, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``folder``."""
    work = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
