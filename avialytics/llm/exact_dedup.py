"""Exact duplicates of long texts, found by comparing chunk recipes.

A text is cut where a rolling hash of its last 32 bytes says so, so equal texts are cut
alike.  Each chunk gets a 64-bit identifier.  The distinct chunks are verified: where two
different contents share an identifier, every text holding it is compared by the chunks'
strong digests instead.  A text is then its ordered list of identifiers, about a
hundredth of its size; only these lists are grouped, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avialytics.llm.columns import WHITE_SPACE, measured_side, saved, text_or_empty, utf8_rows

_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
LONGEST_CHUNK = 1 << 16


def chunk_ends(text: bytes, bits: int = 10) -> np.ndarray:
    """Where the chunks of ``text`` end: every ``2**bits`` bytes on average, at positions
    that depend only on the 32 bytes before them, and never over 64 KB apart."""
    rolling = _BYTE_VALUES[np.frombuffer(text, np.uint8)]
    width = 1
    while width < 32 and len(rolling) > width:
        rolling = rolling.copy()
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - bits) == 0) + 1
    ends = np.unique(np.r_[ends, len(text)])
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > LONGEST_CHUNK:
        starts = ends - gaps
        ends = np.unique(np.concatenate([ends, *(np.arange(a, b, LONGEST_CHUNK)[1:] for a, b in
                                                 zip(starts, ends) if b - a > LONGEST_CHUNK)]))
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, digests, hashes = [], [], []
        for text in utf8_rows(batch.column("text")):
            start, ids, strong = 0, [], []
            for end in chunk_ends(text).tolist():
                chunk = text[start:end]
                ids.append(xxhash.xxh3_64_intdigest(chunk) - (1 << 63))
                strong.append(hashlib.blake2b(chunk, digest_size=16).digest())
                start = end
            chunks.append(ids)
            digests.append(strong)
            hashes.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(chunks, pa.list_(pa.int64())),
             pa.array(digests, pa.list_(pa.binary())), pa.array(hashes, pa.string())],
            names=["doc_id", "chunks", "digests", "text_sha256"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they are identical after every run of ASCII white space becomes
    one space; null counts as empty.  Of equal texts the smallest ``doc_id`` stays, and one row
    only if several have it; a null id sorts last.  Repeated rows count as copies.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Other columns are ignored; an empty table gives no rows.

    Copies are counted where they are read, and only texts with copies are looked up again.
    """
    normalised = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_replace(text_or_empty(), WHITE_SPACE, " ").alias("text"))
    recipes = saved(normalised.mapInArrow(
        _recipes, "doc_id long, chunks array<long>, digests array<binary>, text_sha256 string")
        .withColumn("row", F.monotonically_increasing_id()))

    pairs = recipes.select(F.explode(F.arrays_zip("chunks", "digests")).alias("chunk")).select("chunk.*")
    clashes = measured_side(pairs.distinct().groupBy("chunks").count().where("count > 1").select("chunks"), F.lit(8))
    clashing = measured_side(recipes.select("text_sha256", F.explode("chunks").alias("chunks"))
                             .join(clashes, "chunks", "left_semi").select("text_sha256").distinct()
                             .withColumn("clash", F.lit(True)), F.lit(64))
    recipe = F.struct("chunks", F.when(F.col("clash"), F.col("digests")).otherwise(F.array().cast("array<binary>")).alias("digests"))
    verified = recipes.join(clashing, "text_sha256", "left").select("doc_id", "row", "text_sha256", recipe.alias("recipe"))
    first = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "row"))
    groups = measured_side(
        verified.groupBy("recipe").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"),
        8 * F.size("recipe.chunks") + 32 * F.size("recipe.digests"))
    return verified.join(groups, "recipe", "left").select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"), "text_sha256")
