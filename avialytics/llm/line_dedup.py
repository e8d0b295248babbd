"""Removal of lines that recur across documents, behind a pair of Bloom filters.

A first pass records each document's line hashes in two filters of equal size: bits seen
in one document and bits seen again in another.  Tasks send only the 16-bit positions
they set, by filter segment, so a line costs a few bytes.  In a second pass, lines whose
bits were all seen twice are suspects; only these are shuffled, with their full text, to
count their documents exactly.  A false alarm costs some shuffling and changes no result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from avialytics.llm.columns import measured_side, set_aside, text_or_empty, utf8_rows

_SEGMENT = 1 << 16
_WHITE = b" \t\n\x0b\f\r"


def line_keys(text: bytes) -> list[bytes]:
    """What each line is compared by: white space stripped at both ends, A-Z lower-cased."""
    return [line.strip(_WHITE) for line in text.lower().split(b"\n")]


def _bits(keys: list[bytes], size: int) -> np.ndarray:
    """Two filter positions for each key, as two rows."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes & np.uint64(size - 1), (hashes >> np.uint64(33)) & np.uint64(size - 1)])


def _seen(size: int, min_chars: int):
    def record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for text in utf8_rows(batch.column(0)):
                keys = [key for key in set(line_keys(text)) if _long_enough(key, min_chars)]
                found.append(np.unique(_bits(keys, size)))
        positions, times = np.unique(np.concatenate(found), return_counts=True)
        segments = (positions // _SEGMENT).astype(np.int32)
        low = (positions % _SEGMENT).astype(np.uint16)
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        ends = np.r_[starts[1:], len(segments)]
        once = [low[a:b].tobytes() for a, b in zip(starts, ends)]
        again = [low[a:b][times[a:b] > 1].tobytes() for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments[starts]), pa.array(once, pa.binary()), pa.array(again, pa.binary())],
            names=["segment", "once", "again"])
    return record


def _merge(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """The bits of one segment that two tasks saw, or one task saw twice."""
    once, again = (np.frombuffer(b"".join(parts[name].to_pylist()), np.uint16) for name in ("once", "again"))
    positions, times = np.unique(once, return_counts=True)
    bits = np.zeros(_SEGMENT, bool)
    bits[positions[times > 1]] = True
    bits[again] = True
    rows = [np.packbits(bits, bitorder="little").tobytes()] if bits.any() else []
    return pa.table([pa.array([key[0].as_py()] * len(rows), pa.int32()), pa.array(rows, pa.binary())],
                    names=["segment", "bits"])


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def _suspects(seen_twice: Broadcast, min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen_twice.value
        for batch in batches:
            rows, lines, keys = [], [], []
            for row, text in enumerate(utf8_rows(batch.column("text"))):
                own = line_keys(text)
                at = _bits(own, len(bits) * 8)
                hit = ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
                for line in np.flatnonzero(hit).tolist():
                    if _long_enough(own[line], min_chars):
                        rows.append(row)
                        lines.append(line)
                        keys.append(own[line])
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), batch.column("text_hash").take(taken),
                 pa.array(lines, pa.int32()), pa.array(keys, pa.binary())],
                names=["doc_id", "text_hash", "line", "key"])
    return find


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    def rest(whole: str, dropped) -> str:
        if dropped is None:
            return whole
        gone = set(dropped.tolist())
        return "\n".join(line for number, line in enumerate(whole.split("\n")) if number not in gone)
    return pd.Series([rest(*row) for row in zip(text, lines)], dtype=object)


def filter_bits(documents: int, most: int = 1 << 30) -> int:
    """Bits of each filter: 256 per document, a power of two from 64 thousand to ``most``."""
    return max(_SEGMENT, min(most, 1 << (256 * max(1, documents) - 1).bit_length()))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        keep_first: bool = False, max_filter_bits: int = 1 << 30) -> DataFrame:
    """``documents`` without the lines found in at least ``min_documents`` of them.

    Lines are compared with ASCII white space stripped at both ends and A-Z lower-cased;
    those shorter than ``min_chars`` code points always stay.  With ``keep_first``, such a
    line stays in the document with the smallest ``doc_id``, as often as it is there, so that
    a text with many copies is kept whole in one of them.  A null text counts as empty and
    stays one empty line.  Rows that repeat an id and its text are one
    document.  The filter is broadcast and takes ``max_filter_bits / 8`` bytes at most;
    when it is full, more lines are shuffled and the result is the same.

    Returns every row with its own columns, ``text`` changed, and ``n_lines`` and
    ``n_dropped`` added (in place of columns so named).
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    size = filter_bits(documents.count(), max_filter_bits)
    segments = (texts.select("text").mapInArrow(_seen(size, min_chars), "segment int, once binary, again binary")
                .groupBy("segment").applyInArrow(_merge, "segment int, bits binary").collect())
    bits = np.zeros(size // 8, np.uint8)
    for row in segments:
        bits[row.segment * _SEGMENT // 8:][:_SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    seen_twice = spark.sparkContext.broadcast(bits)

    suspects = (texts.withColumn("text_hash", F.xxhash64("text"))
                .mapInArrow(_suspects(seen_twice, min_chars), "doc_id long, text_hash long, line int, key binary"))
    # Grouping by document first lets every task thin out a very common line.
    repeated = (suspects.select("key", "doc_id", "text_hash").distinct()
                .groupBy("key").agg(F.count(F.lit(1)).alias("documents"),
                                    F.min(F.struct("doc_id", "text_hash")).alias("first"))
                .where(F.col("documents") >= min_documents))
    repeated = measured_side(repeated, F.length("key"))
    dropped = suspects.join(repeated, "key")
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
    dropped = (dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped_lines"))
               .withColumnsRenamed({"doc_id": "dropped_doc", "text_hash": "dropped_hash"}))
    aside, back = set_aside(documents.drop("text"))
    whole = documents.select(*aside, "doc_id", text_or_empty().alias("text"))
    same = (F.xxhash64(whole["text"]) == dropped["dropped_hash"]) & whole["doc_id"].eqNullSafe(dropped["dropped_doc"])
    kept = whole.join(dropped, same, "left")
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return kept.select(
        *back, _without_lines("text", "dropped_lines").alias("text"), lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped")
    ).select(*documents.columns, "n_lines", "n_dropped")
