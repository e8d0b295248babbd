"""Column expressions and small Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avialytics.operators.relational import broadcast_threshold

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of maximal runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def flat_lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and each row's length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def as_lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def utf8_rows(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in parts that hold ``most`` bytes of ``column`` at most, or one row, so that what is
    derived from the texts of a part stays small."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder, so that later steps and
    retries after a lost executor read it instead of computing it again."""
    return frame.checkpoint(eager=True)


def measured_side(frame: DataFrame, content: Column) -> DataFrame:
    """``frame`` saved, for looking up many rows by a key that a large share of them may have.

    ``content`` gives the bytes that a row's texts and lists take.  If all rows fit the session's broadcast
    threshold, the frame is marked for broadcast and the rows stay where they are.  Otherwise both sides are
    shuffled for the join alone, so that adaptive execution can split a busy key."""
    frame = saved(frame)
    total = frame.agg(F.sum(content + 64)).first()[0] or 0
    return F.broadcast(frame) if total <= broadcast_threshold(frame) else frame


def set_aside(frame: DataFrame) -> tuple[list[Column], list[Column]]:
    """The columns of ``frame`` under numbered names, and these under their first names again, so that they can't
    clash with what an operator adds in between."""
    numbered = [(name, f"own_{number}") for number, name in enumerate(frame.columns)]
    return [F.col(name).alias(own) for name, own in numbered], [F.col(own).alias(name) for name, own in numbered]
