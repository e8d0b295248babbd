"""Blocks of documents that ask shards of a distributed table about their keys.

Operators that look up every word or n-gram of a text in statistics of the whole corpus work in
blocks of documents.  A block sends its distinct keys once, split over shards; a shard adds them
up over all blocks and answers each; the block's documents, kept beside in compressed form, are
then worked on with the answers.  All three travel as rows of ``ROWS``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

ROWS = "block long, part string, shard int, keys binary, numbers binary"
NAMES = ["block", "part", "shard", "keys", "numbers"]
KINDS = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary()]


def text_row(block: int, columns: dict[str, pa.Array]) -> tuple:
    """A block's documents, compressed."""
    own = pa.record_batch(list(columns.values()), names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write(own)
    return block, "text", 0, sink.getvalue().to_pybytes(), None


def text_columns(rows: pa.Table) -> pa.Table:
    """The documents of the one text row in ``rows``."""
    with pa.ipc.open_stream(rows["keys"][0].as_py()) as reader:
        return reader.read_all()


def as_table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * 5
    return pa.table([pa.array(*pair) for pair in zip(columns, KINDS)], names=NAMES)


def packed_row(block: int, part: str, shard: int, keys: np.ndarray, numbers: np.ndarray) -> tuple:
    """Sorted keys as compressed differences, with their compressed numbers."""
    return (block, part, shard, zstandard.compress(np.diff(keys, prepend=np.uint64(0)).tobytes(), 1),
            zstandard.compress(numbers.tobytes(), 1))


def unpacked_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(np.frombuffer(zstandard.decompress(value), np.uint64), dtype=np.uint64)
            for value in column.to_pylist()]


def unpacked_numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(value), kind) for value in column.to_pylist()]


def by_shard(part: str, block: int, shards: np.ndarray, keys: np.ndarray, numbers: np.ndarray) -> list[tuple]:
    """A row for each shard, from keys in ascending order."""
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
    return [packed_row(block, part, int(shards[order[a]]), keys[order[a:b]], numbers[order[a:b]])
            for a, b in zip(cuts[:-1], cuts[1:])]
