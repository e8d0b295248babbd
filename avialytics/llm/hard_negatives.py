"""Hard negatives for contrastive training, found through rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, with its length and
its alignment: the cosine between the rotated vector and its code.  For an anchor, counting equal
bits gives the inner product with a code.  What the code leaves out of a vector is orthogonal to the
code and of known length, so by Cauchy and Schwarz the true score lies in an interval around the
estimate, always and not only probably.  Vectors whose interval can't matter are passed over;
the others are scored with their integer components.  Results are therefore exact.

Anchors in tiles meet vectors in shards, both of bounded size and dealt by id, so a label that
most vectors carry is no larger a task than any other.  A task returns a few rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avialytics.llm.columns import flat_lists, saved

# Bits that an anchor's rotated components are rounded to, the sign included.
_LEVELS = 8
_CODED = "vec_id long, label long, vector array<long>, code binary, length double, alignment double"


def rotated(rows: np.ndarray, seed: int = 7) -> np.ndarray:
    """The rows, padded to a power of two of at least 64, after a random rotation: three rounds of random
    signs and a Walsh-Hadamard transform, which needs no matrix."""
    width = 1 << max(6, (rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), width))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned *= flips
        step = 1
        while step < width:
            halves = turned.reshape(len(rows), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(rows), width)
            step *= 2
        turned /= math.sqrt(width)
    return turned


def _rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, lengths = flat_lists(vectors)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _encode(width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = rotated(_rows(batch.column("vector"), width))
            length = np.linalg.norm(turned, axis=1)
            alignment = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
            codes = [code.tobytes() for code in np.packbits(turned >= 0, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.binary()), pa.array(length), pa.array(alignment)],
                names=["vec_id", "label", "vector", "code", "length", "alignment"])
    return encode


class _Shard:
    """A shard's vectors and codes in memory, by ascending id."""

    def __init__(self, table: pa.Table, width: int):
        rows, ids, labels = _rows(table["vector"], width), table["vec_id"].to_numpy(), table["label"].to_numpy()
        # Of rows that repeat an id, the one with the smallest vector and label counts.
        order = np.lexsort((labels, *rows.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
        self.rows, self.ids, self.labels = rows[order], ids[order], labels[order]
        self.table = table.take(pa.array(order))
        self.codes = np.frombuffer(b"".join(self.table["code"].to_pylist()), np.uint64).reshape(len(order), -1)
        self.length, self.alignment = self.table["length"].to_numpy(), self.table["alignment"].to_numpy()
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every vector's inner product with a rotated anchor."""
        most = (1 << _LEVELS - 1) - 1
        unit = max(np.abs(anchor).max(), 1e-300) / most
        levels = np.rint(anchor / unit).astype(np.int64)
        planes = np.packbits(((levels + most)[None] >> np.arange(_LEVELS)[:, None]).astype(np.uint8) & 1, axis=1)
        counted = np.zeros(len(self.codes), np.int64)
        for bit, plane in enumerate(planes.view(np.uint64)):
            counted += np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << bit
        # Ones count +1 and zeros -1 in the code.
        product = 2 * (counted - most * self.ones) - levels.sum()
        along = unit * product / math.sqrt(len(anchor))
        rounding, own = np.linalg.norm(anchor - unit * levels), np.linalg.norm(anchor)
        across = np.sqrt(np.maximum(own ** 2 - np.maximum(np.abs(along) - rounding, 0) ** 2, 0))
        left_out = np.sqrt(np.maximum(1 - self.alignment ** 2, 0))
        middle = self.length * self.alignment * along
        # A little more than the bound, for the rounding of this arithmetic.
        width = self.length * (self.alignment * rounding + left_out * across + 1e-9 * own) + 1e-6
        return middle - width, middle + width

    def scores(self, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.rows[at] @ anchor


def _kth_largest(values: np.ndarray, k: int) -> float:
    """The k-th largest value, or less than any if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _nearest_alike(shard: _Shard, anchor: dict, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple]:
    alike = (shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"])
    open_ = np.flatnonzero(alike & (high >= _kth_largest(low[alike], k)))
    scores = shard.scores(open_, anchor["row"])
    for at in _first(shard.ids[open_], scores, k):
        yield anchor["vec_id"], int(shard.ids[open_[at]]), int(scores[at])


def _hardest_unlike(shard: _Shard, anchor: dict, low: np.ndarray, high: np.ndarray, k: int, least: int,
                    most: int) -> Iterator[tuple]:
    unlike = shard.labels != anchor["label"]
    for positive, score in anchor["positives"]:
        floor, ceiling = -(-least * score // 100), most * score // 100
        if floor > ceiling:
            continue
        inside = unlike & (low >= floor) & (high <= ceiling)
        open_ = np.flatnonzero(unlike & (high >= max(floor, _kth_largest(low[inside], k))) & (low <= ceiling))
        scores = shard.scores(open_, anchor["row"])
        fits = (scores >= floor) & (scores <= ceiling)
        open_, scores = open_[fits], scores[fits]
        for at in _first(shard.ids[open_], scores, k):
            yield anchor["vec_id"], positive, score, int(shard.ids[open_[at]]), int(scores[at])


def _over_shards(anchors: DataFrame, coded: DataFrame, width: int, search: Callable, schema: str, shards: int,
                 tile_rows: int) -> DataFrame:
    """``search`` for every anchor in every shard."""
    tiles = max(1, math.ceil(anchors.count() / tile_rows))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    names = [part.split()[0] for part in schema.split(", ")]

    def tile(key: tuple[pa.Scalar, ...], asked: pa.Table, table: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and table.num_rows:
            shard = _Shard(table, width)
            rows = _rows(asked["vector"], width)
            for anchor, row, turned in zip(asked.drop_columns("vector").to_pylist(), rows, rotated(rows)):
                found.extend(search(shard, {**anchor, "row": row}, *shard.intervals(turned)))
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)

    left = anchors.withColumn("tile", dealt(tiles)).withColumn("shard", every(shards))
    right = coded.withColumn("shard", dealt(shards)).withColumn("tile", every(tiles))
    return left.groupBy("shard", "tile").cogroup(right.groupBy("shard", "tile")).applyInArrow(tile, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, shard_rows: int = 16384, tile_rows: int = 4096) -> DataFrame:
    """The hardest negatives of every anchor's nearest positives.

    ``vectors`` has ``vec_id``, an integer ``label`` and an integer array ``vector``; rows where one is null
    take no part, other columns are ignored, and shorter vectors count as padded with zeros.  Scores
    are inner products with the anchor; higher ones come first, and of equal ones the smaller id.  An anchor's
    positives are its first ``positives`` other rows of the same label.  A positive's negatives are the first
    ``negatives`` rows of other labels whose score is between ``least_percent`` and ``most_percent`` of
    the positive's.  There may be fewer, or none; then the pair gives no row.  Of rows that repeat an
    id, the one with the smallest vector and label counts.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    number, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width, shards = max(1, width or 0), max(1, math.ceil(number / shard_rows))
    coded = saved(usable.mapInArrow(_encode(width), _CODED))
    # Rows that repeat an anchor's id are settled as in the shards.
    anchors = saved(usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("one"))
                    .select("vec_id", "one.label", "one.vector"))

    pairs = _over_shards(anchors, coded, width, lambda *asked: _nearest_alike(*asked, positives),
                         "anchor_id long, positive_id long, score long", shards, tile_rows)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    lists = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asked = saved(anchors.join(lists, "vec_id"))

    def search(shard: _Shard, anchor: dict, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        anchor["positives"] = [tuple(pair.values()) for pair in anchor["positives"]]
        return _hardest_unlike(shard, anchor, low, high, negatives, least_percent, most_percent)

    found = _over_shards(asked, coded, width, search, "anchor_id long, positive_id long, positive_score long, "
                         "negative_id long, negative_score long", shards, tile_rows)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
