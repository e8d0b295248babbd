"""Exact nearest vectors by inner product, as tiled matrix products.

Vectors are dealt by a hash of their id into shards of bounded size, queries into
tiles of bounded size.  Every query tile meets every shard once: that task multiplies
the two matrices and keeps each query's best ``k`` of the shard.  The short lists are
then merged as a tree, ``fan_in`` shards at a time, so no task sees more than
``fan_in * k`` candidates of a query.

Work grows with queries times vectors, which an exact search over a stated query set
needs; what moves is one copy of the vectors per query tile and one copy of the
queries per shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avialytics.llm.columns import flat_lists

_FOUND = "query_id long, vec_id long, score long, shard long"
# Scores held at once while a tile is multiplied.
_SCORES = 1 << 23


def quantised(vector: str, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``, computed in double; null for vectors that
    are null or hold a null, NaN or infinite component."""
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows, shorter ones padded with zeros.
    Of rows that repeat an id, the one with the smallest vector counts."""
    ids = table["vec_id"].to_numpy()
    values, lengths = flat_lists(table["vector"])
    rows = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*rows.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], rows[order]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products; in double, which BLAS multiplies, where that is exact."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if largest < 2.0 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Column numbers of each row's ``k`` highest scores, ties to the left."""
    n = scores.shape[1]
    if n <= k:
        return np.argsort(-scores, axis=1, kind="stable")
    if float(np.abs(scores).max(initial=0)) * n < 2.0 ** 62:
        # One key for score and position has no ties, so a partial selection is exact.
        keys = scores * n + np.arange(n - 1, -1, -1)
        return np.argpartition(keys, n - k, axis=1)[:, n - k:]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _search(k: int):
    def tile(key, queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and shard.num_rows:
            query_ids, left = _matrix(queries)
            ids, right = _matrix(shard)
            parts = []
            step = max(1, _SCORES // len(ids))
            for start in range(0, len(query_ids), step):
                own = query_ids[start:start + step]
                scores = _product(left[start:start + step], right)
                # One more than asked for, since the query itself may be among them.
                best = _best(scores, k + 1)
                asked = np.repeat(own, best.shape[1])
                hits = ids[best.ravel()]
                values = np.take_along_axis(scores, best, axis=1).ravel()
                other = hits != asked
                parts.append((asked[other], hits[other], values[other]))
            found = [np.concatenate(column) for column in zip(*parts)]
        shard_id = np.full(len(found[0]), key[0].as_py(), np.int64)
        return pa.table([*map(pa.array, found), pa.array(shard_id)],
                        names=["query_id", "vec_id", "score", "shard"])
    return tile


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 16384,
                query_rows: int = 4096, fan_in: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; rows where either is null
    take no part, other columns are ignored.  Rows that satisfy ``is_query`` are the
    queries; every other row is a candidate, and so are the other queries.  A query never
    finds its own id.  Ties go to the smaller id.  Fewer than ``k`` candidates give a
    shorter list, an empty table gives no rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    queries = usable.where(is_query).select("vec_id", "vector")
    # Renamed onto themselves: both sides of a cogroup need columns of their own.
    candidates = usable.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))
    shards = max(1, math.ceil(candidates.count() / shard_rows))
    tiles = max(1, math.ceil(queries.count() / query_rows))

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    left = queries.withColumn("tile", dealt("vec_id", tiles)).withColumn("shard", every(shards))
    right = candidates.withColumn("shard", dealt("vec_id", shards)).withColumn("tile", every(tiles))
    lists = (left.groupBy("shard", "tile").cogroup(right.groupBy("shard", "tile"))
             .applyInArrow(_search(k), _FOUND))
    best_first = [F.desc("score"), F.asc("vec_id")]
    while True:
        shards = math.ceil(shards / fan_in)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / fan_in))
        order = Window.partitionBy("query_id", "shard").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")
