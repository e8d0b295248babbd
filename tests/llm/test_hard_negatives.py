"""Hard-negative mining against all products, on vectors built here."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from avialytics.llm import hard_negatives, top_k


def mined(vectors, anchors, positives=5, negatives=10, least=30, most=90):
    """All (anchor, positive, rank, negative, scores) from {id: (label, vector)}."""
    found = set()
    for anchor in anchors:
        label, own = vectors[anchor]
        ranked = sorted((-int(np.dot(own, vector)), i) for i, (_, vector) in vectors.items())
        alike = [(i, -score) for score, i in ranked if vectors[i][0] == label and i != anchor][:positives]
        for positive, score in alike:
            unlike = [(i, -other) for other, i in ranked
                      if vectors[i][0] != label and least * score <= -100 * other <= most * score][:negatives]
            found |= {(anchor, positive, rank + 1, i, score, other) for rank, (i, other) in enumerate(unlike)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "tile_rows": 3}])
def test_mining_equals_all_products(spark, sizes):
    draw = np.random.default_rng(4)
    # A third of the rows share a label, vectors lie in groups, and small numbers make ties.
    centres = draw.integers(-4, 5, (6, 20))
    vectors = {i: (0 if i % 3 == 0 else i % 5, (centres[i % 6] + draw.integers(-1, 2, 20)).tolist()) for i in range(240)}
    table = spark.createDataFrame([(i, *own) for i, own in vectors.items()], "vec_id long, label int, vector array<long>")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()
    assert len(got) > 100 and {tuple(row) for row in got} == mined(vectors, range(0, 240, 10))


def test_rows_that_take_no_part(spark):
    draw = np.random.default_rng(5)
    rows = [(i, i % 4, draw.normal(size=12).tolist(), "x") for i in range(300)]
    odd = [(300, 1, None, None), (400, 1, [1.0, None] * 6, None), (500, 1, [float("nan")] * 12, None),
           (600, None, [1.0] * 12, None), (700, 2, [float("inf")] * 12, None), (None, 2, [1.0] * 12, None)]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, label int, own array<double>, code string")
    vectors = {i: (label, [int(np.floor(256 * x)) for x in own]) for i, label, own, _ in rows}
    got = hard_negatives.hard_negatives(table.withColumn("vector", top_k.quantised("own")), F.col("vec_id") % 100 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == mined(vectors, (0, 100, 200))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1, 2]), (2, 2, []), (3, 1, [0, 0])], empty.schema)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 2


def test_intervals_hold_every_score_and_narrow_the_search():
    draw = np.random.default_rng(6)
    rows = draw.integers(-300, 300, (500, 64))
    rows[0] = 0
    table = pa.table({"vec_id": range(500), "label": [0] * 500, "vector": pa.array(rows.tolist(), pa.list_(pa.int64()))})
    coded = pa.Table.from_batches(hard_negatives._encode(64)(iter(table.to_batches())))
    shard = hard_negatives._Shard(coded, 64)
    turned = hard_negatives.rotated(rows)
    assert np.allclose(turned @ turned.T, rows @ rows.T)
    for own, anchor in zip(rows[:50], turned):
        low, high = shard.intervals(anchor)
        scores = rows @ own
        assert (low <= scores).all() and (scores <= high).all()
        # Without codes, an interval is twice the product of both lengths wide.
        assert (high - low).mean() <= 1 + 1.3 * np.linalg.norm(own) * np.linalg.norm(rows, axis=1).mean()
