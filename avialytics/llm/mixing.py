"""Mixing sources to target weights, in plain DataFrame operations.

Every source gets a share of the mix in proportion to its weight, but is repeated
``max_epochs`` times at most; what a clamped source can't take is shared among the others
in proportion to their weights until none is over its cap.  The end state of that is one
water level: target = min(cap, level * weight), which a running sum over the sources in
the order in which they fill up gives directly.

A source's target is then met by whole repetitions of all its documents and one more of
those that come first in a seeded shuffle.  The document at the cut is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avialytics.llm.columns import set_aside
from avialytics.operators.relational import broadcast_if_small

# Cells of the seeded order, per source: their sums bound what a source's window reads.
_CELLS = 1 << 20


def source_targets(sizes: DataFrame, total: Column | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table of sources with ``source_size`` and ``weight``.

    ``total`` is what all targets add up to, by default the sum of all sizes; when every
    source is at its cap they add up to less.  One row per source, so the window over all
    of them is as small as the list of sources.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    everything = Window.partitionBy(F.lit(0))
    fills_up = everything.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = fills_up.rowsBetween(Window.unboundedPreceding, -1)
    after = fills_up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    size = F.sum("source_size").over(everything) if total is None else total
    level = ((size - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The level is that of the first source that does not fill up.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct("place", "level"))).over(everything)
    ranked = sizes.withColumns({"level": level, "place": F.row_number().over(fills_up)})
    return (ranked.withColumn("open_level", open_level["level"])
            .withColumn("target", F.least(cap, F.coalesce(F.col("open_level") * F.col("weight"), cap)))
            .drop("level", "place", "open_level"))


def mix_sources(documents: DataFrame, size: Column, weight: Column, seed: int = 0,
                max_epochs: float = 3.0) -> DataFrame:
    """How much of each document a weighted mix of the sources takes.

    ``size`` measures a document (words, say).  ``weight`` is worked out on a table with one
    row per source, holding ``source`` and ``place``, its position by code point from 0 with
    null last; null is a source like any other.  The same rows and ``seed`` give the same
    mix, whatever their order or partitions.  Rows that repeat an id fall into the same
    place of the order and are taken one after the other.  Empty documents take nothing.

    Returns the columns of ``documents`` with ``size``, ``source_size``, ``target`` (the
    source's) and ``taken``: the repetitions' total size, ``max_epochs`` times ``size`` at most.
    """
    documents = documents.drop("size", "source_size", "target", "taken")
    aside, back = set_aside(documents)
    measured = documents.select(*aside, "doc_id", "source", size.cast("long").alias("size"))
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(_CELLS))
    keyed = measured.withColumn("cell", cell)
    cells = keyed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    by_code_point = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weighed = (sources.withColumn("place", F.row_number().over(by_code_point) - 1)
               .withColumn("weight", weight.cast("double")))
    targets = source_targets(weighed, max_epochs=max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("whole", whole)
               .withColumn("extra", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
               .select(F.col("source").alias("of_source"), "source_size", "target", "whole", "extra"))
    # One row per source: measured, so that neither cells nor documents are shuffled by source for it.
    targets = broadcast_if_small(targets)

    # The cell in which a source's extra share ends, and what comes before it.
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cut = (cells.withColumn("before", F.coalesce(F.sum("cell_size").over(running), F.lit(0)))
           .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
           .where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("cell_size")))
           .select("of_source", F.col("cell").alias("cut_cell"), "before"))
    cut = (targets.join(cut.select(F.col("of_source").alias("cut_source"), "cut_cell", "before"),
                        F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"))
    cut = broadcast_if_small(cut)

    placed = keyed.join(cut, F.col("source").eqNullSafe(F.col("of_source")))
    at_cut = F.col("cell") == F.col("cut_cell")
    # Only rows of the cut cells share a window; all others are alone in theirs by row.
    in_cell = Window.partitionBy("source", "cell").orderBy("doc_id", "size")
    beside = placed.where(at_cut).withColumn(
        "room", F.col("extra") - F.col("before")
        - F.coalesce(F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    beside = beside.withColumn("more", F.greatest(F.lit(0), F.least("size", "room"))).drop("room")
    clear = placed.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "more", F.when(F.coalesce(F.col("cell") < F.col("cut_cell"), F.col("extra") > 0), F.col("size")).otherwise(0))
    return clear.unionByName(beside).select(
        *back, "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken"))
