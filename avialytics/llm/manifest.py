"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree,
whose root stands for the whole table.  A tree is built level by level.  Every run of ``fanout``
neighbours is one parent row that holds its children side by side, a column for each slot,
filled by conditional aggregates.  The parent's hash is that of its concatenated columns, and
leaving out a child's own column gives the child's siblings.  On the way down again, every node
adds its siblings to what its parent needs to reach the root.

Nodes are dealt by tree and position, so no task holds a whole group.  Positions come from
one range-partitioned sort of all leaves and a running count over its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avialytics.llm.columns import saved
from avialytics.operators.relational import broadcast_if_small

def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values, each as its length in UTF-8 bytes, a colon and the value, or ``-``
    for null, so that no two rows read alike."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _placed(nodes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Adds ``place``, each node's position in its ``tree`` from 0, and ``size``, the tree's number of nodes."""
    ordered = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("row_number", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("row_number", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("size"))
    return (ordered.join(broadcast_if_small(parts), ["tree", "part"])
            .withColumn("place", F.col("row_number") + F.col("shift")).drop("row_number", "part", "shift"))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row for each run of ``fanout`` nodes of unfinished trees, with its children in ``slots``."""
    slot = F.pmod("place", F.lit(fanout))
    names = [f"slot_{number}" for number in range(fanout)]
    runs = nodes.where("size > 1").groupBy(
        "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size")
    ).agg(*[F.first(F.when(slot == number, F.col("node")), ignorenulls=True).alias(name)
            for number, name in enumerate(names)])
    digest = F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in names]), 256)
    return runs.select("tree", "place", "size", F.struct(digest.alias("digest")).alias("node"),
                       F.array_compact(F.array(*names)).alias("slots"))


def _climbed(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The leaves and every level of parents above them, up to trees of one node each."""
    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(saved(_parents(levels[-1], fanout)))
        size = -(-size // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's last node."""
    found = [level.where("size = 1").select("tree", F.col("node")["digest"].alias("digest")) for level in levels]
    return reduce(DataFrame.unionByName, found)


def _descended(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's ``node`` and ``path``.  ``tops`` gives each tree's ``path`` from its top on, and columns
    that all its leaves take over."""
    own = ["tree", "place", "node", *[name for name in tops.columns if name != "tree"]]
    tops = broadcast_if_small(tops)
    reached = levels[-1].where("size = 1").join(tops, "tree").select(own)
    digests = F.transform("slots", lambda child: child["digest"])
    siblings = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("slot")), "").alias("before"),
                        F.array_join(F.slice("digests", F.col("slot") + 2, F.size("digests")), "").alias("after"))
    for parents, below in zip(levels[:0:-1], levels[-2::-1]):
        opened = (reached.drop("node").join(parents.select("tree", "place", "slots"), ["tree", "place"])
                  .select("*", digests.alias("digests"), F.posexplode("slots").alias("slot", "node"))
                  .withColumn("place", F.col("place") * fanout + F.col("slot"))
                  .withColumn("path", F.concat(F.array(siblings), F.col("path"))).select(own))
        reached = opened.unionByName(below.where("size = 1").join(tops, "tree").select(own))
    return reached


def merkle_manifest(rows: DataFrame, group: str, order: Sequence[str], fanout: int = 16) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that have a ``leaf``, a digest as hexadecimal text.

    Rows of one ``group`` (null is one) ascend by ``order``, nulls first, and then by leaf.  While a
    level has several nodes, every ``fanout`` neighbours, in the last run perhaps fewer, become the
    hash of their joined digests; the one that remains is the group's ``subroot``.  The subroots, by
    group with null first, give the ``root`` in the same way.  ``path`` lists, from the leaf up, the
    siblings' digests ``before`` and ``after`` the node that leads to this row (see :func:`folded`).

    Any row counts, repeated ones too, which are neighbours.  Columns with the added names are
    replaced, others are kept whatever their names.  An empty table gives no rows.
    """
    columns = [name for name in rows.columns if name not in ("subroot", "root", "path")]
    kept = [name for name in columns if name != "leaf"]
    by_group = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(by_group.alias("tree"), F.struct(F.col("leaf").alias("digest"), F.struct(*kept).alias("row")).alias("node"))
    digest = F.col("node")["digest"]
    levels = _climbed(_placed(leaves, [*[F.col("node")["row"][name] for name in order], digest]), fanout)

    subroots = _tops(levels)
    upper = subroots.select(F.lit("").alias("tree"), F.struct("digest", "tree").alias("node"))
    upper = _climbed(_placed(upper, [F.col("node")["tree"]]), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    proven = _descended(upper, _tops(upper).select("tree", F.col("digest").alias("root"), nothing.alias("path")), fanout)
    proven = proven.select(F.col("node")["tree"].alias("tree"), digest.alias("subroot"), "root", "path")
    found = _descended(levels, proven, fanout)
    return found.select(*[(digest if name == "leaf" else F.col("node")["row"][name]).alias(name) for name in columns],
                        "subroot", "root", "path")


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that ``leaf`` leads to along ``path``.  It equals the manifest's root only if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """One hash of all siblings on the path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
