"""Similar documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the document by n-gram incidence matrix with
its transpose.  Only blocks of that product that can hold a similar pair are computed:

* Documents with the same set of n-grams are one row of the matrix.
* Two sets that are similar enough share one of their few rarest n-grams (so many that the
  rest can't make up the overlap they need), so each such n-gram shared by several documents
  names a group, and groups with the same members count once.
* Groups that overlap are joined while the result stays small.
* A group is cut into tiles of bounded size.  A task multiplies the incidence rows of two
  tiles, a range of n-grams at a time, and adds up the overlaps.  Pairs below the overlap that
  their sizes call for are discarded.  Of the rest, a tile returns just enough links to keep
  its connected documents together, so a large group of near copies gives a link for each
  document, not for each pair.
* Very large groups are compared in rounds that leave out pairs connected before.

How many documents hold an n-gram is counted for a part of all hash values, several times as many
as a document needs rare ones; n-grams outside it are chosen last.  Most documents have enough
n-grams of their own in that part, and are done.  The order is the same for all documents, so the
part's size changes the work and not the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avialytics.llm.blocks import ROWS, as_table, packed_row, text_columns, text_row, unpacked_keys, unpacked_numbers
from avialytics.llm.byte_grams import tally
from avialytics.llm.columns import as_lists, saved, slices, text_or_empty
from avialytics.operators.components import connected_components

_MIX = np.uint64(0x9E3779B97F4A7C15)
# n-grams multiplied at once.
_COLUMNS = 1 << 12
# Bytes of text that a task splits into n-grams at once.
_PART = 1 << 21


def ngram_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams of ``words`` words, A-Z lower-cased.
    A shorter text is one n-gram, a text without words none."""
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for offset in range(width):
        mixed = (mixed ^ hashes[offset:len(tokens) - width + 1 + offset]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _split(words: int, known: np.uint64, shards: int, block_bytes: int):
    """Blocks of documents, and how many of a block's documents hold each n-gram below ``known``.

    A block's texts are passed on a part at a time, so a task holds one part of them besides the block's n-grams.
    A shard has a range of n-grams."""
    bounds = np.array([int(known) * shard // shards for shard in range(1, shards)], np.uint64)

    def counted(found: list[np.ndarray], number: int) -> pa.Table:
        held = np.concatenate(found)
        found.clear()
        held.sort()
        starts = np.flatnonzero(np.r_[True, held[1:] != held[:-1]][:len(held)])
        keys, times = held[starts], np.diff(starts, append=len(held))
        del held, starts
        cuts = np.r_[0, np.searchsorted(keys, bounds), len(keys)]
        return as_table([packed_row(number, "ngram", shard, keys[a:b], times[a:b])
                         for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]).combine_chunks()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        found, held = [], 0
        for part in (part for batch in batches for part in slices(batch, most=min(_PART, block_bytes))):
            texts = part.column("text").cast(pa.binary())
            yield from as_table([text_row(number, {"doc_id": part.column("doc_id"), "text": texts})]).to_batches()
            sets = [ngram_set(text.as_py(), words) for text in texts]
            found.append(np.concatenate([own[:np.searchsorted(own, known)] for own in sets]))
            held += pc.sum(pc.binary_length(texts)).as_py()
            del sets
            if held >= block_bytes:
                yield from counted(found, number).to_batches()
                held, number = 0, number + 1
        if found:
            yield from counted(found, number).to_batches()
    return split


def _shared_ngrams(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """For each block: those of its n-grams that several documents of the corpus hold, and how many."""
    keys = unpacked_keys(parts["keys"])
    distinct, totals = tally(keys, unpacked_numbers(parts["numbers"], np.int64))
    distinct, totals = distinct[totals > 1], totals[totals > 1]
    rows = []
    for block, own in zip(parts["block"].to_pylist(), keys):
        common, _, at = np.intersect1d(own, distinct, assume_unique=True, return_indices=True)
        if len(common):
            rows.append(packed_row(block, "ngram", 0, common, totals[at]))
    return as_table(rows)


def _rarest(words: int, percent: int, known: np.uint64):
    """For each document: its number of n-grams, a fingerprint of the set, those of its rarest
    n-grams that others may hold, and the whole set if there are any."""
    def chosen(docs: pa.Table, shared: np.ndarray, times: np.ndarray) -> pa.Table:
        sizes, prints, rarest, sets = [], [], [np.zeros(0, np.uint64)], []
        for value in docs["text"]:
            own = ngram_set(value.as_py(), words)
            holders = np.where(own < known, 1, np.iinfo(np.int64).max)
            if len(shared):
                at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
                holders = np.where(shared[at] == own, times[at], holders)
            rare = np.argsort(holders, kind="stable")[:len(own) - -(-percent * len(own) // 100) + 1]
            rare = own[rare[holders[rare] > 1]]
            sizes.append(len(own))
            prints.append(xxhash.xxh3_128_digest(own.tobytes()))
            rarest.append(rare)
            sets.append(own.tobytes() if len(rare) else None)
        lists = as_lists(np.concatenate(rarest).view(np.int64), np.array([len(x) for x in rarest[1:]], np.int64), pa.int64())
        return pa.table([docs["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists,
                         pa.array(sets, pa.binary())], names=["doc_id", "n_ngrams", "print", "rarest", "ngrams"])

    def choose(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if answers.num_rows:
            shared = np.concatenate(unpacked_keys(answers["keys"]))
            order = np.argsort(shared)
            shared, times = shared[order], np.concatenate(unpacked_numbers(answers["numbers"], np.int64))[order]
        return pa.concat_tables([chosen(text_columns(texts.slice(at, 1)), shared, times) for at in range(texts.num_rows)])
    return choose


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share: the product of their incidence rows, added up over
    ranges of members."""
    rows = [*left, *right]
    lengths = [len(row) for row in rows]
    members, column = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), lengths)
    shared = np.bincount(column, minlength=len(members)) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((len(rows), column[b - 1] - start + 1), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        total += block[:len(left)] @ block[len(left):].T
    return total


def _spanning(similar: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a symmetric relation that keep its connected members together."""
    pairs, waiting = [], np.ones(len(similar), bool)
    for start in range(len(similar)):
        if waiting[start]:
            waiting[start] = False
            reached = [start]
            while reached:
                at = reached.pop()
                found = np.flatnonzero(similar[at] & waiting)
                waiting[found] = False
                pairs += [(at, other) for other in found.tolist()]
                reached += found.tolist()
    return pairs


def _links(percent: int):
    def tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("row_tile", "ascending"), ("column_tile", "ascending")])
        names = np.stack([rows[name].to_numpy() for name in ("bucket", "row_tile", "column_tile")])
        starts = np.flatnonzero(np.r_[True, (names[:, 1:] != names[:, :-1]).any(axis=0)])
        docs, own_tile = rows["doc_id"].to_numpy(), rows["tile"].to_numpy()
        sets = [np.frombuffer(value, np.uint64) for value in rows["ngrams"].to_pylist()]
        left, right = [], []
        for a, b in zip(starts, np.r_[starts[1:], len(docs)]):
            order = a + np.argsort(own_tile[a:b], kind="stable")
            size = np.array([len(sets[at]) for at in order])
            # Two different tiles need only the products between them.
            first = np.count_nonzero(own_tile[a:b] == own_tile[order[0]])
            one_tile = names[1, a] == names[2, a]
            if not one_tile and first == b - a:
                continue
            cut = 0 if one_tile else first
            own = [sets[at] for at in order]
            shared = overlaps(own if one_tile else own[:cut], own[cut:])
            rows_size = size if one_tile else size[:cut]
            similar = 100 * shared.astype(np.int64) >= percent * (
                rows_size[:, None] + size[None, cut:] - shared.astype(np.int64))
            if not one_tile:
                whole = np.zeros((b - a, b - a), bool)
                whole[:cut, cut:] = similar
                similar = whole | whole.T
            for i, j in _spanning(similar):
                left.append(docs[order[i]])
                right.append(docs[order[j]])
        return pa.table([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["left", "right"])
    return tiles


# A document's weight in a tile: long ones count as several.
_WEIGHT = "greatest(1D, n_ngrams / 2000)"


def _dealt(buckets: DataFrame, tile_rows: int) -> DataFrame:
    """Each group's documents, once for every pair of tiles they take part in, and the ``cell``
    that works on the pair.

    A tile holds about ``tile_rows`` documents, one of over 2,000 n-grams counting as several.  Two tiles of
    documents that are ``settled``, so connected with each other already, are no pair.  The number of cells
    follows what there is to compare, so a larger group means more cells and not larger ones."""
    groups = buckets.groupBy("bucket").agg(*[F.coalesce(F.sum(F.when(part, F.expr(_WEIGHT))), F.lit(0.0)).alias(name) for name, part in
                                             (("open_weight", ~F.col("settled")), ("settled_weight", F.col("settled")))])
    groups = saved(groups.withColumns({"open_tiles": F.ceil(F.col("open_weight") / tile_rows),
                                       "settled_tiles": F.ceil(F.col("settled_weight") / tile_rows)}))
    place, every = F.xxhash64("doc_id", "bucket"), F.col("open_tiles") + F.col("settled_tiles")
    tile = F.when(F.col("settled"), F.col("open_tiles") + F.pmod(place, F.nullif("settled_tiles", F.lit(0)))).otherwise(
        F.pmod(place, F.nullif("open_tiles", F.lit(0))))
    others = F.when(F.col("settled"), F.col("open_tiles")).otherwise(every)
    spread = (buckets.join(groups, "bucket").withColumn("tile", tile).where(others > 0)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
              .select("bucket", "doc_id", "tile", F.least("tile", "other").alias("row_tile"),
                      F.greatest("tile", "other").alias("column_tile")))
    work = F.sum(every * F.col("open_weight") + F.col("open_tiles") * F.col("settled_weight"))
    cells = max(8, math.ceil((groups.agg(work).first()[0] or 0) / (8 * tile_rows)))
    return spread.withColumn("cell", F.pmod(F.xxhash64("bucket", "row_tile", "column_tile"), F.lit(cells)))


def _links_within(buckets: DataFrame, sets: DataFrame, percent: int, tile_rows: int, joint_rows: int) -> DataFrame:
    """Enough links to connect all similar documents of each group.

    In groups of up to ``joint_rows`` every pair is compared.  In a larger one, small parts come first, each by
    itself; most near copies are connected then.  One document of each connected set is compared
    with those of the others.  What is connected with the largest set by now needs no more comparisons within it: only
    the remaining documents meet all others.
    """
    def compared(groups: DataFrame) -> DataFrame:
        return saved(_dealt(groups, tile_rows).join(sets.select("doc_id", "ngrams"), "doc_id")
                     .groupBy("cell").applyInArrow(_links(percent), "left long, right long"))

    def connected(links: DataFrame) -> DataFrame:
        own = connected_components(links).withColumnRenamed("node", "doc_id")
        return saved(large.join(own, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))

    groups = saved(buckets.groupBy("bucket").agg(F.sum(F.expr(_WEIGHT)).alias("weight")).where(F.col("weight") > joint_rows))
    buckets = buckets.withColumn("settled", F.lit(False))
    links = compared(buckets.join(groups, "bucket", "left_anti"))
    if groups.isEmpty():
        return links
    large = saved(buckets.join(groups, "bucket"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(2 * F.col("weight") / tile_rows))
    links = links.unionByName(compared(large.withColumn("bucket", F.xxhash64("bucket", part))))
    heads = connected(links).groupBy("bucket", "component").agg(F.min(F.struct("doc_id", "n_ngrams")).alias("head"))
    links = links.unionByName(compared(heads.select("bucket", "head.*", F.lit(False).alias("settled"))))
    known = connected(links)
    largest = (known.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
               .where("components > 1"))
    rest = known.join(largest, "bucket").withColumn("settled", F.col("component") == F.col("largest"))
    return links.unionByName(compared(rest.select("bucket", "doc_id", "n_ngrams", "settled")))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, tile_rows: int = 512, joint_rows: int = 8192,
                      block_bytes: int = 1 << 24) -> DataFrame:
    """Groups documents linked by a similarity of at least ``percent`` / 100.

    Words are separated by ASCII white space and compared with A-Z lower-cased.  A document's set
    holds its distinct n-grams of ``words`` words; with fewer words, the whole text is one.  Two
    documents are linked when ``100 * shared >= percent * union``, and grouped when links lead
    from one to the other.  No link is missed.  Null texts, and texts without words, have an
    empty set and are linked with nothing.  ``doc_id`` must be an integer; rows without one are
    alone.  Repeated rows are equal documents.

    Returns one row per document: ``doc_id``, ``n_ngrams`` and ``component_id``, the smallest
    ``doc_id`` of its group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    # A shard holds its keys several times over while it adds them up, so it is smaller than a block.
    shards = max(8, math.ceil(4 * size / block_bytes))
    known = np.uint64(min(0.9, 3 * (100 - percent) / 100) * 2.0 ** 64)
    blocks = saved(texts.mapInArrow(_split(words, known, shards, block_bytes), ROWS))
    answers = blocks.where("part = 'ngram'").groupBy("shard").applyInArrow(_shared_ngrams, ROWS)
    rows = saved(blocks.where("part = 'text'").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _rarest(words, percent, known),
        "doc_id long, n_ngrams long, print binary, rarest array<long>, ngrams binary"))

    # Equal sets are one row of the matrix, under their smallest id.
    equal = rows.where("n_ngrams > 0 and doc_id is not null")
    classes = saved(equal.groupBy("print", "n_ngrams").agg(F.min("doc_id").alias("doc_id")))
    rarest = (rows.where("ngrams is not null").select("doc_id", "print", "rarest")
              .join(classes.select("doc_id", "print"), ["doc_id", "print"], "left_semi").dropDuplicates(["doc_id"])
              .select("doc_id", F.explode("rarest").alias("ngram")))
    shared = (rarest.groupBy("ngram").agg(F.count(F.lit(1)).alias("members"),
                                          F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("list"))
              .where("members > 1").groupBy("members", "list").agg(F.min("ngram").alias("ngram")))
    buckets = saved(rarest.join(shared.select("ngram"), "ngram")
                    .select(F.col("ngram").alias("bucket"), "doc_id"))

    # Groups that overlap are worked on as one while that is small enough, so that a document
    # whose many rare n-grams name as many groups is sent once.
    first = buckets.groupBy("bucket").agg(F.min("doc_id").alias("left"))
    whole = connected_components(buckets.join(first, "bucket").select("left", F.col("doc_id").alias("right")))
    small = (whole.join(whole.groupBy("component").agg(F.count(F.lit(1)).alias("joint")), "component")
             .where(F.col("joint") <= joint_rows).select(F.col("node").alias("doc_id"), "component"))
    buckets = buckets.join(small, "doc_id", "left").select(F.coalesce("component", "bucket").alias("bucket"), "doc_id")
    sets = rows.where("ngrams is not null").dropDuplicates(["doc_id"]).select("doc_id", "n_ngrams", "ngrams")
    buckets = saved(buckets.distinct().join(sets.select("doc_id", "n_ngrams"), "doc_id"))
    links = _links_within(buckets, sets, percent, tile_rows, joint_rows)

    grouped = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    named = (classes.join(grouped, "doc_id", "left")
             .select("print", "n_ngrams", F.coalesce("component", "doc_id").alias("component_id")))
    alone = rows.where("n_ngrams = 0 or doc_id is null").select(
        "doc_id", "n_ngrams", F.col("doc_id").alias("component_id"))
    return equal.join(named, ["print", "n_ngrams"]).select("doc_id", "n_ngrams", "component_id").unionByName(alone)
