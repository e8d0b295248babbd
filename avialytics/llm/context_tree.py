"""Text likelihoods from a context-tree-weighted model of bytes.

A byte is eight binary decisions, one for each prefix of its bits.  Every decision has a
tree of contexts, the bytes before it up to ``depth``; each node estimates its bit by
Krichevsky-Trofimov counts.  Context-tree weighting mixes the estimates along a path by how
well each node explains the whole training text against its children.

The corpus is worked on in blocks of documents.  A block sends its distinct words and
n-grams with their training counts, gets the totals and probabilities back, and scores its
documents from them, so what moves is far less than a row for each word or byte, and no
task or executor ever holds the whole model.  Contexts are grouped by their last two bytes;
the top of the trees, at most 65,536 contexts, is joined on the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avialytics.llm.blocks import (ROWS, as_table, by_shard, packed_row, text_columns, text_row, unpacked_keys,
                                   unpacked_numbers)
from avialytics.llm.byte_grams import Table, gram_counts, grams, tally
from avialytics.llm.columns import saved, text_or_empty, utf8_rows

_SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
_TOP = "last int, node int, zeros double, ones double, weighted double"
_END_WORD = b"\n"


def _ending(packed: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each gram, by the last two bytes of its context."""
    pair = (packed >> np.uint64(8)) & np.uint64(0xFFFF)
    return ((pair * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(shards)).astype(np.int64)


def _word_counts(texts: list[bytes]) -> Counter:
    words = Counter({_END_WORD: len(texts)})
    for text in texts:
        words.update(text.split())
    return words


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _blocks(depth: int, shards: int, block_bytes: int):
    def block(docs: list, texts: list[bytes], trained: list[bool], number: int) -> pa.RecordBatch:
        inside = [text for text, used in zip(texts, trained) if used]
        words = _word_counts(inside)
        words.update(dict.fromkeys(_word_counts([t for t, used in zip(texts, trained) if not used]), 0))
        keys, counts = tally([_word_keys(list(words))], [np.fromiter(words.values(), np.int64, len(words))])
        rows = by_shard("word", number, (keys % np.uint64(shards)).astype(np.int64), keys, counts)
        known, seen = gram_counts(inside, depth)
        other, _ = gram_counts([text for text, used in zip(texts, trained) if not used], depth)
        packed, seen = tally([known, other], [seen, np.zeros(len(other), np.int64)])
        rows += by_shard("gram", number, _ending(packed, shards), packed, seen)
        rows.append(text_row(number, {"doc_id": pa.array(docs, pa.int64()), "text": pa.array(texts, pa.binary()),
                                      "trained": pa.array(trained)}))
        return as_table(rows).combine_chunks().to_batches()[0]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, texts, trained, held = [], [], [], 0
        for batch in batches:
            for doc, text, used in zip(batch.column("doc_id").to_pylist(), utf8_rows(batch.column("text")),
                                       batch.column("trained").to_pylist()):
                docs.append(doc)
                texts.append(text.lower())
                trained.append(used)
                held += len(text)
                if held >= block_bytes:
                    yield block(docs, texts, trained, number)
                    docs, texts, trained, held, number = [], [], [], 0, number + 1
        if docs:
            yield block(docs, texts, trained, number)
    return split


def _word_totals(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """Training counts of one shard's words over all blocks, for each block's own words; and a
    row under block -1 with the shard's number of training tokens and distinct words."""
    keys, counts = unpacked_keys(parts["keys"]), unpacked_numbers(parts["numbers"], np.int64)
    distinct, totals = tally(keys, counts)
    rows = [packed_row(-1, "word", 0, keys[0][:0], np.array([totals.sum(), np.count_nonzero(totals)]))]
    for block, own in zip(parts["block"].to_pylist(), keys):
        rows.append(packed_row(block, "word", 0, own, totals[np.searchsorted(distinct, own)]))
    return as_table(rows)


def _gram_totals(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    return as_table([packed_row(0, "gram", key[0].as_py(), *tally(unpacked_keys(parts["keys"]), unpacked_numbers(parts["numbers"], np.int64)))])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up where it is accurate."""
    low = np.log(x)
    for step in range(1, 8):
        low = low + np.log(x + step)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - low


def _kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to all bits of a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class BitTrees:
    """The context trees of one bit position, over distinct grams and their counts.

    Grams are sorted by the bits already known and then by context, nearest byte first, so
    the grams below any node lie together.
    """

    def __init__(self, packed: np.ndarray, counts: np.ndarray, depth: int, bit: int, first: int):
        byte = packed & np.uint64(0xFF)
        order_key = byte >> np.uint64(8 - bit)
        for back in range(1, depth + 1):
            order_key = (order_key << np.uint64(8)) | ((packed >> np.uint64(8 * back)) & np.uint64(0xFF))
        self.order = np.argsort(order_key, kind="stable")
        self.sorted_keys = order_key[self.order]
        self.ones = ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)[self.order]
        counts = counts[self.order]
        self.levels = []
        below = None
        for level in range(depth, first - 1, -1):
            prefix = self.sorted_keys >> np.uint64(8 * (depth - level))
            new = np.r_[True, prefix[1:] != prefix[:-1]]
            starts, node = np.flatnonzero(new), np.cumsum(new) - 1
            ones = np.add.reduceat(np.where(self.ones, counts, 0), starts).astype(float)
            zeros = np.add.reduceat(np.where(self.ones, 0, counts), starts).astype(float)
            weighted = own = _kt_block(zeros, ones)
            stop = np.ones(len(starts))
            if below is not None:
                children = np.add.reduceat(below[0], below[1][starts])
                weighted = np.logaddexp(own, children) - math.log(2)
                stop = np.exp(own - math.log(2) - weighted)
            below = (weighted, node)
            self.levels.append((node, starts, zeros, ones, weighted, stop))

    def likelihood(self) -> np.ndarray:
        """Each gram's probability of its own bit, mixed from the deepest context up."""
        mixed = None
        for node, _, zeros, ones, _, stop in self.levels:
            own = (np.where(self.ones, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1.0)[node]
            mixed = own if mixed is None else stop[node] * own + (1 - stop[node]) * mixed
        return mixed


def _last_byte(trees: BitTrees, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each gram in tree order: its context's last byte and the number of its bit decision."""
    return ((trees.sorted_keys >> np.uint64(8 * (depth - 1)) & np.uint64(0xFF)).astype(np.int64),
            (trees.sorted_keys >> np.uint64(8 * depth)).astype(np.int64))


def _tops(depth: int):
    """Of every bit decision after each two last bytes: the counts and the weighted log
    probability, as the shorter contexts need them."""
    def top(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        packed, counts = unpacked_keys(parts["keys"])[0], unpacked_numbers(parts["numbers"], np.int64)[0]
        columns = []
        for bit in range(8):
            trees = BitTrees(packed, counts, depth, bit, first=2)
            _, starts, zeros, ones, weighted, _ = trees.levels[-1]
            last, known = _last_byte(trees, depth)
            columns.append((last[starts], (1 << bit) + known[starts], zeros, ones, weighted))
        last, node, *values = map(np.concatenate, zip(*columns))
        return pa.table([pa.array(last, pa.int32()), pa.array(node, pa.int32()), *map(pa.array, values)],
                        names=["last", "node", "zeros", "ones", "weighted"])
    return top


def _upper_levels(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Joins the trees at their top.  For the last context byte, bit decision and bit value:
    the share of the probability that contexts of no byte and one byte give, and the weight
    left to longer ones."""
    zeros, ones, children = np.zeros((3, 256, 256))
    for row in rows:
        zeros[row.last, row.node], ones[row.last, row.node] = row.zeros, row.ones
        children[row.last, row.node] = row.weighted

    def weigh(zeros, ones, children):
        own = _kt_block(zeros, ones)
        weighted = np.logaddexp(own, children) - math.log(2)
        estimate = np.stack([zeros + 0.5, ones + 0.5], axis=-1) / (zeros + ones + 1.0)[..., None]
        return weighted, np.exp(own - math.log(2) - weighted)[..., None], estimate

    weighted, stop_one, estimate_one = weigh(zeros, ones, children)
    _, stop_none, estimate_none = weigh(zeros.sum(0), ones.sum(0), weighted.sum(0))
    share = stop_none * estimate_none + (1 - stop_none) * stop_one * estimate_one
    return share, np.broadcast_to((1 - stop_none) * (1 - stop_one), share.shape)


def _likelihoods(depth: int, upper):
    """Log10 probability of each gram's last byte after the bytes before it."""
    def rate(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        share, rest = upper.value
        packed, counts = unpacked_keys(parts["keys"])[0], unpacked_numbers(parts["numbers"], np.int64)[0]
        total = np.zeros(len(packed))
        for bit in range(8):
            trees = BitTrees(packed, counts, depth, bit, first=2)
            last, known = _last_byte(trees, depth)
            at = last, (1 << bit) + known, trees.ones.astype(np.int64)
            total[trees.order] += np.log10(share[at] + rest[at] * trees.likelihood())
        return as_table([packed_row(0, "gram", key[0].as_py(), packed, total.astype(np.float32))])
    return rate


def _answers(key: tuple[pa.Scalar, ...], asked: pa.Table, model: pa.Table) -> pa.Table:
    if not asked.num_rows:
        return as_table([])
    known, rated = unpacked_keys(model["keys"])[0], unpacked_numbers(model["numbers"], np.float32)[0]
    return as_table([packed_row(block, "gram", 0, own, rated[np.searchsorted(known, own)])
                   for block, own in zip(asked["block"].to_pylist(), unpacked_keys(asked["keys"]))])


def _score(depth: int, tokens: int, distinct: int):
    def score(key: tuple[pa.Scalar, ...], text: pa.Table, answers: pa.Table) -> pa.Table:
        docs = text_columns(text)
        texts = docs["text"].to_pylist()

        def answered(part: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
            own = answers.filter(pa.compute.equal(answers["part"], part))
            keys, values = np.concatenate(unpacked_keys(own["keys"])), np.concatenate(unpacked_numbers(own["numbers"], kind))
            order = np.argsort(keys)
            return keys[order], values[order]

        keys, values = answered("gram", np.float32)
        table, likelihood = Table(keys), np.zeros(len(texts))
        for packed, owners in grams(texts, depth):
            likelihood += np.bincount(owners, values[table.find(packed)], len(texts))

        keys, values = answered("word", np.int64)
        words = list(_word_counts(texts))
        count_of = dict(zip(words, values[np.searchsorted(keys, _word_keys(words))].tolist()))
        rows = []
        for own in texts:
            counts = np.fromiter(map(count_of.__getitem__, [*own.split(), _END_WORD]), np.float64)
            rows.append((len(counts), np.count_nonzero(counts),
                         float(np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1))).sum())))
        n_tokens, n_known, base = zip(*rows)
        return pa.table([docs["doc_id"], docs["trained"], pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                         pa.array(base, pa.float64()), pa.array(likelihood)],
                        names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])
    return score


def text_likelihoods(documents: DataFrame, trained: Column, depth: int = 5, block_bytes: int = 1 << 25) -> DataFrame:
    """Scores every text by a byte model learnt from the documents that satisfy ``trained``.

    A-Z is lower-cased; a null text counts as empty.  ``score`` is the log10 probability of
    the text's UTF-8 bytes and its end.  ``base_score`` is that of its words and an end token
    by their add-half smoothed training frequencies.  Repeated rows are scored, and learnt
    from, like any others; a null ``doc_id`` is kept; a null ``trained`` counts as false.  Words are
    told apart by a 64-bit hash.  An empty table gives no rows, and with nothing to learn
    from every bit has probability one half.

    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"),
                             F.coalesce(trained, F.lit(False)).alias("trained"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 1
    shards = max(8, math.ceil(size / block_bytes))
    # Blocks that meet in one task, so that an n-gram ending common to all is split up.
    groups = math.ceil(math.sqrt(size / block_bytes))
    blocks = saved(texts.mapInArrow(_blocks(depth, shards, block_bytes), ROWS))

    words = saved(blocks.where("part = 'word'").groupBy("shard").applyInArrow(_word_totals, ROWS))
    totals = [np.frombuffer(zstandard.decompress(row.numbers), np.int64)
              for row in words.where("block = -1").select("numbers").collect()]
    tokens, distinct = np.sum(totals, axis=0).tolist() if totals else (0, 0)

    asked = blocks.where("part = 'gram'").withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    counted = saved(asked.groupBy("shard", "group").applyInArrow(_gram_totals, ROWS)
                    .groupBy("shard").applyInArrow(_gram_totals, ROWS))
    tops = (counted.groupBy("shard").applyInArrow(_tops(depth), _TOP).groupBy("last", "node")
            .agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "weighted")]).collect())
    upper = documents.sparkSession.sparkContext.broadcast(_upper_levels(tops))
    model = (counted.groupBy("shard").applyInArrow(_likelihoods(depth, upper), ROWS)
             .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    rated = asked.groupBy("shard", "group").cogroup(model.groupBy("shard", "group")).applyInArrow(_answers, ROWS)

    answers = words.where("block >= 0").unionByName(rated)
    scored = (blocks.where("part = 'text'").groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_score(depth, tokens, distinct), _SCORES))
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
