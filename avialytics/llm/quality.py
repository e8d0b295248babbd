"""Text quality by perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each byte from the four before it, interpolating orders one to five
with three discounts each.  Its counts are sharded by n-gram: each order is derived from the
next higher one by grouping, and joined with its contexts' totals and with the probabilities
of the order below.  It learns from a bounded sample of trusted documents, so the finished
model is bounded too and is broadcast to score every document where it is read.

A word that repeats the one before it counts as a single symbol that the model never learns;
otherwise runs of one word would look like fluent text.
"""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from avialytics.llm.byte_grams import Table, gram_counts, grams
from avialytics.llm.columns import saved, slices, text_or_empty, utf8_rows
from avialytics.operators.relational import broadcast_if_small

ORDER = 5
_REPEATED = b"\x01"
# Bytes of average text that every perplexity is smoothed with.
_PRIOR_BYTES = 40
# Grams scored at once: few enough that their arrays stay in the processor's cache.
_SCORED = 1 << 17
# Hashes of document ids that are told apart when trusted texts are looked for.
_CELLS = 1 << 20


def symbols(text: bytes) -> bytes:
    """The text with every word that repeats the one before it replaced by one mark."""
    words = text.split(b" ")
    same = list(map(operator.eq, words[1:], words))
    if any(same):
        words[1:] = [_REPEATED if repeated and word else word for word, repeated in zip(words[1:], same)]
    return b" ".join(words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [symbols(text).replace(b" " + _REPEATED, b"") for text in utf8_rows(batch.column(0))]
        keys, counts = gram_counts(texts, ORDER - 1)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """Kneser-Ney discounts for n-grams seen once, twice and more often."""
    seen = [float(x) for x in counts.agg(*[F.count_if(F.col("n") == n) for n in (1, 2, 3, 4)]).first()]
    if min(seen) == 0:
        return [0.5, 0.75, 0.9]
    share = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(n - (n + 1) * share * seen[n] / seen[n - 1], 0.05), n - 0.05) for n in (1, 2, 3)]


def kneser_ney(trusted: DataFrame) -> DataFrame:
    """The model learnt from the ``text`` column, as rows of ``bytes`` (the order), ``kind``,
    ``key`` and ``value``: a seen n-gram's probability, or the weight that a context leaves to
    the order below."""
    levels = {ORDER: saved(trusted.select(text_or_empty().alias("text")).mapInArrow(_count, "gram long, n long")
                           .groupBy("gram").agg(F.sum("n").alias("n")))}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * order) - 1)
        levels[order] = saved(levels[order + 1].groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    below, model = None, None
    for order in range(1, ORDER + 1):
        once, twice, more = _discounts(levels[order])
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        counts = levels[order].select("gram", "n", discount.alias("discount"),
                                      F.shiftright("gram", 8).alias("context"))
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("freed"))
        contexts = contexts.select("context", "total", (F.col("freed") / F.col("total")).alias("rest"))
        joined = counts.join(contexts, "context")
        if below is None:
            lower = F.lit(1 / 256)
        else:
            shorter = F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)
            joined = joined.withColumn("shorter", shorter).join(
                below.select(F.col("gram").alias("shorter"), F.col("p").alias("lower")), "shorter")
            lower = F.col("lower")
        own = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * lower
        below = saved(joined.select("gram", own.alias("p")))
        rows = below.select(F.lit(order).alias("bytes"), F.lit("gram").alias("kind"), F.col("gram").alias("key"),
                            F.col("p").alias("value"))
        rows = rows.unionByName(contexts.select(F.lit(order).alias("bytes"), F.lit("context").alias("kind"),
                                                F.col("context").alias("key"), F.col("rest").alias("value")))
        model = rows if model is None else model.unionByName(rows)
    return model


class ByteModel:
    """Looks up a finished model for many texts at once."""

    def __init__(self, model: pa.Table):
        self._orders, self._tables = {}, {}
        for order in range(1, ORDER + 1):
            for kind in ("gram", "context"):
                own = model.filter(pa.compute.and_(pa.compute.equal(model["bytes"], order),
                                                   pa.compute.equal(model["kind"], kind))).sort_by("key")
                self._orders[order, kind] = own["key"].to_numpy().view(np.uint64), own["value"].to_numpy()

    def _find(self, order: int, kind: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self._orders[order, kind]
        if (order, kind) not in self._tables:
            self._tables[order, kind] = Table(known)
        at = self._tables[order, kind].find(keys)
        return at >= 0, np.append(values, 1.0)[at]

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the bytes before it."""
        result, weight, open_ = np.zeros(len(packed)), np.ones(len(packed)), np.arange(len(packed))
        for order in range(ORDER, 0, -1):
            keys = packed[open_] & np.uint64((1 << 8 * order) - 1)
            seen, value = self._find(order, "gram", keys)
            result[open_[seen]] = np.log10(weight[open_[seen]] * value[seen])
            open_, keys = open_[~seen], keys[~seen]
            weight[open_] *= self._find(order, "context", keys >> np.uint64(8))[1]
        result[open_] = np.log10(weight[open_] / 256)
        return result

    def perplexities(self, texts: list[bytes], average: float = 1.0) -> np.ndarray:
        """Perplexity per byte of each text and its end.  ``average`` is the log10 loss per byte
        of usual text, with which short texts are smoothed."""
        marked = [symbols(text) for text in texts]
        loss, length = np.full(len(texts), _PRIOR_BYTES * average), np.full(len(texts), float(_PRIOR_BYTES))
        for packed, owners in grams(marked, ORDER - 1, _SCORED):
            loss -= np.bincount(owners, self.log_probabilities(packed), len(texts))
            length += np.bincount(owners, minlength=len(texts))
        return 10 ** (loss / length)


def _perplexity(model, average: float = 0.65):
    @F.arrow_udf(DoubleType())
    def perplexity(text: pa.Array) -> pa.Array:
        # A part at a time, since scoring takes several times the memory of the texts.
        parts = slices(pa.record_batch([text], names=["text"]))
        scores = [model.value.perplexities(utf8_rows(part.column(0)), average) for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *scores]))
    # A filter on the result would otherwise be pushed down and score every text twice.
    return perplexity.asNondeterministic()


def rate_quality(documents: DataFrame, trusted: DataFrame, quantile: float = 0.99, tolerance: float = 1.1,
                 max_trusted: int = 20_000) -> DataFrame:
    """Adds ``perplexity``, ``threshold`` and ``kept`` to every document.

    ``trusted`` lists ``doc_id`` of documents known to be good.  Four fifths of them, chosen by a
    hash of the id, teach the model, but ``max_trusted`` at most.  All others set each language's
    threshold, ``tolerance`` times that ``quantile`` of their perplexities, however many they
    are.  A language without such documents (null is one) gets the threshold over all languages;
    without any, everything is kept.  A null text counts as empty.  Each row is judged by
    itself, repeated ones alike; columns with the added names are replaced.
    """
    documents = documents.drop("perplexity", "threshold", "kept")
    trusted = saved(trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct())
    judge = F.pmod(F.xxhash64(F.lit("judge"), "doc_id"), F.lit(5)) == 0
    teachers = saved(trusted.where(~judge).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted))
    judges = trusted.join(F.broadcast(teachers), "doc_id", "left_anti")
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    lessons = texts.join(F.broadcast(teachers), "doc_id", "left_semi")
    model = documents.sparkSession.sparkContext.broadcast(ByteModel(kneser_ney(lessons).toArrow()))
    perplexity = _perplexity(model)

    # A bounded list of hashes finds the texts to score where they are read, and perhaps some
    # others; only the scores are then shuffled, to pick the right ones.  They are rounded, so that
    # a quantile holds a bounded number of distinct values.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(_CELLS)).alias("cell")
    scored = (texts.select("*", cell).join(F.broadcast(judges.select(cell).distinct()), "cell", "left_semi")
              .select("doc_id", "lang", F.round(perplexity("text"), 4).alias("perplexity")))
    judged = saved(scored.join(judges, "doc_id", "left_semi").select("lang", "perplexity"))
    limit = F.percentile("perplexity", F.lit(quantile)) * tolerance
    overall = judged.agg(limit).first()[0]
    limits = broadcast_if_small(judged.groupBy("lang").agg(limit.alias("own")).select(F.struct("*").alias("limit")))
    rated = documents.select(F.struct("*").alias("row"), perplexity(text_or_empty()).alias("perplexity"))
    threshold = F.coalesce("limit.own", F.lit(overall if overall is not None else float("inf")))
    return (rated.join(limits, F.col("row.lang").eqNullSafe(F.col("limit.lang")), "left")
            .select("row.*", "perplexity", threshold.alias("threshold"))
            .withColumn("kept", F.col("perplexity") <= F.col("threshold")))
