"""Copies of one text, one very common line and columns named like internal ones, on made-up rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from avialytics.llm import exact_dedup, line_dedup, mixing, queries
from avialytics.llm.columns import word_count

SPACE = re.compile(r"[\x20\x09-\x0D]+")
CLASHING = ["cell", "more", "whole", "extra", "before", "of_source", "cut_cell", "dropped_lines", "dropped_doc", "dropped_hash", "own_0"]
# Half of the texts are copies but for white space; ids repeat, and some are missing.
TEXTS = [(i, ["same\nshared  line", "same shared\tline", f"own {i}\n Shared LINE\r\nx", f"own {i % 40}\n\nshared line", None, " "][i % 12 if i % 12 < 6 else i % 2])
         for i in range(600)] + [(3, "same shared line")] * 3 + [(None, "same shared line"), (None, "alone"), (None, "twice"), (None, "twice")]


@pytest.fixture
def split_early(spark):
    """Broadcasts off, and partitions split from a size that small tables reach."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(frame):
    rows = frame.collect()
    return rows, frame._jdf.queryExecution().executedPlan().toString()


def check_copies(rows):
    groups = {}
    for doc, text in TEXTS:
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(doc)
    expected = []
    for text, ids in groups.items():
        first = min((doc for doc in ids if doc is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = ids.index(first)
        expected += [(doc, first, len(ids), number == kept, digest) for number, doc in enumerate(ids)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))


def test_one_row_of_each_text_is_kept(spark):
    check_copies(exact_dedup.exact_duplicates(spark.createDataFrame(TEXTS, "doc_id long, text string").coalesce(1)).collect())


def test_copies_of_one_text_are_split_over_tasks(spark, split_early):
    table = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(12)
    rows, plan = final_plan(exact_dedup.exact_duplicates(table))
    assert "skew=true" in plan
    check_copies(rows)


def check_lines(rows, texts, least=10):
    lines = {doc: (text or "").split("\n") for doc, text in texts}
    found = {}
    for doc, own in lines.items():
        for line in own:
            found.setdefault(line.strip(" \t\n\x0b\f\r").lower(), set()).add(doc)
    kept = {doc: [line for line in own if not (key := line.strip(" \t\n\x0b\f\r").lower()) or len(found[key]) < least] for doc, own in lines.items()}
    assert {row.doc_id: (row.n_lines, row.n_dropped, row.kept_sha256) for row in rows} == {
        doc: (len(own), len(own) - len(kept[doc]), hashlib.sha256("\n".join(kept[doc]).encode()).hexdigest()) for doc, own in lines.items()}


def test_registered_lines_and_copies_equal_plain_python(spark, tmp_path):
    spark.createDataFrame(TEXTS[:600], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check_lines(queries.repeated_lines(spark, str(tmp_path)).collect(), TEXTS[:600])
    assert queries.exact_duplicates(spark, str(tmp_path)).where("kept").count() == len({SPACE.sub(" ", text or "") for _, text in TEXTS[:600]})


def test_a_common_line_is_split_over_tasks(spark, split_early):
    table = spark.createDataFrame(TEXTS[:600], "doc_id long, text string").repartition(12)
    rows, plan = final_plan(line_dedup.drop_repeated_lines(table).withColumn("kept_sha256", F.sha2("text", 256)))
    assert "skew=true" in plan
    check_lines(rows, TEXTS[:600])


def test_columns_named_like_internal_ones_come_back(spark):
    table = spark.createDataFrame([(i, f"own {i}\nshared", "ab"[i % 2]) for i in range(12)], "doc_id long, text string, source string")
    table = table.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in CLASHING])
    for made in (line_dedup.drop_repeated_lines(table), mixing.mix_sources(table, word_count(), F.lit(1))):
        assert made.columns[:len(table.columns)] == table.columns
        rows = made.collect()
        assert len(rows) == 12 and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in CLASHING)
