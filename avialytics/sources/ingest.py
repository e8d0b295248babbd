"""Ingest: validate, clean and write the eight raw airline tables.

For each table the job

1. reads it and checks every declared column name and type (a missing column or a
   wrong type fails the job before any data moves);
2. collapses rows equal in every column to one;
3. quarantines every remaining row whose key is null or shared with a different
   row, since neither copy can be trusted;
4. writes kept and quarantined rows in one pass to ``{out_dir}/{table}``,
   partitioned by ``ingest_status`` (``kept`` / ``quarantined``), each task's
   rows sorted by the table's range or join column (:data:`SORT_COLUMNS`).

Clean tables are read back with :func:`clean_tables`.  Dangling references are
kept; the orphan report lists them.  Writes replace the table folders, so a rerun
after a failure rewrites the same tables, and the output committer publishes only
the files of finished tasks.

Shuffles: the full-row de-duplication combines copies inside each task before the
exchange, so a row repeated a million times costs one row per task.  Conflicting
keys are found by a per-key count of the distinct rows (partial aggregation again)
and are normally few, so adaptive execution broadcasts them into the tagging join
instead of shuffling the table a second time; if they are many it falls back to a
shuffled join and splits skewed keys.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avialytics.session import folder_digest, shared_work_dir
from pyspark.sql.types import StringType, StructField, StructType

from avialytics.sources.schemas import KEYS, SCHEMAS, TABLE_NAMES
from avialytics.sources.tables import AirlineTables, conform, read_table

STATUS = "ingest_status"
KEPT = "kept"
QUARANTINED = "quarantined"


def tag_rows(raw: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct rows of ``raw`` with ``ingest_status`` set to ``kept`` or
    ``quarantined`` (null key, or key shared by different rows)."""
    distinct = raw.distinct()
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    conflicting = (distinct.where(key_present).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("_variants"))
                   .where(F.col("_variants") > 1)
                   .select(*keys, F.lit(True).alias("_conflict")))
    tagged = distinct.join(conflicting, list(keys), "left")
    status = F.when(key_present & F.col("_conflict").isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINED))
    return tagged.select(*raw.columns, status.alias(STATUS))


# Column each clean table is sorted by within its files: the column later jobs
# filter on by range (flight times, booking dates) or join on (flight and ticket
# keys), so Parquet row-group statistics can skip data and equal values compress
# together.
SORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "airports": ("airport_code",),
    "aircrafts": ("aircraft_code",),
    "seats": ("aircraft_code", "seat_no"),
    "flights": ("scheduled_departure", "flight_id"),
    "bookings": ("book_date",),
    "tickets": ("book_ref", "ticket_no"),
    "ticket_flights": ("flight_id", "ticket_no"),
    "boarding_passes": ("flight_id", "ticket_no"),
}


def table_dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def ingest_airline_tables(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Run the ingest and return one row per table: ``table_name``, ``rows_read``,
    ``rows_kept``, ``rows_quarantined``.  ``rows_read - rows_kept -
    rows_quarantined`` is the number of exact repeats removed.

    The counts are read back from the written tables.
    """
    if os.path.abspath(source_dir.rstrip("/")) == os.path.abspath(out_dir.rstrip("/")):
        raise ValueError("out_dir must differ from source_dir")
    raw_tables = {name: read_table(spark, source_dir, name) for name in TABLE_NAMES}

    def write(name: str) -> None:
        # Sorting each task's rows by status first satisfies the partitioned
        # writer's own ordering, so no second sort is added; no rows move between
        # tasks, so a key holding many rows costs no skew here.
        tagged = tag_rows(raw_tables[name], KEYS[name]).sortWithinPartitions(STATUS, *SORT_COLUMNS[name])
        tagged.write.mode("overwrite").partitionBy(STATUS).parquet(table_dir(out_dir, name))

    # The eight writes are independent jobs; submitting them together lets the
    # small dimension tables run beside the large fact tables instead of after them.
    with ThreadPoolExecutor(max_workers=len(raw_tables)) as pool:
        for done in [pool.submit(write, name) for name in raw_tables]:
            done.result()
    parts = []
    for name, raw in raw_tables.items():
        read = raw.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        written = read_written(spark, out_dir, name).agg(
            F.count_if(F.col(STATUS) == KEPT).alias("rows_kept"),
            F.count_if(F.col(STATUS) == QUARANTINED).alias("rows_quarantined")).withColumn(
            "table_name", F.lit(name))
        parts.append(read.join(written, "table_name").select(
            "table_name", "rows_read", "rows_kept", "rows_quarantined"))
    return reduce(DataFrame.unionByName, parts)


def read_written(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Everything the ingest wrote for ``name``, with its ``ingest_status``.

    The schema is given rather than inferred, so a table that wrote no rows (and
    so no partition folder) reads as empty instead of failing.
    """
    schema = StructType(list(SCHEMAS[name].fields) + [StructField(STATUS, StringType())])
    return spark.read.schema(schema).parquet(table_dir(out_dir, name))


def clean_tables(spark: SparkSession, out_dir: str) -> AirlineTables:
    """The kept rows written by :func:`ingest_airline_tables`, as tables.  The
    status test prunes the quarantined partition, so it is never read."""
    return AirlineTables(
        lambda name: conform(name, read_written(spark, out_dir, name).where(F.col(STATUS) == KEPT)))


def default_out_dir(spark: SparkSession, source_dir: str) -> str:
    """A folder for the clean tables of ``source_dir`` below the shared work folder
    (``spark.checkpoint.dir``), stable across reruns."""
    digest = folder_digest(source_dir)
    return f"{shared_work_dir(spark)}/avialytics/ingest/{digest}"
