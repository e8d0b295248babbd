"""Stored tables that later questions build on: the history of a table over successive extracts, and
every leg joined with its ticket, flight and boarding pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avialytics.operators.relational import broadcast_if_small, unique_flights
from avialytics.sources.tables import AirlineTables


def _written(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The Parquet table in ``folder``; no rows if nothing was written there yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _history_schema(columns: Sequence[T.StructField]) -> T.StructType:
    period = [("valid_from", T.TimestampNTZType()), ("valid_to", T.TimestampNTZType()), ("ended", T.StringType()),
              ("taken", T.StringType())]
    return T.StructType([*columns, *[T.StructField(name, kind) for name, kind in period]])


def take_in(extract: DataFrame, taken_at: dt.datetime, folder: str, key: str = "flight_id") -> None:
    """Adds one extract of a table to the history of its rows in ``folder``.

    ``extract`` holds each ``key`` once, apart from exact copies, and must be taken later than those before, or
    be the latest one again, which changes nothing.  A row's version stays valid while extracts show equal values,
    null being equal to null.

    The history is kept in two parts.  ``open/taken=...`` holds the versions that an extract left valid and
    is written anew each time; ``ended/taken=...`` holds those that it ended and is never read or changed by a later
    one.  Work therefore follows the size of the extract and not of the history, and an attempt that was cut
    short is simply repeated.
    """
    spark, columns = extract.sparkSession, extract.columns
    values = [name for name in columns if name != key]
    schema = _history_schema(list(extract.schema))
    mark, moment = taken_at.strftime("%Y%m%dT%H%M%S"), F.lit(taken_at.isoformat(" ")).cast("timestamp_ntz")
    stored = _written(spark, f"{folder}/open", schema).where(F.col("taken") < mark)
    latest = stored.agg(F.max("taken")).first()[0]
    old = stored.where(F.col("taken") == F.lit(latest)).select(F.col(key), F.struct(*columns, "valid_from").alias("old"))
    new = extract.distinct().select(F.col(key), F.struct(*columns).alias("new"))
    both = old.join(new, key, "full")
    same = F.lit(True)
    for name in values:
        same &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    same &= F.col("old").isNotNull() & F.col("new").isNotNull()
    both = both.withColumn("same", same).checkpoint()

    ended = both.where("old is not null and not same").select(
        "old.*", moment.alias("valid_to"), F.when(F.col("new").isNull(), "closed").otherwise("changed").alias("ended"))
    valid = both.where("new is not null").select(
        "new.*", F.when(F.col("same"), F.col("old.valid_from")).otherwise(moment).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("string").alias("ended"))
    ended.write.mode("overwrite").parquet(f"{folder}/ended/taken={mark}")
    valid.write.mode("overwrite").parquet(f"{folder}/open/taken={mark}")


def table_history(spark: SparkSession, folder: str, columns: T.StructType) -> DataFrame:
    """Every version of every row: ``columns``, ``valid_from`` (the first extract that showed it), ``valid_to``
    (the next that didn't, or null) and ``ended``: ``changed``, ``closed`` or null."""
    schema = _history_schema(list(columns))
    valid = _written(spark, f"{folder}/open", schema)
    latest = valid.agg(F.max("taken")).first()[0]
    ended = _written(spark, f"{folder}/ended", schema)
    return valid.where(F.col("taken") == F.lit(latest)).unionByName(ended).drop("taken")


def journeys(t: AirlineTables) -> DataFrame:
    """Every (``ticket_no``, ``flight_id``) that was sold or boarded, with its fare, boarding pass, ticket and flight.

    What is missing is null; no leg is left out.  Legs are put together by one grouping on their full key, so a
    very busy flight is spread.  Flights are broadcast if their few columns are small, and otherwise joined
    before the legs are grouped by ticket, where adaptive execution can split the busy ones.
    """
    fare, seat = ("fare_conditions", "amount"), ("boarding_no", "seat_no")
    sold = t.ticket_flights.select("ticket_no", "flight_id", F.struct(*fare).alias("sale"))
    passes = t.boarding_passes.select("ticket_no", "flight_id", F.struct(*seat).alias("pass"))
    legs = (sold.unionByName(passes, allowMissingColumns=True).groupBy("ticket_no", "flight_id")
            .agg(F.max("sale").alias("sale"), F.max("pass").alias("pass")))
    flights = unique_flights(t.flights, ["flight_id", "departure_airport", "arrival_airport", "scheduled_departure", "actual_departure"])
    tickets = t.tickets.select("ticket_no", "book_ref", "passenger_id").distinct()
    return (legs.join(broadcast_if_small(flights), "flight_id", "left").join(tickets, "ticket_no", "left")
            .select("ticket_no", "flight_id", F.col("sale").isNotNull().alias("sold"), F.col("pass").isNotNull().alias("boarded"),
                    *[f"sale.{name}" for name in fare], *[f"pass.{name}" for name in seat], "book_ref", "passenger_id",
                    "departure_airport", "arrival_airport", "scheduled_departure", "actual_departure"))


LEG = ("ticket_no", "flight_id")


def store_by_leg(legs: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Writes ``legs`` to ``path`` in buckets by ticket and flight, as the catalogue's ``table``, in place of an
    earlier one, and returns the stored table.

    Tables stored in the same number of buckets (by default the session's shuffle partitions) are joined and
    grouped by (``ticket_no``, ``flight_id``) without a shuffle.  Each bucket is one sorted file.
    """
    spark = legs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (legs.repartition(buckets, *LEG).write.mode("overwrite").option("path", path).bucketBy(buckets, *LEG).sortBy(*LEG)
     .saveAsTable(table))
    return spark.table(table)


JOURNEYS_SQL = """
SELECT ticket_no, flight_id, s.ticket_no IS NOT NULL AS sold, p.ticket_no IS NOT NULL AS boarded,
       fare_conditions, amount, boarding_no, seat_no, book_ref, passenger_id, departure_airport, arrival_airport,
       scheduled_departure, actual_departure
FROM (SELECT DISTINCT * FROM ticket_flights) s
FULL JOIN (SELECT DISTINCT * FROM boarding_passes) p USING (ticket_no, flight_id)
LEFT JOIN (SELECT DISTINCT ticket_no, book_ref, passenger_id FROM tickets) USING (ticket_no)
LEFT JOIN (SELECT DISTINCT flight_id, departure_airport, arrival_airport, scheduled_departure, actual_departure
           FROM flights) USING (flight_id)
"""
