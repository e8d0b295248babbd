"""A board of departures and landings per airport, kept up to date from arriving flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avialytics.sources.schemas import SCHEMAS


def movements(flights: DataFrame) -> DataFrame:
    """Each airport's share in ``flights``: how many left, landed and are on their way there, and the last movement."""
    left, landed = F.col("actual_departure"), F.col("actual_arrival")

    def event(airport: str, departed, arrived, inbound, moment):
        return F.struct(F.col(airport).alias("airport_code"), departed.cast("long").alias("departed"), arrived.cast("long").alias("landed"),
                        inbound.cast("long").alias("inbound"), moment.alias("moment"))

    no = F.lit(0)
    events = flights.select(F.explode(F.array(
        event("departure_airport", left.isNotNull(), no, no, left),
        event("arrival_airport", no, landed.isNotNull(), F.coalesce(F.col("status") == "Departed", F.lit(False)), landed))).alias("event"))
    return board(events.select("event.*").where("departed + landed + inbound > 0").withColumnRenamed("moment", "last_movement"))


def board(parts: DataFrame) -> DataFrame:
    """Adds up parts of a board."""
    return parts.groupBy("airport_code").agg(
        *[F.sum(name).alias(name) for name in ("departed", "landed", "inbound")], F.max("last_movement").alias("last_movement"))


def follow_flights(spark: SparkSession, source: str, folder: str, files_per_batch: int = 1000) -> None:
    """Takes in all flight rows that have arrived in the Parquet files at ``source`` since the last call.

    A flight counts once, however often and however late its row comes, so the stream remembers all ids it has
    seen.  Each batch writes its part of the board below ``folder`` under its own number.  After a stop, the stream
    goes on where it was, and a batch that is repeated replaces its part.
    """
    # Written as a pattern, since a stream takes a single file for a folder otherwise.
    parent, _, name = source.rstrip("/").rpartition("/")
    arriving = spark.readStream.schema(SCHEMAS["flights"]).option("maxFilesPerTrigger", files_per_batch).parquet(f"{parent}/{{{name}}}")
    columns = ["flight_id", "status", "departure_airport", "arrival_airport", "actual_departure", "actual_arrival"]

    def write(flights: DataFrame, number: int) -> None:
        movements(flights).write.mode("overwrite").parquet(f"{folder}/parts/batch={number}")

    (arriving.select(columns).dropDuplicates(["flight_id"]).writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())


def live_flight_status(spark: SparkSession, folder: str) -> DataFrame:
    """The board as of the last batch in ``folder``."""
    return board(spark.read.parquet(f"{folder}/parts"))


LIVE_FLIGHT_STATUS_SQL = """
WITH once AS (SELECT DISTINCT * FROM flights),
events AS (
  SELECT departure_airport AS airport_code, 1 AS departed, 0 AS landed, 0 AS inbound, actual_departure AS moment
  FROM once WHERE actual_departure IS NOT NULL
  UNION ALL SELECT arrival_airport, 0, 1, 0, actual_arrival FROM once WHERE actual_arrival IS NOT NULL
  UNION ALL SELECT arrival_airport, 0, 0, 1, NULL FROM once WHERE status = 'Departed')
SELECT airport_code, sum(departed)::BIGINT AS departed, sum(landed)::BIGINT AS landed, sum(inbound)::BIGINT AS inbound,
       max(moment) AS last_movement
FROM events GROUP BY airport_code
"""
