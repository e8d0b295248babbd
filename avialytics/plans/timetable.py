"""Questions about flights in time: who can be where by when, how many are in the air, how late
they run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avialytics.functions.timing import ntz_literal, span_seconds
from avialytics.operators.relational import broadcast_if_small, city_airport_codes, unique_flights
from avialytics.sources.tables import AirlineTables


def earliest_arrivals(t: AirlineTables, city: str = "Anapa", start: str = "2017-01-01 00:00:00",
                      connection_minutes: int = 60) -> DataFrame:
    """The earliest scheduled time at which each airport can be reached from ``city``, and the flight
    that gets there.

    A journey begins at any airport of the city at ``start`` or later and changes flights at the same
    airport with at least ``connection_minutes`` between them.  Cancelled flights don't count.  Of flights
    that arrive at the earliest time, the smallest ``flight_id`` is named.

    A search in rounds: flights leaving the airports that the last round reached earlier than before
    are caught, and may reach others earlier.  The list of airports is small and checkpointed after every
    round; flights are filtered and saved once, and never shuffled whole.
    """
    moment = ntz_literal(dt.datetime.fromisoformat(start))
    flights = unique_flights(t.flights.where((F.col("status") != "Cancelled") & (F.col("scheduled_departure") >= moment)),
                             ["flight_id", "departure_airport", "arrival_airport", "scheduled_departure", "scheduled_arrival"])
    flights = flights.checkpoint()
    change = F.make_dt_interval(mins=F.lit(connection_minutes))
    way = F.struct("scheduled_arrival", "flight_id", "departure_airport")

    own = city_airport_codes(t.airports, city, "airport").distinct()
    reached = own.select("airport", moment.alias("ready"), F.lit(None).cast(flights.select(way.alias("way")).schema["way"].dataType)
                         .alias("way")).checkpoint()
    improved = reached
    while not improved.isEmpty():
        ready = broadcast_if_small(improved.select(F.col("airport").alias("departure_airport"), "ready"))
        caught = (flights.join(ready, "departure_airport").where("scheduled_departure >= ready")
                  .groupBy(F.col("arrival_airport").alias("airport")).agg(F.min(way).alias("way")))
        both = reached.select("*", F.col("ready").alias("before")).unionByName(caught.select(
            "airport", (F.col("way.scheduled_arrival") + change).alias("ready"), "way", F.lit(None).cast("timestamp_ntz").alias("before")))
        merged = both.groupBy("airport").agg(*[F.min(name).alias(name) for name in ("ready", "way", "before")]).checkpoint()
        improved = merged.where("before is null or ready < before")
        reached = merged.drop("before")
    return (reached.where("way is not null").join(own, "airport", "left_anti")
            .select(F.col("airport").alias("arrival_airport"), F.col("way.scheduled_arrival").alias("earliest_arrival"),
                    "way.flight_id", "way.departure_airport"))


# DuckDB statement of the same result, over the tables as views.
EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE
usable AS (SELECT DISTINCT flight_id, departure_airport AS origin, arrival_airport AS target,
                  scheduled_departure AS leaves, scheduled_arrival AS lands
           FROM flights WHERE status <> 'Cancelled'),
home AS (SELECT airport_code FROM airports WHERE city = 'Anapa'),
caught AS (
  SELECT * FROM usable WHERE origin IN (FROM home) AND leaves >= TIMESTAMP '2017-01-01 00:00:00'
  UNION
  SELECT later.* FROM caught JOIN usable later
    ON later.origin = caught.target AND later.leaves >= caught.lands + INTERVAL 60 MINUTE)
SELECT target AS arrival_airport, min(lands) AS earliest_arrival, arg_min(flight_id, (lands, flight_id)) AS flight_id,
       arg_min(origin, (lands, flight_id)) AS departure_airport
FROM caught WHERE target NOT IN (FROM home) GROUP BY target
"""


def airborne_peaks(t: AirlineTables) -> DataFrame:
    """The most flights in the air at one moment of each month, and the first moment with so many.

    A flight is up from its departure until just before its arrival, or without end if it has
    status ``Departed`` and no arrival yet.  Others without both times, and those that land no later than they
    leave, don't count.  There is a row for each month in which a counted flight leaves; flights still up from
    earlier months count in it.

    Departures and landings are first summed per moment, so the running count sees at most one row for each
    distinct time.  It runs day by day, each day starting from the sum of the days before.
    """
    up = unique_flights(t.flights.where(F.col("actual_departure").isNotNull()),
                        ["flight_id", "status", "actual_departure", "actual_arrival"])
    up = up.where((F.col("actual_arrival") > F.col("actual_departure"))
                  | (F.col("actual_arrival").isNull() & (F.col("status") == "Departed")))
    left, landed = F.col("actual_departure"), F.col("actual_arrival")
    month = F.trunc(left, "month").cast("timestamp_ntz")
    # Every month with departures also has its first midnight, so that flights already up are seen.
    events = up.select(F.explode(F.array(
        F.struct(left.alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("departures")),
        F.struct(landed.alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("departures")),
        F.struct(month.alias("moment"), F.lit(0).alias("change"), F.lit(0).alias("departures")))).alias("event")).select("event.*")
    moments = (events.where("moment is not null").groupBy("moment").agg(F.sum("change").alias("change"), F.sum("departures").alias("departures"))
               .withColumn("day", F.col("moment").cast("date")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.sum("change").alias("of_day")).select(
        "day", F.coalesce(F.sum("of_day").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.join(days, "day").withColumn("number", F.col("carried") + F.sum("change").over(within))
    return (counted.groupBy(F.year("moment").alias("year"), F.month("moment").alias("month"))
            .agg(F.min(F.struct((-F.col("number")).alias("fewest"), "moment")).alias("top"), F.sum("departures").alias("departures"))
            .where("departures > 0").select("year", "month", (-F.col("top.fewest")).alias("peak"), F.col("top.moment").alias("peak_at")))


AIRBORNE_PEAKS_SQL = """
WITH up AS (
  SELECT DISTINCT flight_id, actual_departure AS leaves, coalesce(actual_arrival, TIMESTAMP 'infinity') AS lands
  FROM flights WHERE actual_departure IS NOT NULL AND (actual_arrival IS NOT NULL OR status = 'Departed')),
counted AS (SELECT * FROM up WHERE lands > leaves),
months AS (SELECT DISTINCT date_trunc('month', leaves)::TIMESTAMP AS first FROM counted),
-- The number only rises when a flight leaves, so these moments are enough.
moments AS (SELECT first AS moment FROM months UNION SELECT leaves FROM counted),
numbers AS (SELECT moment, count(flight_id) AS number
            FROM moments LEFT JOIN counted ON leaves <= moment AND lands > moment GROUP BY moment)
SELECT year(moment)::INT AS year, month(moment)::INT AS month, max(number) AS peak,
       arg_min(moment, (-number, moment)) AS peak_at
FROM numbers GROUP BY 1, 2
"""

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_delays(t: AirlineTables, folder: str, size: int = 4096) -> None:
    """Writes one row per month of scheduled arrival to ``folder``, in place of what it holds: the number of arrived
    flights, their smallest and largest delay and a quantile sketch of all delays.

    Sketches are merged while flights are read, so a month's flights never meet in one task.  ``size`` sets
    their precision; 4,096 keeps ranks within about 0.1 %.
    """
    month = F.trunc("scheduled_arrival", "month").alias("month")
    flights = unique_flights(t.flights.where((F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull()),
                             ["flight_id", "scheduled_arrival", "actual_arrival"])
    delays = flights.select(month, span_seconds("scheduled_arrival", "actual_arrival").alias("delay")).where("month is not null")
    (delays.groupBy("month").agg(F.count(F.lit(1)).alias("flights"), F.min("delay").alias("least"), F.max("delay").alias("most"),
                                 F.kll_sketch_agg_bigint("delay", size).alias("sketch"))
     .write.mode("overwrite").parquet(folder))


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of arrival delays in seconds for every span of months, from stored monthly summaries alone.

    A span runs from one month with flights to the same or a later one.  ``flights`` is exact; ``p50``, ``p90``
    and ``p99`` are approximate and lie between the span's smallest and largest delay.
    """
    months = spark.read.parquet(folder)
    # One row per month: lists of months are as short as the calendar.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spans = (months.withColumns({"firsts": F.collect_list("month").over(upto), "lasts": F.collect_list("month").over(since)})
             .withColumn("first_month", F.explode("firsts")).withColumn("last_month", F.explode("lasts")))
    merged = spans.groupBy("first_month", "last_month").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("first_month", "last_month", "flights", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("double").alias(name) for name, share in PERCENTILES.items()])
