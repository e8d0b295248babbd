"""Journeys and capacity: connections, lead times, no-shows, mileage, rebooking and fuel bought.

One flight can hold a large share of all sold legs.  Legs are therefore summed per flight
before they meet flights, or joined with flights and shuffled again by ticket, so that
adaptive execution can split the busy flight's join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avialytics.functions.fleet import FUEL_PRICE_R_PER_L, fuel_l_km
from avialytics.functions.timing import span
from avialytics.operators.relational import known_codes, unique_flights, unique_legs
from avialytics.plans.economics import all_route_distances, attach_route
from avialytics.sources.tables import AirlineTables

ROUTE = ("departure_airport", "arrival_airport")


def exact_minutes(start: str | Column, end: str | Column) -> Column:
    """The whole span in minutes, days and fractions included."""
    return span(start, end).cast("interval second").cast("decimal(18,6)").cast("double") / 60


def checked_legs(t: AirlineTables) -> DataFrame:
    """Every (``ticket_no``, ``flight_id``) that was sold or boarded, once: whether it was ``sold`` and ``boarded``, and its
    fare ``amount``."""
    sold = t.ticket_flights.select("ticket_no", "flight_id", "amount", F.lit(True).alias("sold"), F.lit(False).alias("boarded"))
    passes = t.boarding_passes.select("ticket_no", "flight_id", F.lit(None).cast("decimal(10,2)").alias("amount"),
                                      F.lit(False).alias("sold"), F.lit(True).alias("boarded"))
    return sold.unionByName(passes).groupBy("ticket_no", "flight_id").agg(
        *[F.max(name).alias(name) for name in ("amount", "sold", "boarded")])


def connection_times(t: AirlineTables) -> DataFrame:
    """Minutes between each leg of a ticket and the next one, scheduled and actual.

    Legs follow each other by scheduled departure, equal ones by ``flight_id``.  The last leg
    of a ticket has no row.  The actual time is null where a flight has not left or landed.
    """
    flights = unique_flights(t.flights, ["flight_id", *ROUTE, "scheduled_departure", "scheduled_arrival",
                                         "actual_departure", "actual_arrival"])
    legs = unique_legs(t.ticket_flights, ["ticket_no", "flight_id"]).join(flights, "flight_id")
    following = F.lead(F.struct("flight_id", "departure_airport", "scheduled_departure", "actual_departure")).over(
        Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id"))
    return legs.withColumn("next", following).where(F.col("next").isNotNull()).select(
        "ticket_no", "flight_id", F.col("next.flight_id").alias("next_flight_id"), "arrival_airport",
        F.col("next.departure_airport").alias("next_departure_airport"),
        exact_minutes("scheduled_arrival", "next.scheduled_departure").alias("scheduled_minutes"),
        exact_minutes("actual_arrival", "next.actual_departure").alias("actual_minutes"))


# DuckDB statement of the same result, over the tables as views.
CONNECTION_TIMES_SQL = """
SELECT ticket_no, flight_id, next_id AS next_flight_id, arrival_airport, next_airport AS next_departure_airport,
  epoch(next_sched - scheduled_arrival) / 60 AS scheduled_minutes, epoch(next_actual - actual_arrival) / 60 AS actual_minutes
FROM (SELECT *, lead(flight_id) OVER w AS next_id, lead(departure_airport) OVER w AS next_airport,
        lead(scheduled_departure) OVER w AS next_sched, lead(actual_departure) OVER w AS next_actual
      FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) JOIN (SELECT DISTINCT * FROM flights) USING (flight_id)
      WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id))
WHERE next_id IS NOT NULL
"""


def booking_lead_times(t: AirlineTables) -> DataFrame:
    """Days from booking to the booking's first departure, per route and month of that flight.

    The first flight is taken per ticket and then per booking, so that every join after the
    first sees one row per key.  The median is exact: a task counts distinct numbers of days.
    """
    flights = unique_flights(t.flights, ["flight_id", "scheduled_departure", *ROUTE])
    first = F.min(F.struct("scheduled_departure", "flight_id", *ROUTE)).alias("first")
    per_ticket = (t.ticket_flights.select("ticket_no", "flight_id").join(flights, "flight_id")
                  .groupBy("ticket_no").agg(first))
    per_booking = (t.tickets.select("ticket_no", "book_ref").distinct().join(per_ticket, "ticket_no")
                   .groupBy("book_ref").agg(F.min("first").alias("first")))
    booked = t.bookings.select("book_ref", "book_date").distinct().join(per_booking, "book_ref").select(
        "first.*", F.date_diff(F.col("first.scheduled_departure").cast("date"), F.col("book_date").cast("date")).alias("days"))
    return booked.groupBy(*ROUTE, F.year("scheduled_departure").alias("year"),
                          F.month("scheduled_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("days").alias("avg_days"), F.median("days").alias("median_days"))


# DuckDB statement of the same result, over the tables as views.
BOOKING_LEAD_TIMES_SQL = """
SELECT departure_airport, arrival_airport, CAST(year(scheduled_departure) AS INT) AS year,
  CAST(month(scheduled_departure) AS INT) AS month, count(*) AS bookings, avg(days) AS avg_days, median(days) AS median_days
FROM (SELECT f.*, date_diff('day', CAST(b.book_date AS DATE), CAST(f.scheduled_departure AS DATE)) AS days,
        row_number() OVER (PARTITION BY b.book_ref ORDER BY f.scheduled_departure, f.flight_id) AS place
      FROM (SELECT DISTINCT * FROM bookings) b JOIN tickets USING (book_ref) JOIN ticket_flights USING (ticket_no)
      JOIN flights f USING (flight_id))
WHERE place = 1 GROUP BY ALL
"""


def route_no_shows(t: AirlineTables) -> DataFrame:
    """Sold legs of departed flights, and those without a boarding pass, per directed route."""
    per_flight = checked_legs(t).where("sold").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("sold"), F.count_if(~F.col("boarded")).alias("missing"))
    departed = unique_flights(t.flights.where(F.col("actual_departure").isNotNull()), ["flight_id", *ROUTE])
    return (departed.join(per_flight, "flight_id").groupBy(*ROUTE)
            .agg(F.sum("sold").alias("sold_legs"), F.sum("missing").alias("no_shows"))
            .withColumn("no_show_share", F.col("no_shows") / F.col("sold_legs")))


# DuckDB statement of the same result, over the tables as views.
ROUTE_NO_SHOWS_SQL = """
SELECT departure_airport, arrival_airport, count(*) AS sold_legs, count(*) FILTER (missing) AS no_shows,
  count(*) FILTER (missing) / count(*) AS no_show_share
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM boarding_passes p WHERE p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id) AS missing
      FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) l)
JOIN (SELECT DISTINCT flight_id, departure_airport, arrival_airport FROM flights WHERE actual_departure IS NOT NULL) USING (flight_id)
GROUP BY ALL
"""


def passenger_mileage(t: AirlineTables) -> DataFrame:
    """Legs flown, kilometres and fares per passenger, over all their tickets.

    A leg is flown when it was sold and boarded.  Legs with an unknown airport add no
    kilometres.  Legs are summed per ticket before tickets are joined, so a frequent
    passenger's sum is spread over tasks too.
    """
    lengths = all_route_distances(t).select(*ROUTE, "route_length")
    flights = unique_flights(t.flights, ["flight_id", *ROUTE]).join(lengths, list(ROUTE), "left").select(
        "flight_id", F.coalesce("route_length", F.lit(0.0)).alias("route_length"))
    flown = checked_legs(t).where("sold and boarded")
    per_ticket = flown.join(flights, "flight_id").groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("route_length").alias("km"), F.sum("amount").alias("fares"))
    return (t.tickets.select("ticket_no", "passenger_id").distinct().join(per_ticket, "ticket_no")
            .groupBy("passenger_id").agg(F.sum("legs").alias("legs"), F.sum("km").alias("km"),
                                         F.sum("fares").cast("decimal(20,2)").alias("fares")))


def cancelled_flight_rebooking(t: AirlineTables) -> DataFrame:
    """For each cancelled flight with sold legs: its passengers and fares, and the free seats on
    the route's next flight that is not cancelled.

    The next flight is sought among later departures of the same month, then in the first later
    month that has one, so no task sorts all flights of a busy route.
    """
    flights = unique_flights(t.flights, ["flight_id", *ROUTE, "scheduled_departure", "status", "aircraft_code"])
    flights = flights.withColumn("month", F.trunc(F.col("scheduled_departure").cast("date"), "month"))
    open_flight = F.when(F.col("status") != "Cancelled", F.struct("scheduled_departure", "flight_id", "aircraft_code"))
    times = flights.groupBy(*ROUTE, "month", "scheduled_departure").agg(F.min(open_flight).alias("open"))

    def later(keys: tuple[str, ...], order: str) -> Column:
        frame = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.min("open").over(frame)

    months = times.groupBy(*ROUTE, "month").agg(F.min("open").alias("open")).select(
        *ROUTE, "month", later(ROUTE, "month").alias("next_month"))
    following = times.withColumn("same_month", later((*ROUTE, "month"), "scheduled_departure")).join(
        months, [*ROUTE, "month"]).select(*ROUTE, "scheduled_departure", F.coalesce("same_month", "next_month").alias("next"))

    sold = unique_legs(t.ticket_flights, ["ticket_no", "flight_id", "amount"]).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").cast("decimal(20,2)").alias("fares"))
    seats = t.seats.groupBy("aircraft_code").agg(F.count_distinct("seat_no").alias("seats"))
    seats = seats.withColumnRenamed("aircraft_code", "next_aircraft")
    next_sold = sold.select(F.col("flight_id").alias("next_flight_id"), F.col("legs").alias("next_legs"))
    stranded = (flights.where("status = 'Cancelled'").join(sold, "flight_id")
                .join(following, [*ROUTE, "scheduled_departure"])
                .withColumns({"next_flight_id": F.col("next.flight_id"), "next_aircraft": F.col("next.aircraft_code")}))
    free = F.coalesce("seats", F.lit(0)) - F.coalesce("next_legs", F.lit(0))
    return stranded.join(next_sold, "next_flight_id", "left").join(seats, "next_aircraft", "left").select(
        "flight_id", "legs", "fares", "next_flight_id",
        exact_minutes("scheduled_departure", "next.scheduled_departure").alias("wait_minutes"),
        F.when(F.col("next_flight_id").isNotNull(), free).alias("free_seats"))


# DuckDB statement of the same result, over the tables as views.
CANCELLED_FLIGHT_REBOOKING_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
sold AS (SELECT flight_id, count(*) AS legs, CAST(sum(amount) AS DECIMAL(20,2)) AS fares
         FROM (SELECT DISTINCT * FROM ticket_flights) GROUP BY flight_id),
pairs AS (SELECT c.flight_id, s.legs, s.fares, n.flight_id AS next_flight_id, n.aircraft_code,
            epoch(n.scheduled_departure - c.scheduled_departure) / 60 AS wait_minutes,
            row_number() OVER (PARTITION BY c.flight_id ORDER BY n.scheduled_departure, n.flight_id) AS place
          FROM f c JOIN sold s USING (flight_id) LEFT JOIN f n ON n.departure_airport = c.departure_airport
            AND n.arrival_airport = c.arrival_airport AND n.status <> 'Cancelled' AND n.scheduled_departure > c.scheduled_departure
          WHERE c.status = 'Cancelled')
SELECT p.flight_id, p.legs, p.fares, next_flight_id, wait_minutes, CASE WHEN next_flight_id IS NOT NULL THEN
  (SELECT count(DISTINCT seat_no) FROM seats WHERE seats.aircraft_code = p.aircraft_code) - coalesce(n.legs, 0) END AS free_seats
FROM pairs p LEFT JOIN sold n ON n.flight_id = p.next_flight_id WHERE place = 1
"""


def fuelled_flights(t: AirlineTables) -> DataFrame:
    """Every departed flight between known airports on a known aircraft, with its ``route_length`` and the ``litres`` taken on
    and roubles ``paid`` for them.

    Corrections are negative deliveries and lower both sums.  A flight that took no fuel has 0.
    """
    departed = unique_flights(t.flights.where(F.col("actual_departure").isNotNull()), ["flight_id", "aircraft_code", *ROUTE])
    routed = attach_route(departed.join(known_codes(t.aircrafts, "aircraft_code"), "aircraft_code", "left_semi"), t.airports)
    bought = t.fuel_uplifts.select("uplift_id", "flight_id", "litres", "amount").distinct().groupBy("flight_id").agg(
        F.sum("litres").alias("litres"), F.sum("amount").alias("paid"))
    return routed.join(bought, "flight_id", "left").select(
        "flight_id", "aircraft_code", "route_length", F.coalesce("litres", F.lit(0)).cast("long").alias("litres"),
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"))


def fuel_plan_vs_actual(t: AirlineTables) -> DataFrame:
    """Planned fuel cost of every departed flight against what its fuel deliveries cost.

    Flights with an unknown airport or aircraft have no plan and are left out.
    """
    plan = F.col("route_length") * fuel_l_km(F.col("aircraft_code")) * F.lit(FUEL_PRICE_R_PER_L)
    return fuelled_flights(t).select(
        "flight_id", "aircraft_code", plan.alias("fuel_r_plan"), "litres", F.col("paid").alias("fuel_r_actual")
    ).withColumn("overrun", F.col("fuel_r_actual").cast("double") - F.col("fuel_r_plan"))
