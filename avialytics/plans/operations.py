"""Operational breakdowns: the questions asked for every city, route, aircraft or
month at once, plus the per-row measures they are built from.

Every count is over distinct flights.  Per-city results group on the city after a
broadcast join to ``airports``; a city holding a third of all departures is still
one cheap partial aggregate per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avialytics.functions.fleet import MAKERS, maker_of
from avialytics.functions.text import region_of
from avialytics.functions.timing import day_first_text, span_minutes, span_seconds
from avialytics.operators.relational import (
    city_airport_codes, not_in, unique_flights, unique_legs, with_city)
from avialytics.plans.questions import seat_counts
from avialytics.sources.tables import AirlineTables


def flight_status_counts(t: AirlineTables) -> DataFrame:
    """Flights per status value; statuses never used are absent."""
    return (t.flights.where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count_distinct("flight_id").alias("cnt")))


# DuckDB statement of the same result, over the tables as views.
FLIGHT_STATUS_COUNTS_SQL = """
SELECT status, count(DISTINCT flight_id) AS cnt FROM flights
WHERE status IS NOT NULL GROUP BY status
"""


def seats_by_model_class(t: AirlineTables) -> DataFrame:
    """Seats per aircraft code and fare class in the seat maps."""
    return t.seats.groupBy("aircraft_code", "fare_conditions").agg(F.count(F.lit(1)).alias("cnt"))


# DuckDB statement of the same result, over the tables as views.
SEATS_BY_MODEL_CLASS_SQL = """
SELECT aircraft_code, fare_conditions, count(*) AS cnt FROM seats
GROUP BY aircraft_code, fare_conditions
"""


def _arrived_with_time(flights: DataFrame) -> DataFrame:
    return flights.where((F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull())


def arrival_delays(t: AirlineTables) -> DataFrame:
    """Arrival delay in whole seconds of every arrived flight with a recorded
    arrival; negative when early, days included."""
    return (_arrived_with_time(t.flights)
            .select("flight_id", span_seconds("scheduled_arrival", "actual_arrival").alias("delay_seconds"))
            .distinct())


# DuckDB statement of the same result, over the tables as views.
ARRIVAL_DELAYS_SQL = """
SELECT DISTINCT flight_id, date_sub('second', scheduled_arrival, actual_arrival) AS delay_seconds
FROM flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL
"""


def route_delay_summary(t: AirlineTables) -> DataFrame:
    """Arrived flights, mean and largest arrival delay (seconds) per directed route;
    unknown airport codes are kept as they are."""
    delays = (_arrived_with_time(t.flights)
              .select("flight_id", "departure_airport", "arrival_airport",
                      span_seconds("scheduled_arrival", "actual_arrival").alias("_delay"))
              .distinct())
    return delays.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("_delay").cast("double").alias("avg_delay_seconds"),
        F.max("_delay").alias("max_delay_seconds"))


# DuckDB statement of the same result, over the tables as views.
ROUTE_DELAY_SUMMARY_SQL = """
SELECT departure_airport, arrival_airport, count(*) AS flights,
  avg(d) AS avg_delay_seconds, max(d) AS max_delay_seconds
FROM (SELECT DISTINCT flight_id, departure_airport, arrival_airport,
        date_sub('second', scheduled_arrival, actual_arrival) AS d
      FROM flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL)
GROUP BY departure_airport, arrival_airport
"""


def city_arrivals_by_year(t: AirlineTables) -> DataFrame:
    """Flights that actually arrived per arrival city and calendar year; status
    does not matter, unknown arrival airports and missing arrivals are left out."""
    arrived = with_city(t.flights.where(F.col("actual_arrival").isNotNull()),
                        t.airports, "arrival_airport", "city")
    return arrived.groupBy("city", F.year("actual_arrival").alias("year")).agg(
        F.count_distinct("flight_id").alias("cnt"))


# DuckDB statement of the same result, over the tables as views.
CITY_ARRIVALS_BY_YEAR_SQL = """
SELECT a.city, CAST(year(f.actual_arrival) AS INTEGER) AS year, count(DISTINCT f.flight_id) AS cnt
FROM flights f JOIN airports a ON a.airport_code = f.arrival_airport
WHERE f.actual_arrival IS NOT NULL GROUP BY 1, 2
"""


def city_departures_by_month(t: AirlineTables) -> DataFrame:
    """Flights that actually departed per departure city, year and month."""
    left = with_city(t.flights.where(F.col("actual_departure").isNotNull()),
                     t.airports, "departure_airport", "city")
    return left.groupBy("city", F.year("actual_departure").alias("year"),
                        F.month("actual_departure").alias("month")).agg(
        F.count_distinct("flight_id").alias("cnt"))


# DuckDB statement of the same result, over the tables as views.
CITY_DEPARTURES_BY_MONTH_SQL = """
SELECT a.city, CAST(year(f.actual_departure) AS INTEGER) AS year,
  CAST(month(f.actual_departure) AS INTEGER) AS month, count(DISTINCT f.flight_id) AS cnt
FROM flights f JOIN airports a ON a.airport_code = f.departure_airport
WHERE f.actual_departure IS NOT NULL GROUP BY 1, 2, 3
"""


def cancellations_by_city(t: AirlineTables) -> DataFrame:
    """Cancelled departures per departure city over all dates."""
    cancelled = with_city(t.flights.where(F.col("status") == "Cancelled"),
                          t.airports, "departure_airport", "city")
    return cancelled.groupBy("city").agg(F.count_distinct("flight_id").alias("cnt"))


# DuckDB statement of the same result, over the tables as views.
CANCELLATIONS_BY_CITY_SQL = """
SELECT a.city, count(DISTINCT f.flight_id) AS cnt
FROM flights f JOIN airports a ON a.airport_code = f.departure_airport
WHERE f.status = 'Cancelled' GROUP BY a.city
"""


def largest_model_by_city(t: AirlineTables) -> DataFrame:
    """For every departure city, the model with the most seats among those flying
    out of it (any status or date); ties by model name.

    Departures shrink to distinct (city, aircraft code) pairs before meeting the
    seat counts, and the pick is a plain ``min`` over a (-seats, model) struct,
    which aggregates partially instead of ranking whole groups.
    """
    flown = with_city(t.flights.select("departure_airport", "aircraft_code").distinct(),
                      t.airports, "departure_airport", "city").select("city", "aircraft_code").distinct()
    ranked = flown.join(seat_counts(t), "aircraft_code").select(
        "city", F.struct((-F.col("cnt_seats")).alias("neg"), F.col("model").alias("model")).alias("_rank"))
    return ranked.groupBy("city").agg(F.min("_rank").alias("_best")).select(
        "city", F.col("_best.model").alias("model"))


# DuckDB statement of the same result, over the tables as views.
LARGEST_MODEL_BY_CITY_SQL = """
WITH candidates AS (
  SELECT DISTINCT a.city, f.aircraft_code FROM flights f JOIN airports a ON a.airport_code = f.departure_airport),
ranked AS (
  SELECT c.city, m.model, row_number() OVER (PARTITION BY c.city ORDER BY m.cnt_seats DESC, m.model) AS rn
  FROM candidates c JOIN (SELECT a.model, a.aircraft_code, count(*) AS cnt_seats
FROM aircrafts a JOIN seats s ON s.aircraft_code = a.aircraft_code GROUP BY a.model, a.aircraft_code) m ON m.aircraft_code = c.aircraft_code)
SELECT city, model FROM ranked WHERE rn = 1
"""


def passenger_boarding_seats(t: AirlineTables) -> DataFrame:
    """Every distinct boarding pass that matches a sold leg and a ticket, with the
    passenger and seat.

    Passes and legs are de-duplicated on the same (ticket_no, flight_id) hash
    partitioning, so their semi join needs no further exchange.
    """
    passes = unique_legs(t.boarding_passes.join(
        t.ticket_flights.select("ticket_no", "flight_id"), ["ticket_no", "flight_id"], "left_semi"),
        ["ticket_no", "flight_id", "seat_no"])
    holders = t.tickets.select("ticket_no", "passenger_id").distinct()
    return passes.join(holders, "ticket_no").select("passenger_id", "ticket_no", "flight_id", "seat_no")


# DuckDB statement of the same result, over the tables as views.
PASSENGER_BOARDING_SEATS_SQL = """
SELECT t.passenger_id, bp.ticket_no, bp.flight_id, bp.seat_no
FROM (SELECT DISTINCT ticket_no, flight_id, seat_no FROM boarding_passes) bp
JOIN (SELECT DISTINCT ticket_no, passenger_id FROM tickets) t ON t.ticket_no = bp.ticket_no
WHERE EXISTS (SELECT 1 FROM ticket_flights tf WHERE tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id)
"""


def route_fare_revenue(t: AirlineTables) -> DataFrame:
    """Sold legs and takings per directed route and fare class over all flights.

    Legs are aggregated per (flight, class) before meeting ``flights``, so the join
    sees at most one row per flight and class however busy a flight is.
    """
    per_flight = unique_legs(t.ticket_flights).groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("_legs"), F.sum("amount").alias("_revenue"))
    routes = unique_flights(t.flights, ["flight_id", "departure_airport", "arrival_airport"])
    return per_flight.join(routes, "flight_id").groupBy(
        "departure_airport", "arrival_airport", "fare_conditions").agg(
        F.sum("_legs").alias("legs"), F.sum("_revenue").cast("decimal(20,2)").alias("revenue"))


# DuckDB statement of the same result, over the tables as views.
ROUTE_FARE_REVENUE_SQL = """
SELECT f.departure_airport, f.arrival_airport, l.fare_conditions, count(*) AS legs,
  CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights) l
JOIN (SELECT DISTINCT flight_id, departure_airport, arrival_airport FROM flights) f ON f.flight_id = l.flight_id
GROUP BY 1, 2, 3
"""


def airport_regions(t: AirlineTables) -> DataFrame:
    """World region of every airport from its time-zone name; null without one."""
    return t.airports.select("airport_code", region_of(F.col("timezone")).alias("w_part"))


# DuckDB statement of the same result, over the tables as views.
AIRPORT_REGIONS_SQL = """
SELECT airport_code, nullif(regexp_extract(timezone, '[^/]+', 0), '') AS w_part FROM airports
"""


def aircraft_makers(t: AirlineTables, makers: Sequence[str] = MAKERS) -> DataFrame:
    """Maker of every aircraft model (the maker named last in the model text), null
    when it names none of ``makers``."""
    return t.aircrafts.select("aircraft_code", maker_of(F.col("model"), makers).alias("maker"))


# DuckDB statement of the same result, over the tables as views.
AIRCRAFT_MAKERS_SQL = """
SELECT aircraft_code, nullif(regexp_extract(model, '^.*(Boeing|Sukhoi Superjet|Airbus)', 1), '') AS maker
FROM aircrafts
"""


def booking_amounts_by_month(t: AirlineTables) -> DataFrame:
    """Bookings and the smallest booking total per month of booking."""
    return t.bookings.groupBy(F.year("book_date").alias("year"), F.month("book_date").alias("month")).agg(
        F.count_distinct("book_ref").alias("bookings"), F.min("total_amount").alias("min_amount"))


# DuckDB statement of the same result, over the tables as views.
BOOKING_AMOUNTS_BY_MONTH_SQL = """
SELECT CAST(year(book_date) AS INTEGER) AS year, CAST(month(book_date) AS INTEGER) AS month,
  count(DISTINCT book_ref) AS bookings, min(total_amount) AS min_amount
FROM bookings GROUP BY 1, 2
"""


def average_flight_minutes_by_model(t: AirlineTables) -> DataFrame:
    """Arrived flights and their mean actual duration in whole minutes (days
    dropped per flight, mean rounded down) per aircraft code."""
    arrived = (t.flights.where((F.col("status") == "Arrived")
                               & F.col("actual_departure").isNotNull()
                               & F.col("actual_arrival").isNotNull())
               .select("flight_id", "aircraft_code",
                       span_minutes("actual_departure", "actual_arrival").alias("_minutes"))
               .distinct())
    return arrived.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("flights"), F.floor(F.avg("_minutes")).cast("bigint").alias("avg_flight"))


# DuckDB statement of the same result, over the tables as views.
AVERAGE_FLIGHT_MINUTES_BY_MODEL_SQL = """
SELECT aircraft_code, count(*) AS flights, CAST(floor(avg(m)) AS BIGINT) AS avg_flight
FROM (SELECT DISTINCT flight_id, aircraft_code, date_sub('minute', actual_departure, actual_arrival) % 1440 AS m
      FROM flights WHERE status = 'Arrived' AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL)
GROUP BY aircraft_code
"""


def departures_not_to_city_by_origin(t: AirlineTables, excluded: str = "Moscow") -> DataFrame:
    """Per departure city, departures (any status or date) to no airport of
    ``excluded``, with ``NOT IN`` semantics; cities whose every departure goes there
    show 0.

    Two aggregates over the same de-duplicated flights (Spark reuses the exchange):
    all departures per city, and those passing the null-aware anti join.
    """
    flights = unique_flights(t.flights, ["flight_id", "departure_airport", "arrival_airport"])
    excluded_codes = city_airport_codes(t.airports, excluded)
    every = with_city(flights, t.airports, "departure_airport", "city").groupBy("city").agg(
        F.count(F.lit(1)).alias("_all"))
    kept = with_city(flights.where(not_in("arrival_airport", excluded_codes)),
                     t.airports, "departure_airport", "city").groupBy("city").agg(
        F.count(F.lit(1)).alias("_kept"))
    return every.join(kept, "city", "left").select(
        "city", F.coalesce(F.col("_kept"), F.lit(0)).cast("bigint").alias("cnt"))


# DuckDB statement of the same result, over the tables as views.
DEPARTURES_NOT_TO_CITY_BY_ORIGIN_SQL = """
WITH f AS (SELECT DISTINCT flight_id, departure_airport, arrival_airport FROM flights),
kept AS (SELECT flight_id FROM f WHERE arrival_airport NOT IN (SELECT airport_code FROM airports WHERE city = 'Moscow'))
SELECT a.city, count(*) FILTER (WHERE f.flight_id IN (SELECT flight_id FROM kept)) AS cnt
FROM f JOIN airports a ON a.airport_code = f.departure_airport GROUP BY a.city
"""


def first_departure_by_airport(t: AirlineTables) -> DataFrame:
    """Earliest scheduled departure per departure airport as ``dd.MM.yyyy``."""
    return t.flights.groupBy("departure_airport").agg(F.min("scheduled_departure").alias("_first")).select(
        "departure_airport", day_first_text("_first").alias("first_departure"))


# DuckDB statement of the same result, over the tables as views.
FIRST_DEPARTURE_BY_AIRPORT_SQL = """
SELECT departure_airport, strftime(min(scheduled_departure), '%d.%m.%Y') AS first_departure
FROM flights GROUP BY departure_airport
"""


def flights_per_aircraft_month(t: AirlineTables) -> DataFrame:
    """Flights per aircraft code and month of scheduled departure, with the
    cancelled ones counted apart; unknown codes are kept."""
    flights = unique_flights(t.flights, ["flight_id", "aircraft_code", "scheduled_departure", "status"])
    return flights.groupBy("aircraft_code", F.year("scheduled_departure").alias("year"),
                           F.month("scheduled_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"))


# DuckDB statement of the same result, over the tables as views.
FLIGHTS_PER_AIRCRAFT_MONTH_SQL = """
SELECT aircraft_code, CAST(year(scheduled_departure) AS INTEGER) AS year,
  CAST(month(scheduled_departure) AS INTEGER) AS month, count(*) AS flights,
  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM (SELECT DISTINCT * FROM flights) GROUP BY 1, 2, 3
"""


def cabin_sizes(t: AirlineTables) -> DataFrame:
    """Seats per aircraft code and fare class in the seat maps."""
    return t.seats.groupBy("aircraft_code", "fare_conditions").agg(F.count(F.lit(1)).alias("_seats"))


def legs_per_flight_class(t: AirlineTables) -> DataFrame:
    """Distinct sold legs per flight and fare class; partial aggregation keeps a
    flight carrying a large share of all legs at one row per task."""
    return unique_legs(t.ticket_flights).groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("_sold"))


def route_load_factor(t: AirlineTables, exclude_status: str = "Cancelled") -> DataFrame:
    """Seats offered and legs sold per directed route and fare class over every
    flight whose status is not ``exclude_status``, any date.

    ``flights`` counts the flights whose aircraft offers the class and
    ``seats_offered`` their seats of it; ``legs_sold`` counts distinct sold legs
    of the class on the route's flights, so a leg sold in a class the aircraft
    lacks still counts (with no seats offered).  ``load_factor`` is
    ``legs_sold / seats_offered``, null when nothing was offered and above 1 when
    a class was oversold.

    Both sides are reduced to one row per route and class before they meet, so
    the final full join is small.
    """
    route = ["departure_airport", "arrival_airport"]
    flights = unique_flights(t.flights.where(F.col("status") != exclude_status),
                             ["flight_id", *route, "aircraft_code"])
    offered = (flights.join(cabin_sizes(t), "aircraft_code")
               .groupBy(*route, "fare_conditions")
               .agg(F.count(F.lit(1)).alias("flights"), F.sum("_seats").alias("seats_offered")))
    sold = (legs_per_flight_class(t).join(flights.select("flight_id", *route), "flight_id")
            .groupBy(*route, "fare_conditions").agg(F.sum("_sold").alias("legs_sold")))
    keys = [*route, "fare_conditions"]
    sold = sold.select(*[F.col(k).alias(f"_sold_{k}") for k in keys], "legs_sold")
    same = [F.col(k).eqNullSafe(F.col(f"_sold_{k}")) for k in keys]
    both = offered.join(sold, same[0] & same[1] & same[2], "full")
    seats = F.coalesce(F.col("seats_offered"), F.lit(0)).cast("bigint")
    legs = F.coalesce(F.col("legs_sold"), F.lit(0)).cast("bigint")
    return both.select(
        *[F.coalesce(F.col(k), F.col(f"_sold_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
        seats.alias("seats_offered"), legs.alias("legs_sold"),
        F.when(seats > 0, legs / seats).alias("load_factor"))


# DuckDB statement of the same result, over the tables as views.
ROUTE_LOAD_FACTOR_SQL = """
WITH f AS (SELECT DISTINCT flight_id, departure_airport, arrival_airport, aircraft_code
           FROM flights WHERE status <> 'Cancelled'),
cabins AS (SELECT aircraft_code, fare_conditions, count(*) AS n FROM seats GROUP BY 1, 2),
offered AS (SELECT f.departure_airport, f.arrival_airport, c.fare_conditions,
                   count(*) AS flights, sum(c.n) AS seats_offered
            FROM f JOIN cabins c ON c.aircraft_code = f.aircraft_code GROUP BY 1, 2, 3),
sold AS (SELECT f.departure_airport, f.arrival_airport, l.fare_conditions, count(*) AS legs_sold
         FROM (SELECT DISTINCT * FROM ticket_flights) l JOIN f ON f.flight_id = l.flight_id GROUP BY 1, 2, 3)
SELECT coalesce(o.departure_airport, s.departure_airport) AS departure_airport,
  coalesce(o.arrival_airport, s.arrival_airport) AS arrival_airport,
  coalesce(o.fare_conditions, s.fare_conditions) AS fare_conditions,
  coalesce(o.flights, 0) AS flights, CAST(coalesce(o.seats_offered, 0) AS BIGINT) AS seats_offered,
  coalesce(s.legs_sold, 0) AS legs_sold,
  CAST(coalesce(s.legs_sold, 0) AS DOUBLE) / nullif(coalesce(o.seats_offered, 0), 0) AS load_factor
FROM offered o FULL JOIN sold s
  ON o.departure_airport IS NOT DISTINCT FROM s.departure_airport
 AND o.arrival_airport IS NOT DISTINCT FROM s.arrival_airport
 AND o.fare_conditions IS NOT DISTINCT FROM s.fare_conditions
"""


def overbooked_flights(t: AirlineTables) -> DataFrame:
    """Flights that sold more distinct legs in a fare class than their aircraft
    has seats of that class, any status or date.

    Only flights whose aircraft has a seat map are judged; a class missing from
    the map counts as 0 seats, so any leg sold in it is an overbooking.
    """
    mapped = t.seats.select("aircraft_code").distinct()
    flights = unique_flights(t.flights, ["flight_id", "aircraft_code"]).join(
        mapped, "aircraft_code", "left_semi")
    joined = (legs_per_flight_class(t).join(flights, "flight_id")
              .join(cabin_sizes(t), ["aircraft_code", "fare_conditions"], "left"))
    seats = F.coalesce(F.col("_seats"), F.lit(0)).cast("bigint")
    return joined.where(F.col("_sold") > seats).select(
        "flight_id", "aircraft_code", "fare_conditions",
        F.col("_sold").alias("legs_sold"), seats.alias("seats"))


# DuckDB statement of the same result, over the tables as views.
OVERBOOKED_FLIGHTS_SQL = """
WITH cabins AS (SELECT aircraft_code, fare_conditions, count(*) AS n FROM seats GROUP BY 1, 2),
f AS (SELECT DISTINCT flight_id, aircraft_code FROM flights
      WHERE aircraft_code IN (SELECT aircraft_code FROM seats)),
sold AS (SELECT flight_id, fare_conditions, count(*) AS legs_sold
         FROM (SELECT DISTINCT * FROM ticket_flights) GROUP BY 1, 2)
SELECT s.flight_id, f.aircraft_code, s.fare_conditions, s.legs_sold, CAST(coalesce(c.n, 0) AS BIGINT) AS seats
FROM sold s JOIN f ON f.flight_id = s.flight_id
LEFT JOIN cabins c ON c.aircraft_code = f.aircraft_code AND c.fare_conditions = s.fare_conditions
WHERE s.legs_sold > coalesce(c.n, 0)
"""
