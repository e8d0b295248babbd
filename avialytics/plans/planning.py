"""Figures for planning: takings with all subtotals, fuel prices, expected loads and cheaper aircraft."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avialytics.functions.timing import ntz_literal
from avialytics.operators.relational import unique_flights, unique_legs
from avialytics.plans.economics import attach_route, winter_filter
from avialytics.plans.travel import ROUTE, fuelled_flights
from avialytics.sources.tables import AirlineTables


def revenue_subtotals(t: AirlineTables) -> DataFrame:
    """Sold legs and takings by route, aircraft, fare class and month of departure, with every subtotal.

    There are rows for each of the 16 choices among these four features.  The columns of a feature that
    was not chosen are null, which means all.  Legs of flights missing from ``flights`` are left out.

    Legs are summed per flight and then per full combination, so only these few rows are multiplied for
    the subtotals.
    """
    per_flight = unique_legs(t.ticket_flights).groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue"))
    flights = unique_flights(t.flights, ["flight_id", *ROUTE, "aircraft_code", "scheduled_departure"])
    month = F.struct(F.year("scheduled_departure").alias("year"), F.month("scheduled_departure").alias("month"))
    sums = [F.sum("legs").alias("legs"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")]
    features = ["route", "aircraft_code", "fare_conditions", "period"]
    finest = (per_flight.join(flights, "flight_id")
              .withColumns({"route": F.struct(*ROUTE), "period": month}).groupBy(*features).agg(*sums))
    return finest.cube(*features).agg(*sums).select("route.*", "aircraft_code", "fare_conditions", "period.*", "legs", "revenue")


# DuckDB statement of the same result, over the tables as views.
REVENUE_SUBTOTALS_SQL = """
SELECT departure_airport, arrival_airport, aircraft_code, fare_conditions, year, month,
  count(*) AS legs, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN (SELECT DISTINCT flight_id, departure_airport, arrival_airport, aircraft_code,
        CAST(year(scheduled_departure) AS INT) AS year, CAST(month(scheduled_departure) AS INT) AS month FROM flights) USING (flight_id)
GROUP BY CUBE ((departure_airport, arrival_airport), aircraft_code, fare_conditions, (year, month))
"""


def fuel_price_trend(t: AirlineTables) -> DataFrame:
    """Price per litre of every fuel delivery, and its change from the airport's delivery before.

    Corrections (negative litres) and deliveries to unknown flights are left out.  The airport is the one
    that the flight leaves from.  Prices are rounded half up to four decimals.

    An airport's deliveries are put in order day by day; the first of a day follows the last of the
    airport's previous day with deliveries.  So a busy airport is spread over as many tasks as it has days.
    """
    price = F.round(F.col("amount") / F.col("litres"), 4).cast("decimal(12,4)")
    bought = t.fuel_uplifts.where("litres > 0").distinct().join(
        unique_flights(t.flights, ["flight_id", "departure_airport"]), "flight_id")
    bought = bought.select("uplift_id", "departure_airport", "fuelled_at", price.alias("price_r_l"),
                           F.col("fuelled_at").cast("date").alias("day"))
    delivery = F.struct("fuelled_at", "uplift_id", "price_r_l")
    days = bought.groupBy("departure_airport", "day").agg(F.max(delivery).alias("last")).select(
        "departure_airport", "day", F.lag("last").over(Window.partitionBy("departure_airport").orderBy("day")).alias("day_before"))
    same_day = F.lag(delivery).over(Window.partitionBy("departure_airport", "day").orderBy("fuelled_at", "uplift_id"))
    return (bought.withColumn("same_day", same_day).join(days, ["departure_airport", "day"])
            .withColumn("previous", F.coalesce("same_day", "day_before"))
            .select("uplift_id", "departure_airport", "fuelled_at", "price_r_l", F.col("previous.uplift_id").alias("previous_uplift_id"),
                    (F.col("price_r_l") - F.col("previous.price_r_l")).cast("decimal(12,4)").alias("change_r_l")))


# DuckDB statement of the same result, over the tables as views.  Prices are rounded in whole numbers.
FUEL_PRICE_TREND_SQL = """
WITH priced AS (
  SELECT uplift_id, departure_airport, fuelled_at,
    (2 * CAST(amount * 100 AS HUGEINT) * 100 + litres) // (2 * CAST(litres AS HUGEINT)) AS price
  FROM (SELECT DISTINCT * FROM fuel_uplifts WHERE litres > 0)
  JOIN (SELECT DISTINCT flight_id, departure_airport FROM flights) USING (flight_id))
SELECT uplift_id, departure_airport, fuelled_at, CAST(CAST(price AS DECIMAL(20,4)) / 10000 AS DECIMAL(12,4)) AS price_r_l,
  lag(uplift_id) OVER w AS previous_uplift_id,
  CAST(CAST(price - lag(price) OVER w AS DECIMAL(20,4)) / 10000 AS DECIMAL(12,4)) AS change_r_l
FROM priced WINDOW w AS (PARTITION BY departure_airport ORDER BY fuelled_at, uplift_id)
"""


def seats_per_aircraft(t: AirlineTables) -> DataFrame:
    """Seats of all classes in each seat map."""
    return t.seats.groupBy("aircraft_code").agg(F.count_distinct("seat_no").alias("seats"))


def load_forecast(t: AirlineTables, as_of: str = "2017-08-15 18:00:00") -> DataFrame:
    """For each flight that leaves after ``as_of``, the legs it will probably have sold by then.

    Legs sold so far are scaled by the share of all departed flights' legs that had been booked as many days
    ahead.  The forecast is null where no past leg was booked so early; it may exceed the ``seats``.
    Cancelled flights are left out, and so are legs without a known ticket and booking.

    Legs are counted per flight and day of booking before they meet flights.  What is left to add up is one
    row for each number of days.
    """
    booked_on = t.tickets.select("ticket_no", "book_ref").distinct().join(
        t.bookings.select("book_ref", F.col("book_date").cast("date").alias("booked")).distinct(), "book_ref")
    per_day = (unique_legs(t.ticket_flights, ["ticket_no", "flight_id"]).join(booked_on, "ticket_no")
               .groupBy("flight_id", "booked").agg(F.count(F.lit(1)).alias("legs")))
    flights = unique_flights(t.flights, ["flight_id", "scheduled_departure", "actual_departure", "status", "aircraft_code"])
    leaves_on = F.col("scheduled_departure").cast("date")

    moment = ntz_literal(dt.datetime.fromisoformat(as_of))
    coming = flights.where((F.col("scheduled_departure") > moment) & (F.col("status") != "Cancelled")).select(
        "flight_id", "aircraft_code", F.date_diff(leaves_on, moment.cast("date")).alias("days_left"))
    past = per_day.join(flights.where("actual_departure is not null"), "flight_id").select(
        F.date_diff(leaves_on, F.col("booked")).alias("days_left"), "legs")
    # The days of coming flights are added with no legs, so that each finds its own row.
    lead = past.unionByName(coming.select("days_left", F.lit(0).cast("long").alias("legs"))).groupBy("days_left").agg(F.sum("legs").alias("legs"))
    earlier = F.sum("legs").over(Window.orderBy(F.desc("days_left")))
    growth = lead.select("days_left", F.when(earlier > 0, F.sum("legs").over(Window.partitionBy()) / earlier).alias("growth"))

    sold = per_day.groupBy("flight_id").agg(F.sum("legs").alias("sold"))
    return (coming.join(sold, "flight_id", "left").join(growth, "days_left").join(seats_per_aircraft(t), "aircraft_code", "left")
            .withColumn("sold", F.coalesce("sold", F.lit(0)))
            .select("flight_id", "days_left", "sold", (F.col("sold") * F.col("growth")).alias("expected_legs"),
                    F.coalesce("seats", F.lit(0)).alias("seats")))


# DuckDB statement of the same result, over the tables as views.
LOAD_FORECAST_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
legs AS (SELECT DISTINCT l.ticket_no, l.flight_id, date_diff('day', CAST(b.book_date AS DATE), CAST(f.scheduled_departure AS DATE)) AS lead,
           f.actual_departure IS NOT NULL AS past
         FROM ticket_flights l JOIN tickets USING (ticket_no) JOIN bookings b USING (book_ref) JOIN f USING (flight_id)),
coming AS (SELECT flight_id, aircraft_code, CAST(date_diff('day', DATE '2017-08-15', CAST(scheduled_departure AS DATE)) AS INT) AS days_left
           FROM f WHERE scheduled_departure > TIMESTAMP '2017-08-15 18:00:00' AND status <> 'Cancelled'),
early AS (SELECT days_left, count(*) FILTER (past) AS everyone, count(*) FILTER (past AND lead >= days_left) AS early
          FROM (SELECT DISTINCT days_left FROM coming), legs GROUP BY days_left)
SELECT flight_id, days_left, coalesce(sold, 0) AS sold, CASE WHEN early > 0 THEN coalesce(sold, 0) * (everyone / early) END AS expected_legs,
  (SELECT count(*) FROM seats s WHERE s.aircraft_code = c.aircraft_code) AS seats
FROM coming c LEFT JOIN early USING (days_left) LEFT JOIN (SELECT flight_id, count(*) AS sold FROM legs GROUP BY flight_id) USING (flight_id)
"""


def cheapest_aircraft_by_route(t: AirlineTables) -> DataFrame:
    """For every winter route, the aircraft that would carry its fullest flight on the least fuel, and the one
    mostly flown, with the litres that each burns on the way.

    An aircraft's burn per kilometre comes from the fuel that its departed flights took on, in any month.  It
    qualifies for a route if its range and its seats suffice.  Among equals the smallest code is named.  Codes and litres are null
    where no burn is known or no aircraft qualifies.
    """
    burns = (fuelled_flights(t).groupBy("aircraft_code").agg(F.sum("litres").alias("litres"), F.sum("route_length").alias("km"))
             .where("litres > 0 and km > 0").select("aircraft_code", (F.col("litres") / F.col("km")).alias("burn")))
    # One short list of the models, cheapest first, is looked through for every route.
    fleet = burns.join(t.aircrafts, "aircraft_code").join(seats_per_aircraft(t), "aircraft_code").agg(
        F.sort_array(F.collect_list(F.struct("burn", "aircraft_code", "range", "seats"))))

    winter = unique_flights(winter_filter(t.flights), ["flight_id", "aircraft_code", *ROUTE])
    legs = unique_legs(t.ticket_flights, ["ticket_no", "flight_id"]).groupBy("flight_id").agg(F.count(F.lit(1)).alias("legs"))
    flown = winter.join(legs, "flight_id", "left").groupBy(*ROUTE, "aircraft_code").agg(
        F.count(F.lit(1)).alias("flights"), F.coalesce(F.max("legs"), F.lit(0)).alias("legs"))
    routes = attach_route(flown.groupBy(*ROUTE).agg(
        F.max("legs").alias("max_legs"), F.min(F.struct(-F.col("flights"), "aircraft_code")).getField("aircraft_code").alias("aircraft_code")),
        t.airports)
    fitting = F.filter("fleet", lambda craft: (craft["range"] >= F.col("route_length")) & (craft["seats"] >= F.col("max_legs")))
    return (routes.join(burns, "aircraft_code", "left").withColumn("fleet", fleet.scalar()).withColumn("best", F.get(fitting, F.lit(0)))
            .select(*ROUTE, "route_length", "max_legs", "aircraft_code", (F.col("route_length") * F.col("burn")).alias("fuel_l"),
                    F.col("best.aircraft_code").alias("best_aircraft_code"), (F.col("route_length") * F.col("best.burn")).alias("best_fuel_l")))


# DuckDB statement of the same result, over the tables as views.
CHEAPEST_AIRCRAFT_BY_ROUTE_SQL = """
WITH spots AS (SELECT airport_code, radians(latitude) AS lat, radians(longitude) AS lon FROM airports),
f AS (SELECT DISTINCT flights.*, 6382.795 * acos(greatest(-1, least(1, sin(o.lat) * sin(d.lat) + cos(o.lat) * cos(d.lat) * cos(o.lon - d.lon)))) AS km
      FROM flights JOIN spots o ON o.airport_code = departure_airport JOIN spots d ON d.airport_code = arrival_airport),
fuel AS (SELECT flight_id, sum(litres) AS litres FROM (SELECT DISTINCT * FROM fuel_uplifts) GROUP BY flight_id),
burns AS (SELECT aircraft_code, sum(litres) / sum(km) AS burn, any_value(range) AS reach,
            (SELECT count(*) FROM seats s WHERE s.aircraft_code = f.aircraft_code) AS places
          FROM f JOIN aircrafts USING (aircraft_code) LEFT JOIN fuel USING (flight_id)
          WHERE actual_departure IS NOT NULL GROUP BY aircraft_code HAVING sum(litres) > 0 AND sum(km) > 0),
winter AS (SELECT *, (SELECT count(DISTINCT ticket_no) FROM ticket_flights l WHERE l.flight_id = f.flight_id) AS legs
           FROM f WHERE status <> 'Cancelled' AND month(scheduled_departure) IN (12, 1, 2)),
routes AS (SELECT departure_airport, arrival_airport, any_value(km) AS route_length, max(legs) AS max_legs
           FROM winter GROUP BY ALL),
usual AS (SELECT departure_airport, arrival_airport, aircraft_code FROM winter GROUP BY departure_airport, arrival_airport, aircraft_code
          QUALIFY row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY count(*) DESC, aircraft_code) = 1)
SELECT departure_airport, arrival_airport, route_length, max_legs, u.aircraft_code, route_length * own.burn AS fuel_l,
  best.aircraft_code AS best_aircraft_code, route_length * best.burn AS best_fuel_l
FROM routes JOIN usual u USING (departure_airport, arrival_airport) LEFT JOIN burns own ON own.aircraft_code = u.aircraft_code
LEFT JOIN burns best ON best.reach >= route_length AND best.places >= greatest(max_legs, 1)
QUALIFY row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY best.burn, best.aircraft_code) = 1
"""
