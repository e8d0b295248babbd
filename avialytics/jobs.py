"""One entry per job, taking ``(spark, folder)`` where ``folder`` holds the eight
tables as ``{name}.parquet``.  Each returns a DataFrame with the job's default
parameters, some after running Spark jobs of their own; call the functions in :mod:`avialytics.plans` directly to change them.

Jobs that write (``ingest_airline_tables``, ``flight_economics_by_city``) put their
output below the shared work folder named by ``spark.checkpoint.dir``, or below an
explicit ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avialytics.plans import economics, history, operations, passengers, planning, quality, questions, report, timetable, travel
from avialytics.session import folder_digest, shared_work_dir
from avialytics.sources import ingest
from avialytics.sources.tables import load_tables
from avialytics.streaming import board


# Flight economics and its stages.

def scoped_flights(spark: SparkSession, folder: str) -> DataFrame:
    return economics.scoped_flights(load_tables(spark, folder))


def active_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return economics.active_routes(economics.scoped_flights(t), t.airports)


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    return economics.route_distances(load_tables(spark, folder))


def all_route_distances(spark: SparkSession, folder: str) -> DataFrame:
    return economics.all_route_distances(load_tables(spark, folder))


def active_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return economics.active_aircraft(load_tables(spark, folder))


def aircraft_profile(spark: SparkSession, folder: str) -> DataFrame:
    return economics.aircraft_profile(load_tables(spark, folder))


def flight_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_revenue(load_tables(spark, folder))


def flight_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_revenue_all(load_tables(spark, folder))


def flight_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_minutes(load_tables(spark, folder))


def fuel_cost(spark: SparkSession, folder: str) -> DataFrame:
    return economics.fuel_cost(load_tables(spark, folder))


def full_load_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return economics.full_load_revenue(load_tables(spark, folder))


def flight_economics(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_economics(load_tables(spark, folder))


def flight_margin(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_margin(load_tables(spark, folder))


def route_economics(spark: SparkSession, folder: str) -> DataFrame:
    return economics.route_economics(load_tables(spark, folder))


def flight_economics_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return economics.flight_economics_dropped(load_tables(spark, folder))


def _work_subdir(spark: SparkSession, job: str, folder: str) -> str:
    digest = folder_digest(folder)
    return f"{shared_work_dir(spark)}/avialytics/{job}/{digest}"


def flight_economics_by_city(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the all-city economics in one folder per ``city`` and return the written
    table.  The city is also kept as a column, since a folder name can't tell an empty one from null.

    The ``rebalance`` hint gathers each city's rows into few tasks before the
    write, so the file count stays near one per city instead of one per task and
    city; adaptive execution splits a city holding a large share of the flights
    over several tasks by the advisory partition size.
    """
    result = economics.flight_economics_by_city(load_tables(spark, folder))
    target = out_dir or _work_subdir(spark, "economics_by_city", folder)
    (result.withColumn("city", F.col("departure_city")).hint("rebalance", "city")
     .write.mode("overwrite").partitionBy("city").parquet(target))
    return spark.read.schema(result.schema).parquet(target).select(*result.columns)


# Data quality and ingest.

def ingest_airline_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_airline_tables(spark, folder, out_dir or ingest.default_out_dir(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(load_tables(spark, folder))


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_reference_report(load_tables(spark, folder))


def booking_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.booking_total_mismatches(load_tables(spark, folder))


def seat_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.seat_conflicts(load_tables(spark, folder))


# The operational questions.

def unit_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.unit_questions_report(load_tables(spark, folder))


def multi_airport_cities(spark: SparkSession, folder: str) -> DataFrame:
    return questions.multi_airport_cities(load_tables(spark, folder))


def status_count(spark: SparkSession, folder: str) -> DataFrame:
    return questions.status_count(load_tables(spark, folder))


def airborne_flights(spark: SparkSession, folder: str) -> DataFrame:
    return questions.flights_with_status(load_tables(spark, folder))


def model_seats(spark: SparkSession, folder: str) -> DataFrame:
    return questions.model_seats(load_tables(spark, folder))


def arrivals_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return questions.arrivals_in_period(load_tables(spark, folder))


def cancelled_flights(spark: SparkSession, folder: str) -> DataFrame:
    return questions.cancelled_flights(load_tables(spark, folder))


def models_by_maker(spark: SparkSession, folder: str) -> DataFrame:
    return questions.models_by_maker(load_tables(spark, folder))


def airports_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return questions.airports_by_region(load_tables(spark, folder))


def worst_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return questions.worst_arrival_delay(load_tables(spark, folder))


def first_departure(spark: SparkSession, folder: str) -> DataFrame:
    return questions.first_departure(load_tables(spark, folder))


def longest_flight_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.longest_flight_minutes(load_tables(spark, folder))


def longest_route(spark: SparkSession, folder: str) -> DataFrame:
    return questions.longest_route(load_tables(spark, folder))


def average_flight_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.average_flight_minutes(load_tables(spark, folder))


def largest_cabin(spark: SparkSession, folder: str) -> DataFrame:
    return questions.largest_cabin(load_tables(spark, folder))


def cheapest_booking(spark: SparkSession, folder: str) -> DataFrame:
    return questions.cheapest_booking(load_tables(spark, folder))


def passenger_seats(spark: SparkSession, folder: str) -> DataFrame:
    return questions.passenger_seats(load_tables(spark, folder))


def city_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return questions.city_arrivals(load_tables(spark, folder))


def city_season_departures(spark: SparkSession, folder: str) -> DataFrame:
    return questions.city_season_departures(load_tables(spark, folder))


def city_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return questions.city_cancellations(load_tables(spark, folder))


def departures_not_to_city(spark: SparkSession, folder: str) -> DataFrame:
    return questions.departures_not_to_city(load_tables(spark, folder))


def largest_model_from_city(spark: SparkSession, folder: str) -> DataFrame:
    return questions.largest_model_from_city(load_tables(spark, folder))


# Breakdowns over every city, route, aircraft or month.

def flight_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.flight_status_counts(load_tables(spark, folder))


def seats_by_model_class(spark: SparkSession, folder: str) -> DataFrame:
    return operations.seats_by_model_class(load_tables(spark, folder))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    return operations.arrival_delays(load_tables(spark, folder))


def route_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return operations.route_delay_summary(load_tables(spark, folder))


def city_arrivals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return operations.city_arrivals_by_year(load_tables(spark, folder))


def city_departures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.city_departures_by_month(load_tables(spark, folder))


def cancellations_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return operations.cancellations_by_city(load_tables(spark, folder))


def largest_model_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return operations.largest_model_by_city(load_tables(spark, folder))


def passenger_boarding_seats(spark: SparkSession, folder: str) -> DataFrame:
    return operations.passenger_boarding_seats(load_tables(spark, folder))


def route_fare_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return operations.route_fare_revenue(load_tables(spark, folder))


def airport_regions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.airport_regions(load_tables(spark, folder))


def aircraft_makers(spark: SparkSession, folder: str) -> DataFrame:
    return operations.aircraft_makers(load_tables(spark, folder))


def booking_amounts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.booking_amounts_by_month(load_tables(spark, folder))


def average_flight_minutes_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return operations.average_flight_minutes_by_model(load_tables(spark, folder))


def departures_not_to_city_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return operations.departures_not_to_city_by_origin(load_tables(spark, folder))


def first_departure_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return operations.first_departure_by_airport(load_tables(spark, folder))


def flights_per_aircraft_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.flights_per_aircraft_month(load_tables(spark, folder))


def route_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    return operations.route_load_factor(load_tables(spark, folder))


def overbooked_flights(spark: SparkSession, folder: str) -> DataFrame:
    return operations.overbooked_flights(load_tables(spark, folder))


# Journeys, capacity and fuel bought.

def connection_times(spark: SparkSession, folder: str) -> DataFrame:
    return travel.connection_times(load_tables(spark, folder))


def booking_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return travel.booking_lead_times(load_tables(spark, folder))


def route_no_shows(spark: SparkSession, folder: str) -> DataFrame:
    return travel.route_no_shows(load_tables(spark, folder))


def passenger_mileage(spark: SparkSession, folder: str) -> DataFrame:
    return travel.passenger_mileage(load_tables(spark, folder))


def cancelled_flight_rebooking(spark: SparkSession, folder: str) -> DataFrame:
    return travel.cancelled_flight_rebooking(load_tables(spark, folder))


def fuel_plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return travel.fuel_plan_vs_actual(load_tables(spark, folder))


# Planning, and what tickets say about passengers.

def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.revenue_subtotals(load_tables(spark, folder))


def fuel_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return planning.fuel_price_trend(load_tables(spark, folder))


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.load_forecast(load_tables(spark, folder))


def cheapest_aircraft_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return planning.cheapest_aircraft_by_route(load_tables(spark, folder))


def passenger_identities(spark: SparkSession, folder: str) -> DataFrame:
    return passengers.passenger_identities(load_tables(spark, folder))


def frequent_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    return passengers.frequent_itineraries(load_tables(spark, folder))


# Flights in time, and stored tables that later questions build on.

def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.earliest_arrivals(load_tables(spark, folder))


def airborne_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.airborne_peaks(load_tables(spark, folder))


def delay_percentiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Summarises the delays of every month and answers all spans of months from that."""
    target = out_dir or _work_subdir(spark, "delay_summaries", folder)
    timetable.summarise_delays(load_tables(spark, folder), target)
    return timetable.delay_percentiles(spark, target)


def journey_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stores every leg with its ticket, flight and boarding pass, bucketed by ticket and flight."""
    target = out_dir or _work_subdir(spark, "journeys", folder)
    return history.store_by_leg(history.journeys(load_tables(spark, folder)), f"journeys_{folder_digest(folder)}", target)


def live_flight_status(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Takes in the flight rows that are new since the last run, and returns the board of all so far.

    Only with an ``out_dir`` does another application go on from there."""
    target = out_dir or f"{_work_subdir(spark, 'flight_board', folder)}/{spark.sparkContext.applicationId}"
    board.follow_flights(spark, f"{folder.rstrip('/')}/flights.parquet", target)
    return board.live_flight_status(spark, target)
