"""All twenty-one operational answers in one result.

Each question's rows become ``(question, row_no, answer)`` with the row as JSON
text, and the answers are unioned into a single plan, so one action runs every
question and nothing is gathered on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avialytics.plans import questions as q
from avialytics.sources.tables import AirlineTables

QUESTIONS = (
    ("multi_airport_cities", q.multi_airport_cities),
    ("status_count", q.status_count),
    ("airborne_flights", q.flights_with_status),
    ("model_seats", q.model_seats),
    ("arrivals_in_period", q.arrivals_in_period),
    ("cancelled_flights", q.cancelled_flights),
    ("models_by_maker", q.models_by_maker),
    ("airports_by_region", q.airports_by_region),
    ("worst_arrival_delay", q.worst_arrival_delay),
    ("first_departure", q.first_departure),
    ("longest_flight_minutes", q.longest_flight_minutes),
    ("longest_route", q.longest_route),
    ("average_flight_minutes", q.average_flight_minutes),
    ("largest_cabin", q.largest_cabin),
    ("cheapest_booking", q.cheapest_booking),
    ("passenger_seats", q.passenger_seats),
    ("city_arrivals", q.city_arrivals),
    ("city_season_departures", q.city_season_departures),
    ("city_cancellations", q.city_cancellations),
    ("departures_not_to_city", q.departures_not_to_city),
    ("largest_model_from_city", q.largest_model_from_city),
)


def unit_questions_report(t: AirlineTables) -> DataFrame:
    """Every answer of every question: ``question`` (its name), ``position`` (the
    question's number, 1 to 21) and ``answer`` (one answer row as JSON).  Questions
    with several answer rows contribute several rows; none is dropped."""
    parts = []
    for position, (name, question) in enumerate(QUESTIONS, start=1):
        answer = question(t)
        parts.append(answer.select(
            F.lit(name).alias("question"), F.lit(position).alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in answer.columns]), {"ignoreNullFields": "false"}).alias("answer")))
    return reduce(DataFrame.unionByName, parts)


__all__ = ["QUESTIONS", "unit_questions_report"]
