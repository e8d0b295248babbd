"""Journeys, capacity and fuel on small made-up tables, with answers worked out by hand."""

from decimal import Decimal

import pytest

from avialytics.plans import travel
from tests.tables import aircraft, airport, flight, leg, money, seat_map, tables, ts


def boarding(ticket, fid):
    return {"ticket_no": ticket, "flight_id": fid, "boarding_no": 1, "seat_no": "1A"}


def ticket(number, booking, passenger="P1"):
    return {"ticket_no": number, "book_ref": booking, "passenger_id": passenger}


def world(spark):
    left = dict(act_dep="2017-01-10 10:00:00", act_arr="2017-01-10 12:00:30")
    return tables(
        spark,
        airports=[airport("AAA", "Anapa", 45.0, 37.0), airport("BBB", "Moscow", 55.0, 37.0)],
        aircrafts=[aircraft("SU9", "Sukhoi Superjet-100")], seats=seat_map("SU9", economy=3),
        flights=[flight(1, **left), flight(1, **left),
                 flight(2, "BBB", "ZZZ", sched_dep="2017-01-11 13:00:00", sched_arr="2017-01-11 14:00:00",
                        act_dep="2017-01-11 13:00:00"),
                 flight(3, status="Cancelled", sched_dep="2017-01-30 10:00:00"),
                 flight(4, status="Cancelled", sched_dep="2017-01-31 10:00:00"),
                 flight(5, status="Scheduled", sched_dep="2017-03-01 10:00:00")],
        bookings=[{"book_ref": "B1", "book_date": ts("2017-01-08 23:00:00"), "total_amount": money(1)},
                  {"book_ref": "B2", "book_date": ts("2017-01-10 09:00:00"), "total_amount": money(1)},
                  {"book_ref": "B3", "book_date": ts("2017-01-10 09:00:00"), "total_amount": money(1)}],
        tickets=[ticket("T1", "B1"), ticket("T1", "B1"), ticket("T2", "B2"), ticket("T3", "B3", "P2")],
        ticket_flights=[leg("T1", 1, "Economy", 100), leg("T1", 1, "Economy", 100), leg("T1", 2, "Economy", 50),
                        leg("T2", 1, "Business", 300), leg("T3", 3, "Economy", 70), leg("T3", 5, "Economy", 80),
                        leg("T3", 99, "Economy", 10)],
        boarding_passes=[boarding("T1", 1), boarding("T1", 2), boarding("T9", 1)],
        fuel_uplifts=[{"uplift_id": 1, "flight_id": 1, "litres": 900, "amount": money(30000)}] * 2
        + [{"uplift_id": 2, "flight_id": 1, "litres": -100, "amount": money(-3000)},
           {"uplift_id": 3, "flight_id": 77, "litres": 5, "amount": money(5)}])


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_connection_times(spark):
    assert rows(travel.connection_times(world(spark))) == [
        ("T1", 1, 2, "BBB", "BBB", 1500.0, 1499.5), ("T3", 3, 5, "BBB", "AAA", 50 * 1440.0 - 120, None)]


def test_booking_lead_times(spark):
    assert rows(travel.booking_lead_times(world(spark))) == [("AAA", "BBB", 2017, 1, 3, 22 / 3, 2.0)]


def test_route_no_shows(spark):
    assert rows(travel.route_no_shows(world(spark))) == [("AAA", "BBB", 2, 1, 0.5), ("BBB", "ZZZ", 1, 0, 0.0)]


def test_rebooking_looks_past_a_cancelled_flight_and_an_empty_month(spark):
    assert rows(travel.cancelled_flight_rebooking(world(spark))) == [
        (3, 1, Decimal("70.00"), 5, 30 * 1440.0, 2)]


def test_empty_tables_give_no_rows(spark):
    t = tables(spark)
    for job in (travel.connection_times, travel.booking_lead_times, travel.route_no_shows, travel.passenger_mileage,
                travel.cancelled_flight_rebooking, travel.fuel_plan_vs_actual):
        assert job(t).collect() == []


def test_a_leg_without_a_recorded_fare_was_sold(spark):
    t = tables(spark, ticket_flights=[{"ticket_no": "T1", "flight_id": 1, "fare_conditions": "Economy"}], boarding_passes=[boarding("T2", 1)],
               flights=[flight(1, act_dep="2017-01-10 10:00:00")])
    assert rows(travel.route_no_shows(t)) == [("AAA", "BBB", 1, 1, 1.0)]
