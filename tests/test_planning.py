"""Takings, fuel prices, forecasts and aircraft choice on small made-up tables, with answers worked out by hand."""

from decimal import Decimal

import pytest

from avialytics.plans import operations, planning
from tests.tables import aircraft, flight, leg, money, seat_map, tables, ts


def uplift(number, fid, at, litres, amount):
    return {"uplift_id": number, "flight_id": fid, "fuelled_at": ts(at), "litres": litres, "amount": money(amount)}


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_subtotals_cover_every_choice_and_agree(spark):
    legs = [leg("T1", 1, "Economy", 100), leg("T1", 1, "Economy", 100), leg("T2", 1, "Business", 300), leg("T1", 2, "Economy", 50),
            leg("T9", 99, "Economy", 7)]
    t = tables(spark, flights=[flight(1), flight(1), flight(2, "BBB", "ZZZ", code="733", sched_dep="2017-02-01 00:00:00")], ticket_flights=legs)
    got = planning.revenue_subtotals(t).collect()
    chosen = {}
    for row in got:
        key = tuple(value is not None for value in (row.departure_airport, row.aircraft_code, row.fare_conditions, row.year))
        legs_so_far, revenue = chosen.get(key, (0, 0))
        chosen[key] = legs_so_far + row.legs, revenue + row.revenue
    assert len(chosen) == 16 and set(chosen.values()) == {(3, Decimal("450.00"))}
    # The two flights differ in every other feature, and the first has two classes.
    assert len(got) == 1 + 7 * 2 + 2 + 7 * 3
    by_route = sorted((r.departure_airport, r.arrival_airport, r.fare_conditions, r.legs, r.revenue) for r in got
                      if r.departure_airport and r.fare_conditions and not r.aircraft_code and not r.year)
    assert by_route == rows(operations.route_fare_revenue(t))


def test_fuel_prices_follow_each_other_over_empty_days_and_ties(spark):
    t = tables(spark, flights=[flight(1), flight(1), flight(2), flight(3, "BBB", "AAA")], fuel_uplifts=[
        uplift(5, 1, "2017-01-10 09:00:00", 8, "1.00"),            # 0.125
        uplift(4, 2, "2017-01-10 09:00:00", 3, "2.00"),            # at the same moment, smaller id
        uplift(4, 2, "2017-01-10 09:00:00", 3, "2.00"),
        uplift(6, 1, "2017-01-11 08:00:00", -3, "-9.00"),          # a correction
        uplift(7, 1, "2017-03-01 00:00:00", 16000, "1000.80"),     # 0.06255 is rounded up
        uplift(8, 3, "2017-01-10 10:00:00", 1, "30.00"),
        uplift(9, 99, "2017-01-10 10:00:00", 1, "30.00")])
    got = {r.uplift_id: (r.departure_airport, str(r.price_r_l), r.previous_uplift_id, r.change_r_l and str(r.change_r_l))
           for r in planning.fuel_price_trend(t).collect()}
    assert got == {4: ("AAA", "0.6667", None, None), 5: ("AAA", "0.1250", 4, "-0.5417"),
                   7: ("AAA", "0.0626", 5, "-0.0624"), 8: ("BBB", "30.0000", None, None)}


def forecast_world(spark):
    past = dict(act_dep="2017-01-10 10:00:00")
    sold = [("T1", "B1"), ("T2", "B1"), ("T3", "B2"), ("T4", "B3"), ("T5", "B9")]
    return tables(
        spark, seats=seat_map("SU9", economy=3, business=1),
        flights=[flight(1, **past), flight(2, sched_dep="2017-02-05 10:00:00", status="On Time"),
                 flight(3, sched_dep="2017-02-21 01:00:00", status="Scheduled", code="XXX"),
                 flight(4, sched_dep="2017-02-05 10:00:00", status="Cancelled"),
                 flight(5, sched_dep="2017-02-01 13:00:00", status="Scheduled")],
        # Made 9, 4 and 0 days before flight 1.
        bookings=[{"book_ref": ref, "book_date": ts(day), "total_amount": money(1)} for ref, day in
                  (("B1", "2017-01-01 23:00:00"), ("B2", "2017-01-06 00:00:00"), ("B3", "2017-01-10 09:00:00"))],
        tickets=[{"ticket_no": number, "book_ref": ref, "passenger_id": "P"} for number, ref in sold + sold[:1]],
        ticket_flights=[leg(number, 1, "Economy", 1) for number, _ in sold] + [leg("T1", 2, "Economy", 1)] * 2 + [leg("T1", 3, "Economy", 1)])


def test_load_forecast(spark):
    # Of four past legs three were booked four days ahead, none twenty; a leg without a booking doesn't count.
    assert rows(planning.load_forecast(forecast_world(spark), as_of="2017-02-01 12:00:00")) == [
        (2, 4, 1, pytest.approx(4 / 3), 4), (3, 20, 1, None, 0), (5, 0, 0, 0.0, 4)]


def test_empty_tables_give_no_rows(spark):
    t = tables(spark)
    for job in (planning.revenue_subtotals, planning.fuel_price_trend, planning.load_forecast, planning.cheapest_aircraft_by_route):
        assert job(t).collect() == []
