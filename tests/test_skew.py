"""A hot key and a heavily repeated row: one flight holds a third of all sold
legs and one leg is copied hundreds of times.  Results must equal a brute-force
computation in plain Python, whatever the partitioning."""

import collections
import random
from decimal import Decimal

import pytest

from avialytics.plans import operations, quality
from tests.tables import aircraft, airport, flight, leg, seat_map, tables


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    flights = [flight(i, "AAA" if i % 2 else "BBB", "CCC", "Arrived", "SU9") for i in range(1, 31)]
    legs = []
    for n in range(3000):
        fid = 1 if n % 3 == 0 else rnd.randint(2, 30)
        legs.append(leg(f"{n:013d}", fid, rnd.choice(["Economy", "Business", "Comfort"]),
                        100 * rnd.randint(1, 50)))
    legs += [dict(legs[0]) for _ in range(500)]          # one leg copied 500 times
    passes = [{"ticket_no": r["ticket_no"], "flight_id": r["flight_id"], "boarding_no": i + 1,
               "seat_no": f"{rnd.randint(1, 20)}A"} for i, r in enumerate(legs[:3000])]
    passes += [dict(passes[0]) for _ in range(300)]
    t = tables(spark,
               airports=[airport("AAA", "Anapa"), airport("BBB", "Moscow"), airport("CCC", "Omsk")],
               aircrafts=[aircraft("SU9", "Sukhoi Superjet-100")],
               seats=seat_map("SU9", economy=88, business=12),
               flights=flights, ticket_flights=legs, boarding_passes=passes)
    frames = {name: t.table(name).repartition(8) for name in ("flights", "ticket_flights", "boarding_passes")}
    return type(t).from_frames(frames, fallback=t.table), flights, legs, passes


def _distinct(rows, keys):
    return list({tuple(r[k] for k in keys): r for r in rows}.values())


def test_route_revenue_and_load(skewed):
    t, flights, legs, _ = skewed
    route = {f["flight_id"]: (f["departure_airport"], f["arrival_airport"]) for f in flights}
    expect = collections.Counter()
    for r in _distinct(legs, ("ticket_no", "flight_id")):
        expect[route[r["flight_id"]] + (r["fare_conditions"],)] += 1
    got = {(r.departure_airport, r.arrival_airport, r.fare_conditions): r.legs
           for r in operations.route_fare_revenue(t).collect()}
    assert got == dict(expect)
    load = {(r.departure_airport, r.arrival_airport, r.fare_conditions): r.legs_sold
            for r in operations.route_load_factor(t).collect()}
    assert load == dict(expect)


def test_seat_conflicts_and_repeated_keys(skewed):
    t, _, legs, passes = skewed
    unique_passes = _distinct(passes, ("ticket_no", "flight_id"))
    held = collections.Counter((p["flight_id"], p["seat_no"]) for p in unique_passes)
    got = {(r.flight_id, r.seat_no): r.passes for r in quality.seat_conflicts(t).collect()}
    assert got == {k: n for k, n in held.items() if n >= 2}
    repeated = {(r.table_name, r.key_value): (r.copies, r.identical)
                for r in quality.duplicate_key_report(t).collect()}
    first = legs[0]
    assert repeated == {
        ("ticket_flights", f"{first['ticket_no']}|{first['flight_id']}"): (501, True),
        ("boarding_passes", f"{first['ticket_no']}|{first['flight_id']}"): (301, True)}
