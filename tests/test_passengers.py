"""Identities and itineraries on small tables.  All names, phones and addresses are made up for the tests."""

import collections
import itertools
import json
import random

import pytest

from avialytics.operators.components import connected_components
from avialytics.plans import passengers
from tests.tables import flight, leg, tables


def persons(spark, *tickets):
    made = [{"ticket_no": str(number), "book_ref": "B", "passenger_id": one, "passenger_name": name,
             "contact_data": contact if contact is None or isinstance(contact, str) else json.dumps(contact)}
            for number, (one, name, contact) in enumerate(tickets)]
    return dict(map(tuple, passengers.passenger_identities(tables(spark, tickets=made + made[:1])).collect()))


def test_ids_join_through_others_despite_case_and_spaces(spark):
    assert persons(
        spark, ("4", "ИВАН ПЕТРОВ", {"phone": "+7 1"}), ("3", " Иван \t Петров ", {"phone": "+7 1 ", "email": "Ivan@x.example"}),
        ("2", "иван петров", {"email": " ivan@X.example ", "phone": "+7 2"}), ("1", "OLGA PETROVA", {"phone": "+7 1"}),
    ) == {"4": "2", "3": "2", "2": "2", "1": "1"}


@pytest.mark.parametrize("contact", [
    None, "", "{broken", '["+7"]', '"+7"', {"phone": None}, {"phone": ""}, {"phone": "  "}, {"phone": 7}, {"phone": {"a": "b"}}, {"fax": "+7"}])
def test_missing_and_unusable_contacts_link_nothing(spark, contact):
    assert persons(spark, ("1", "A B", contact), ("2", "A B", contact)) == {"1": "1", "2": "2"}


def test_a_phone_is_no_email_and_a_blank_name_no_name(spark):
    assert persons(spark, ("1", "A B", {"phone": "x"}), ("2", "A B", {"email": "x"}), ("3", " ", {"email": "x"}), ("4", " ", {"email": "x"})) == {
        "1": "1", "2": "2", "3": "3", "4": "4"}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("z", f"s{i}") for i in range(40)] + [("z", "z")]
    random.Random(3).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "left string, right string")).collect()))
    assert got == {**{f"n{i:03d}": "n000" for i in range(61)}, **{f"s{i}": "s0" for i in range(40)}, "z": "s0"}


def test_frequent_itineraries_equal_all_choices_of_stops(spark):
    rnd = random.Random(5)
    flights = [flight(i, *rnd.sample("ABCDE", 2), sched_dep=f"2017-01-{1 + i % 28:02d} 10:00:00") for i in range(60)]
    flights.append(flight(60, "A", "A"))
    legs = [leg(f"T{i}", rnd.randrange(62), "Economy", 1) for i in range(150) for _ in range(rnd.randint(1, 4))]
    known = {one["flight_id"]: one for one in flights}
    held = collections.defaultdict(set)
    for one in legs:
        if one["flight_id"] in known:
            held[one["ticket_no"]].add(one["flight_id"])
    expected = collections.Counter()
    for ids in held.values():
        ordered = sorted((known[i] for i in ids), key=lambda one: (one["scheduled_departure"], one["flight_id"]))
        stops = [stop for stop, _ in itertools.groupby(s for one in ordered for s in (one["departure_airport"], one["arrival_airport"]))]
        expected.update({chosen for size in range(2, len(stops) + 1) for chosen in itertools.combinations(stops, size)})
    least = 0.02 * len(held)
    t = tables(spark, flights=flights + flights[:5], ticket_flights=legs + legs[:9])
    got = {r.itinerary: (r.airports, r.tickets) for r in passengers.frequent_itineraries(t, min_share=0.02).collect()}
    assert got == {" - ".join(stops): (len(stops), number) for stops, number in expected.items() if number >= least}
    assert max(size for size, _ in got.values()) > 3


def test_empty_tables_give_no_rows(spark):
    t = tables(spark)
    assert passengers.passenger_identities(t).collect() == [] and passengers.frequent_itineraries(t).collect() == []
