"""The reports on repeated and dangling keys, on small made-up tables worked out by hand."""

from avialytics.plans import quality
from tests.tables import flight, leg, tables


def test_repeated_keys_tell_copies_from_conflicts(spark):
    airport = {"airport_code": "AAA", "airport_name": "A", "city": None, "timezone": ""}
    t = tables(spark, airports=[airport, airport | {"city": "", "timezone": None}],
               ticket_flights=[leg("T1", 1, "Economy", 5)] * 1000 + [leg("T2", 1, "Economy", 5)])
    assert sorted(map(tuple, quality.duplicate_key_report(t).collect())) == [
        ("airports", "AAA", 2, False), ("ticket_flights", "T1|1", 1000, True)]


def test_dangling_rows_count_once(spark):
    t = tables(spark, flights=[flight(1)], ticket_flights=[
        leg("T1", 9, "Economy", 5), leg("T1", 9, "Economy", 5), leg("T2", 9, "Economy", 5), leg("T1", 1, "Economy", 5)])
    found = dict(map(tuple, quality.orphan_reference_report(t).collect()))
    assert found["ticket_flights.flight_id->flights"] == 2
    assert found["ticket_flights.ticket_no->tickets"] == 3
    assert found["seats.aircraft_code->aircrafts"] == 0
