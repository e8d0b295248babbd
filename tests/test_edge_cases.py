"""Edge cases on small hand-made tables, with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from avialytics.functions.geo import great_circle_km
from avialytics.functions.timing import span_minutes
from avialytics.plans import operations
from tests.tables import aircraft, airport, flight, leg, seat_map, tables


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_distance_known_route_and_degenerate_points(spark):
    df = spark.createDataFrame(
        [(45.0, 37.0, 55.0, 37.0), (45.0, 37.0, 45.0, 37.0), (None, 37.0, 55.0, 37.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r.d for r in df.select(great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"),
                                                  F.col("lon2")).alias("d")).collect()]
    assert got[0] == pytest.approx(1114.007882, abs=1e-6)
    assert got[1] == 0.0 and not math.isnan(got[1])
    assert got[2] is None


def test_minutes_wrap_at_a_day(spark):
    df = spark.createDataFrame([("2017-01-01 00:00:00", "2017-01-02 02:05:40"),
                                ("2017-01-02 02:05:40", "2017-01-01 00:00:00")], "s string, e string")
    df = df.select(F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"))
    wrapped = [r.m for r in df.select(span_minutes("s", "e").alias("m")).collect()]
    whole = [r.m for r in df.select(span_minutes("s", "e", wrap_days=False).alias("m")).collect()]
    assert wrapped == [125, -125]
    assert whole == [1565, -1565]


def anapa_world(spark, extra_flights=(), extra_legs=()):
    """Anapa (two airports), Moscow, one other city; SU9 and 733 with seat maps,
    a model without figures, a freighter without seats."""
    return dict(
        airports=[airport("AAA", "Anapa", 45.0, 37.0), airport("AA2", "Anapa", 45.0, 37.0),
                  airport("BBB", "Moscow", 55.0, 37.0), airport("CCC", "Omsk", 55.0, 73.0)],
        aircrafts=[aircraft("SU9", "Sukhoi Superjet-100"), aircraft("733", "Boeing 737-300"),
                   aircraft("320", "Airbus A320-200"), aircraft("XF1", "Freighter")],
        seats=seat_map("SU9", economy=88, business=12) + seat_map("733", economy=118, business=12)
        + seat_map("320", economy=140, business=20, comfort=8),
        flights=list(extra_flights), ticket_flights=list(extra_legs))


def test_load_factor_and_overbooking(spark):
    flights = [flight(1, "AAA", "BBB", "Arrived", "SU9"), flight(2, "AAA", "BBB", "Cancelled", "SU9"),
               flight(3, "AAA", "BBB", "Scheduled", "XF1")]                  # XF1 has no seat map
    legs = [leg(f"b{i}", 1, "Business", 500) for i in range(13)] + [
        leg("e1", 1, "Economy", 100), leg("e1", 1, "Economy", 100),         # repeated leg
        leg("c1", 1, "Comfort", 300),                                        # class SU9 lacks
        leg("x1", 2, "Economy", 100), leg("y1", 3, "Economy", 100)]
    t = tables(spark, **anapa_world(spark, flights, legs))
    rows = {r.fare_conditions: (r.flights, r.seats_offered, r.legs_sold, r.load_factor)
            for r in operations.route_load_factor(t).collect()}
    assert rows["Business"][:3] == (1, 12, 13) and rows["Business"][3] == pytest.approx(13 / 12)
    assert rows["Economy"][:3] == (1, 88, 2) and rows["Economy"][3] == pytest.approx(2 / 88)
    assert rows["Comfort"] == (0, 0, 1, None)
    over = {(r.flight_id, r.fare_conditions, r.legs_sold, r.seats)
            for r in operations.overbooked_flights(t).collect()}
    assert over == {(1, "Business", 13, 12), (1, "Comfort", 1, 0)}


def test_maker_after_a_line_break(spark):
    from pyspark.sql import functions as F

    from avialytics.functions.fleet import maker_of
    row = spark.createDataFrame([("Cargo\nBoeing 747",)], "model string").select(maker_of(F.col("model")).alias("m")).first()
    assert row.m == "Boeing"


def test_folder_digest_of_a_uri_ignores_the_working_directory(monkeypatch, tmp_path):
    from avialytics.session import folder_digest
    before = folder_digest("hdfs:///data/airline"), folder_digest("airline")
    monkeypatch.chdir(tmp_path)
    assert folder_digest("hdfs:///data/airline") == before[0] and folder_digest("airline") != before[1]
