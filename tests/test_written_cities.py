"""The economics written per city read back with the same city names."""

from avialytics import jobs
from avialytics.sources.schemas import SCHEMAS
from tests.tables import aircraft, airport, flight, frame, leg, seat_map


def test_empty_city_name_survives_the_write(spark, tmp_path):
    rows = {"airports": [airport("AAA", ""), airport("BBB", "Moscow", 55.0, 37.0)],
            "aircrafts": [aircraft("SU9", "Sukhoi Superjet-100")], "seats": seat_map("SU9", economy=2, business=1),
            "flights": [flight(1)], "ticket_flights": [leg("T1", 1, "Economy", 100)]}
    for name in SCHEMAS:
        frame(spark, name, rows.get(name, [])).write.parquet(str(tmp_path / "raw" / f"{name}.parquet"))
    written = jobs.flight_economics_by_city(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert [row.departure_city for row in written.collect()] == [""]
