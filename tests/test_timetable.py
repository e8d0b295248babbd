"""Journeys, airborne flights and delay summaries on small made-up tables, with answers worked out by hand."""

import bisect
import random

from avialytics.plans import timetable
from tests.tables import airport, flight, tables, ts


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_earliest_arrivals(spark):
    def leaving(fid, origin, target, leaves, lands, status="Scheduled"):
        return flight(fid, origin, target, status, sched_dep=f"2017-01-{leaves}:00", sched_arr=f"2017-01-{lands}:00")

    t = tables(spark, airports=[airport("AAA", "Anapa"), airport("AAB", "Anapa"), airport("BBB", "Moscow"), airport("CCC", "Kazan")],
               flights=[leaving(1, "AAA", "BBB", "01 00:00", "01 02:00"), leaving(1, "AAA", "BBB", "01 00:00", "01 02:00"),
                        # Leaves 59 minutes after the arrival, the next one an hour after it.
                        leaving(2, "BBB", "CCC", "01 02:59", "01 03:30"), leaving(3, "BBB", "CCC", "01 03:00", "01 09:00"),
                        # The other airport of the city leads there earlier, and from there on.
                        leaving(4, "AAB", "CCC", "01 05:00", "01 06:00"), leaving(6, "CCC", "DDD", "01 07:00", "01 08:00"),
                        leaving(5, "CCC", "DDD", "01 07:10", "01 08:00"), leaving(7, "DDD", "AAA", "02 07:00", "02 08:00"),
                        leaving(8, "AAA", "EEE", "01 01:00", "01 02:00", "Cancelled"), leaving(9, "EEE", "FFF", "03 01:00", "03 02:00"),
                        flight(10, "AAA", "FFF", sched_dep="2016-12-31 23:59:59", sched_arr="2017-01-01 01:00:00")])
    assert rows(timetable.earliest_arrivals(t)) == [
        ("BBB", ts("2017-01-01 02:00:00"), 1, "AAA"), ("CCC", ts("2017-01-01 06:00:00"), 4, "AAB"),
        ("DDD", ts("2017-01-01 08:00:00"), 5, "CCC")]
    assert rows(timetable.earliest_arrivals(t, connection_minutes=59))[1][1:3] == (ts("2017-01-01 03:30:00"), 2)
    assert rows(timetable.earliest_arrivals(t, city="Nowhere")) == []


def test_airborne_peaks(spark):
    def up(fid, left, landed, status="Arrived"):
        return flight(fid, status=status, act_dep=left, act_arr=landed)

    t = tables(spark, flights=[
        up(1, "2017-01-05 10:00:00", "2017-01-05 11:00:00"), up(1, "2017-01-05 10:00:00", "2017-01-05 11:00:00"),
        up(2, "2017-01-05 11:00:00", "2017-01-05 12:00:00"), up(3, "2017-01-31 23:00:00", "2017-02-01 01:00:00"),
        up(4, "2017-01-31 23:30:00", "2017-02-01 00:00:00"), up(5, "2017-02-03 00:00:00", None, "Departed"),
        up(6, "2017-02-04 00:00:00", None), up(7, "2017-02-04 00:00:00", "2017-02-04 00:00:00"),
        # Nothing leaves in March; in April flight 5 is still up.
        up(8, "2017-04-30 22:00:00", "2017-05-02 00:00:00")])
    assert rows(timetable.airborne_peaks(t)) == [
        (2017, 1, 2, ts("2017-01-31 23:30:00")), (2017, 2, 1, ts("2017-02-01 00:00:00")), (2017, 4, 2, ts("2017-04-30 22:00:00"))]
    assert rows(timetable.airborne_peaks(tables(spark))) == []


def test_delay_percentiles_stay_within_their_error(spark, tmp_path):
    draw = random.Random(3)
    delays = {month: [int(draw.expovariate(1 / (900 * month))) - 300 for _ in range(size)]
              for month, size in ((1, 20_000), (2, 1), (4, 3000))}
    flat = [(month * 100_000 + at, month, delay) for month, own in delays.items() for at, delay in enumerate(own)]
    frame = spark.createDataFrame(flat + flat[:50], "flight_id long, month int, delay int")
    planned = "make_timestamp_ntz(2017, month, 15, 12, 0, 0)"
    flights = frame.selectExpr("flight_id", "'F' as flight_no", f"{planned} as scheduled_departure", f"{planned} as scheduled_arrival",
                               "'A' as departure_airport", "'B' as arrival_airport", "'Arrived' as status", "'SU9' as aircraft_code",
                               f"{planned} as actual_departure", f"{planned} + make_dt_interval(0, 0, 0, delay) as actual_arrival")
    t = timetable.AirlineTables.from_frames({"flights": flights})
    for _ in range(2):
        timetable.summarise_delays(t, str(tmp_path / "months"))
    got = timetable.delay_percentiles(spark, str(tmp_path / "months")).collect()
    assert len(got) == 6
    for row in got:
        own = sorted(delay for month, some in delays.items() if row.first_month.month <= month <= row.last_month.month for delay in some)
        assert row.flights == len(own) and row.p50 <= row.p90 <= row.p99
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert own[0] <= value <= own[-1]
            assert bisect.bisect_left(own, value) <= (share + 0.005) * len(own) and bisect.bisect_right(own, value) >= (share - 0.005) * len(own)
