"""Stored tables: the history of a table, legs in buckets, and the board of arriving flights."""

import datetime as dt

from avialytics.plans import history
from avialytics.streaming import board
from tests.tables import flight, frame, leg, tables, ts

FIRST, SECOND, THIRD = (dt.datetime(2017, month, 1) for month in (1, 2, 3))


def test_history_of_successive_extracts(spark, tmp_path):
    folder = str(tmp_path / "history")

    def extract(*rows):
        return spark.createDataFrame(rows, "flight_id long, gate string, valid int")

    # 1 stays, with nulls; 2 changes twice; 3 closes; 4 opens; 5 closes and comes back.
    first = extract((1, None, 1), (2, "a", 1), (2, "a", 1), (3, "a", 1), (5, "a", 1))
    second, third = extract((1, None, 1), (2, "b", 1), (4, "a", 1)), extract((1, None, 1), (2, None, 1), (4, "a", 1), (5, "a", 1))
    expected = {(1, None, FIRST, None, None), (2, "a", FIRST, SECOND, "changed"), (2, "b", SECOND, THIRD, "changed"), (2, None, THIRD, None, None),
                (3, "a", FIRST, SECOND, "closed"), (4, "a", SECOND, None, None), (5, "a", FIRST, SECOND, "closed"), (5, "a", THIRD, None, None)}
    for moment, own in ((FIRST, first), (SECOND, second), (SECOND, second), (THIRD, third)):
        history.take_in(own, moment, folder)
    # The latest extract again changes nothing.
    for _ in range(2):
        rows = history.table_history(spark, folder, first.schema).collect()
        assert len(rows) == len(expected) and {(r.flight_id, r.gate, r.valid_from, r.valid_to, r.ended) for r in rows} == expected
        history.take_in(third, THIRD, folder)


def test_legs_are_stored_for_joins_without_a_shuffle(spark, tmp_path):
    t = tables(spark, ticket_flights=[leg("T1", 1, "Economy", 5), leg("T1", 1, "Economy", 5), leg("T2", 9, "Business", 7)],
               boarding_passes=[{"ticket_no": "T1", "flight_id": 1, "boarding_no": 3, "seat_no": " 1A"}, {"ticket_no": "T3", "flight_id": 1}],
               tickets=[{"ticket_no": "T1", "book_ref": "B", "passenger_id": "P", "contact_data": text} for text in ("x", "x")],
               flights=[flight(1)])
    legs = history.journeys(t)
    for _ in range(2):
        stored = history.store_by_leg(legs, "test_journeys", str(tmp_path / "legs"), buckets=4)
        assert sorted((r.ticket_no, r.flight_id, r.sold, r.boarded, r.seat_no, r.book_ref, r.arrival_airport) for r in stored.collect()) == [
            ("T1", 1, True, True, " 1A", "B", "BBB"), ("T2", 9, True, False, None, None, None), ("T3", 1, False, True, None, None, "BBB")]
    other = history.store_by_leg(t.ticket_flights.distinct(), "test_legs", str(tmp_path / "sold"), buckets=4)
    both = stored.hint("merge").join(other, ["ticket_no", "flight_id"])
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert both.count() == 2 and "SortMergeJoin" in plan and "Exchange" not in plan
    spark.sql("DROP TABLE test_journeys")
    spark.sql("DROP TABLE test_legs")


def test_board_goes_on_after_a_stop(spark, tmp_path):
    source, folder = tmp_path / "flights.parquet", str(tmp_path / "board")
    left, both = {"act_dep": "2017-01-10 10:00:00"}, {"act_dep": "2017-01-09 10:00:00", "act_arr": "2017-01-09 12:00:00"}

    def arrive(*flights):
        frame(spark, "flights", flights).coalesce(1).write.mode("append").parquet(str(source))
        board.follow_flights(spark, str(source), folder, files_per_batch=1)
        return {row.airport_code: tuple(row)[1:] for row in board.live_flight_status(spark, folder).collect()}

    first = {"AAA": (1, 0, 0, ts("2017-01-10 10:00:00")), "BBB": (0, 0, 1, None)}
    assert arrive(flight(1, status="Departed", **left), flight(1, status="Departed", **left), flight(2, status="Scheduled")) == first
    # A late row counts, a repeated one doesn't.
    assert arrive(flight(3, **both), flight(1, status="Departed", **left)) == {
        "AAA": (2, 0, 0, ts("2017-01-10 10:00:00")), "BBB": (0, 1, 1, ts("2017-01-09 12:00:00"))}
