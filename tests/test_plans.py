"""Physical plans: no Python in the hot path, no cartesian or nested-loop joins,
filters reach the Parquet scan, dimensions are broadcast, top-k avoids a full sort."""

import inspect
import re

import pytest

from avialytics import jobs
from avialytics.sources.tables import load_tables

WRITING = {"ingest_airline_tables", "flight_economics_by_city"}
READ_ONLY_JOBS = [fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING]
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[fn.__name__ for fn in READ_ONLY_JOBS])
def test_no_python_or_nested_loops(spark, folder, job):
    text = plan_text(job(spark, folder))
    for marker in FORBIDDEN:
        assert marker not in text


def test_flagship_pushes_status_and_broadcasts_dimensions(spark, folder):
    scope = plan_text(jobs.scoped_flights(spark, folder))
    assert "Not(EqualTo(status,Cancelled))" in scope and "LeftSemi" in scope
    df = jobs.flight_economics(spark, folder)
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "/flights.parquet" not in text  # the scope is read once, into its checkpoint


def test_year_filters_are_ranges_pushed_to_parquet(spark, folder):
    text = plan_text(jobs.city_arrivals(spark, folder))
    scan = [line for line in text.splitlines() if "/flights.parquet" in line][0]
    # The plan string truncates long filter lists, so check the first pushed bound
    # and the upper bound among the scan's data filters.
    assert "PushedFilters: [IsNotNull(actual_arrival), GreaterThanOrEqual(actual_arrival" in scan
    assert re.search(r"actual_arrival#\d+ < 2018-01-01", text)


def test_top_one_is_take_ordered(spark, folder):
    text = plan_text(jobs.worst_arrival_delay(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_not_in_is_a_null_aware_hash_anti_join(spark, folder):
    df = jobs.departures_not_to_city(spark, folder)
    text = plan_text(df)
    assert "LeftAnti" in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_text(jobs.city_cancellations(spark, folder))
    scan = [line for line in text.splitlines() if "/flights.parquet" in line][0]
    assert "actual_arrival" not in scan and "flight_no" not in scan


def test_size_checked_broadcast(spark, folder):
    from avialytics.operators.relational import broadcast_if_small, parse_bytes
    assert parse_bytes("10485760b") == 10 * 1024 * 1024 == parse_bytes("10MB")
    assert parse_bytes("-1") == -1 and parse_bytes("1g") == 1 << 30
    ids = load_tables(spark, folder).flights.select("flight_id").limit(100)
    hinted = broadcast_if_small(ids)
    assert "BROADCAST" in hinted._jdf.queryExecution().analyzed().toString().upper()
    plain = broadcast_if_small(ids, max_bytes=100 * 16 - 1)   # 100 rows of 8 + 8 bytes, one byte short
    assert "BROADCAST" not in plain._jdf.queryExecution().analyzed().toString().upper()
    assert plain.count() == 100


def test_size_check_without_a_checkpoint_folder(spark, folder, monkeypatch):
    from avialytics.operators.relational import broadcast_if_small
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    ids = load_tables(spark, folder).flights.select("flight_id").limit(100)
    hinted = broadcast_if_small(ids)
    analyzed = hinted._jdf.queryExecution().analyzed().toString()
    assert "BROADCAST" in analyzed.upper() and "LogicalRDD" not in analyzed
    assert hinted.count() == 100
