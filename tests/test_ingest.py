"""The ingest job: schema checks, repeats collapsed, bad keys quarantined, reruns
rewrite the same tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from avialytics.sources import ingest
from avialytics.sources.schemas import KEYS, SCHEMAS, TABLE_NAMES, SchemaMismatch, check_schema
from avialytics.sources.tables import load_tables
from tests.tables import frame


def test_schema_check_names_the_problem(spark):
    bad = spark.createDataFrame([("A", "x")], "aircraft_code string, model string")
    with pytest.raises(SchemaMismatch, match="missing column range"):
        check_schema("aircrafts", bad.schema)
    typed = spark.createDataFrame([("A", "x", 1)], "aircraft_code string, model string, range bigint")
    with pytest.raises(SchemaMismatch, match="range is bigint"):
        check_schema("aircrafts", typed.schema)


def test_ingest_counts_and_rerun(spark, data_root):
    source = str(data_root / "odd")
    out = tempfile.mkdtemp(prefix="ingest-test-")
    stats = {r.table_name: r for r in ingest.ingest_airline_tables(spark, source, out).collect()}
    raw = load_tables(spark, source)
    assert sorted(stats) == sorted(TABLE_NAMES)
    for name in TABLE_NAMES:
        df = raw.table(name)
        assert stats[name].rows_read == df.count()
        assert stats[name].rows_kept + stats[name].rows_quarantined == df.distinct().count()
    clean = ingest.clean_tables(spark, out)
    for name in TABLE_NAMES:
        kept = clean.table(name)
        assert kept.count() == stats[name].rows_kept
        keys = list(KEYS[name])
        assert kept.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    first = sorted(clean.flights.collect())
    again = {r.table_name: r for r in ingest.ingest_airline_tables(spark, source, out).collect()}
    assert again == stats
    assert sorted(ingest.clean_tables(spark, out).flights.collect()) == first


def test_conflicting_and_null_keys_are_quarantined(spark, tmp_path):
    folder = tmp_path / "raw"
    for name in TABLE_NAMES:
        frame(spark, name, []).write.parquet(str(folder / f"{name}.parquet"))
    rows = [{"aircraft_code": "A1", "model": "M", "range": 1}, {"aircraft_code": "A1", "model": "M", "range": 1},
            {"aircraft_code": "A2", "model": "M", "range": 1}, {"aircraft_code": "A2", "model": "N", "range": 1},
            {"aircraft_code": None, "model": "M", "range": 1}]
    aircrafts_path = folder / "aircrafts.parquet"
    frame(spark, "aircrafts", rows).write.mode("overwrite").parquet(str(aircrafts_path))
    out = str(tmp_path / "clean")
    stats = {r.table_name: r for r in ingest.ingest_airline_tables(spark, str(folder), out).collect()}
    assert (stats["aircrafts"].rows_read, stats["aircrafts"].rows_kept, stats["aircrafts"].rows_quarantined) == (5, 1, 3)
    assert [r.aircraft_code for r in ingest.clean_tables(spark, out).aircrafts.collect()] == ["A1"]
    assert len(TABLE_NAMES) == 8


def test_wrong_type_fails_before_writing(spark, tmp_path):
    folder = tmp_path / "raw"
    for name in TABLE_NAMES:
        frame(spark, name, []).write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame([("A", "x", 1)], "aircraft_code string, model string, range bigint").write.mode(
        "overwrite").parquet(str(folder / "aircrafts.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_airline_tables(spark, str(folder), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_next_read_catches_a_table_that_changed_shape(spark, tmp_path):
    from avialytics.sources.tables import read_table
    folder = tmp_path / "raw"
    for name in TABLE_NAMES:
        frame(spark, name, []).write.parquet(str(folder / f"{name}.parquet"))
    assert read_table(spark, str(folder), "aircrafts").columns == ["aircraft_code", "model", "range"]
    spark.createDataFrame([("A", "x")], "aircraft_code string, model string").write.mode(
        "overwrite").parquet(str(folder / "aircrafts.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column range"):
        read_table(spark, str(folder), "aircrafts")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_airline_tables(spark, str(folder), str(tmp_path / "clean"))
