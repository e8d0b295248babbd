"""The command-line runner: argument checks, and a job written to a folder
reads back equal to the job's own result."""

import pytest

from avialytics import jobs
from avialytics.__main__ import available_jobs, parse_args, run
from tests.compare import rows_of


def test_arguments():
    args = parse_args(["flight_economics", "/in", "/out", "--conf", "a.b=c=d", "--format", "csv"])
    assert (args.job, args.source_dir, args.out_dir, args.conf, args.format) == (
        "flight_economics", "/in", "/out", ["a.b=c=d"], "csv")
    assert parse_args(["--list"]).list
    with pytest.raises(SystemExit):
        parse_args(["flight_economics", "/in"])
    with pytest.raises(SystemExit):
        parse_args(["flight_economics", "/in", "/out", "--conf", "novalue"])


def test_every_job_is_listed():
    names = available_jobs()
    assert {"flight_economics", "ingest_airline_tables", "route_load_factor"} <= set(names)
    assert not any(name.startswith("_") for name in names)


def test_run_writes_the_result(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    out = str(tmp_path / "out")
    run(spark, "route_delay_summary", folder, out)
    written = spark.read.parquet(out)
    expected = jobs.route_delay_summary(spark, folder)
    assert written.columns == expected.columns
    assert rows_of(written.collect()) == rows_of(expected.collect())
    run(spark, "route_delay_summary", folder, out)          # a rerun replaces the result
    assert spark.read.parquet(out).count() == expected.count()
    with pytest.raises(ValueError, match="unknown job"):
        run(spark, "no_such_job", folder, out)


def test_writing_jobs_use_the_work_dir(spark, data_root, tmp_path):
    run(spark, "ingest_airline_tables", str(data_root / "odd"), str(tmp_path / "summary"),
        fmt="json", work_dir=str(tmp_path / "work"))
    assert (tmp_path / "work" / "ingest_airline_tables" / "flights").is_dir()
    assert spark.read.json(str(tmp_path / "summary")).count() == 8
