"""The command-line entry runs a named job and writes its result."""

from __future__ import annotations

from parcelspark.__main__ import _jobs, main
from parcelspark.session import work_path


def test_jobs_are_found_by_module_and_name():
    jobs = _jobs()
    assert "reports.yearly_trend" in jobs and "register.register_merge" in jobs
    assert "streams.streaming_sale_ingest" in jobs
    assert all(name.count(".") == 1 for name in jobs)


def test_running_a_job_writes_its_result(spark, sf001):
    out = work_path(spark, "cli")
    assert main(["reports.yearly_trend", sf001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["sale_year", "n_sales", "avg_price"]
    assert written.count() > 0


def test_listing(capsys):
    assert main(["--list"]) == 0
    assert "reports.county_summary:" in capsys.readouterr().out
