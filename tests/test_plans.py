"""Physical plan checks: pushed filters, pruned scans, top-k, no Python nodes."""

from __future__ import annotations

import pytest

from parcelspark.operators import register
from parcelspark.plans import feed, model, reports, requests
from parcelspark.sources.tables import read_price_paid

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

JOBS = [
    reports.yearly_trend, reports.county_summary, reports.top_counties, reports.county_type_rollup,
    reports.county_yoy_change, reports.top_towns_per_county, reports.median_price_by_county,
    reports.price_quantiles_by_year, reports.distinct_towns_by_county, reports.quality_rule_counts,
    reports.column_profile, reports.category_frequency, reports.dedupe_records,
    model.category_dictionary, model.train_test_split, model.predict_prices, model.regression_metrics, feed.csv_scan, feed.convert_types,
    feed.feed_file_audit, feed.invalid_sales_quarantine, requests.resubmitted_requests,
    requests.unseen_category_requests,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_null_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(reports.yearly_trend(spark, sf001), capsys)
    for column in ["price", "property_type", "county", "transfer_date"]:
        assert f"IsNotNull({column})" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "paon" not in read_schema and "received_at" not in read_schema


def test_top_k_is_not_a_full_sort(spark, sf001, capsys):
    plan = _plan(reports.top_counties(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_register_limits_groups_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(register.register_merge(read_price_paid(spark, sf001)), capsys)
    top = plan.split("Exchange")
    assert "WindowGroupLimit" in top[-1]


def test_rollup_expands_only_aggregated_rows(spark, sf001, capsys):
    plan = _plan(reports.county_type_rollup(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.index("Expand") < tree.index("Scan parquet")
    assert tree.count("Exchange") >= 2


@pytest.mark.parametrize(
    "job",
    [reports.county_summary, reports.tenure_mix_by_county, reports.median_price_by_county,
     reports.distinct_towns_by_county, reports.town_summary],
    ids=lambda j: j.__name__,
)
def test_county_reports_aggregate_before_the_shuffle(spark, sf001, job, capsys):
    """A county holding a large share of rows costs one partial row per task."""
    plan = _plan(job(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    below_first_exchange = tree[tree.rindex("Exchange"):]
    assert "HashAggregate" in below_first_exchange or "ObjectHashAggregate" in below_first_exchange
