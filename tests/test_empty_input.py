"""Every job over an extract with no rows: empty tables, zero totals, no errors."""

from __future__ import annotations

import inspect

import pytest

from orderlens import jobs, steps
from orderlens.session import fresh_path

INPUTS = ["order_extract", "slicer_picks", "accepted_regions", "order_feed_lines", "accepted_categories", "product_costs"]


@pytest.fixture(scope="module")
def empty_dir(spark, odd):
    root = fresh_path(spark, "t-empty")
    for t in INPUTS:
        df = spark.read.parquet(f"{odd}/{t}.parquet")
        (df.limit(0) if t in ("order_extract", "order_feed_lines") else df).write.parquet(f"{root}/{t}.parquet")
    return root


def _all_jobs():
    found = []
    for module in (jobs, steps):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "data_dir"]:
                found.append((name, fn))
    return sorted(found)


@pytest.mark.parametrize("name,job", _all_jobs(), ids=[n for n, _ in _all_jobs()])
def test_job_runs_on_empty_input(spark, empty_dir, name, job):
    job(spark, empty_dir).collect()


def test_headline_totals_are_zero_on_empty_input(spark, empty_dir):
    kpis = jobs.mart_kpis(spark, empty_dir).first()
    assert kpis.total_orders == 0 and kpis.total_revenue == 0.0 and kpis.total_units_sold == 0
    assert kpis.avg_order_value is None
    assert jobs.mart_category(spark, empty_dir).count() == 0
    counts = {r.table_name: r.row_count for r in jobs.elt_full_refresh(spark, empty_dir).collect()}
    assert len(counts) == 17 and counts["raw_orders"] == 0 and counts["mart_kpis"] == 1
