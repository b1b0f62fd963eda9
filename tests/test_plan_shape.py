"""Plan checks over every job: no Python in the plan, and no window over order rows
without a partition key (such a window runs on one task, so it must only ever
see aggregated or top-k rows)."""

from __future__ import annotations

import inspect
import re

import pytest

from orderlens import jobs, steps

# Jobs that store tables or replay files; their plans read what they stored.
STORING = {"elt_full_refresh", "csv_export_tables", "transform_processed_orders", "load_marts_build",
           "raw_extract_load", "incremental_extract_upsert", "processed_year_partitions", "eda_report",
           "feed_csv_ingest", "clean_rejects", "layer_scan", "table_sink", "mart_reconciliation",
           "segment_thresholds", "clean_audit"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonMapInArrow"]
# What may sit under an unpartitioned window: grouped rows or a top-k.
BOUNDED_INPUT = ["HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                 "GlobalLimit", "LocalTableScan", "Expand"]


def _job_names() -> list[tuple[str, object]]:
    found = []
    for module in (jobs, steps):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or name in STORING:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "data_dir"] and getattr(fn, "__module__", "") == module.__name__:
                found.append((f"{module.__name__.split('.')[-1]}.{name}", fn))
    return sorted(found, key=lambda x: x[0])


def _subtree(lines: list[str], i: int) -> list[str]:
    depth = len(lines[i]) - len(lines[i].lstrip(" :|+-"))
    out = []
    for line in lines[i + 1:]:
        if len(line) - len(line.lstrip(" :|+-")) <= depth:
            break
        out.append(line)
    return out


def unbounded_windows(plan: str) -> list[str]:
    """Window nodes with an empty partition key whose input has no aggregate or limit."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        node = line.lstrip(" :|+-")
        spec = re.search(r"windowspecdefinition\(([^,]*)", node)
        first = spec.group(1) if spec else ""
        unpartitioned = (" ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"))
        if node.startswith("Window ") and unpartitioned:
            below = "\n".join(_subtree(lines, i))
            if not any(b in below for b in BOUNDED_INPUT):
                bad.append(node[:160])
    return bad


def test_window_check_flags_a_window_over_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    grouped = (spark.range(10).groupBy((F.col("id") % 3).alias("k")).count()
               .withColumn("r", F.row_number().over(Window.orderBy("k"))))
    assert unbounded_windows(rows._jdf.queryExecution().executedPlan().toString())
    assert not unbounded_windows(grouped._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("name,job", _job_names(), ids=[n for n, _ in _job_names()])
def test_plan_has_no_python_and_no_window_over_rows(spark, odd, name, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], name
    assert not unbounded_windows(plan), name
