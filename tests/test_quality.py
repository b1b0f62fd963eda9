"""Distinct order ids are counted apart from the other figures of the quality reports."""

from __future__ import annotations

import re

from orderlens.operators import quality
from rows import frame, order


def test_ids_are_grouped_without_the_buffers_of_other_figures(spark):
    rows = [order(order_id=i) for i in (1, 1, 2, None, None)]
    report = quality.raw_quality_report(frame(spark, rows))
    assert {r.metric: r.value for r in report.collect() if r.column_name is None}["duplicate_ids"] == 2.0
    plan = report._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"HashAggregate\(keys=\[order_id[^\]]*\], functions=\[([^\]]*)\]", plan)
    assert grouped and not any(grouped)
