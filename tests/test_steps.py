"""Single steps against their reference SQL on dirty data, and the steps with no SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import differences, duck
from orderlens import jobs, steps
from orderlens.schema import RAW_COLUMNS, SOURCE_COLUMNS

WITH_SQL = [
    "drop_null_critical", "filter_positive", "filter_range", "strip_strings",
    "parse_order_date", "year_month", "month_name", "quarter_label", "iso_week", "day_of_week",
    "is_weekend", "revenue_per_unit", "discount_amount", "has_discount", "effective_margin",
    "price_coherent", "price_segment", "discount_segment", "rating_segment", "volume_segment",
    "is_top_revenue", "is_high_rating", "round_half_even",
    "running_total", "period_growth", "share_of_total", "ordinal_rank", "ordered_output", "top_k",
    "dq_shape", "dq_null_profile", "dq_duplicate_keys", "dq_rule_violations", "dq_critical_nulls",
    "dq_distribution", "dq_key_stats",
    "bi_total_revenue", "bi_total_orders", "bi_total_units", "bi_avg_order_value", "bi_avg_rating",
    "bi_avg_discount", "bi_pct_discounted", "bi_revenue_lost", "bi_pct_high_rating",
]


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("name", WITH_SQL)
def test_step_matches_reference_sql_on_dirty_data(spark, odd, odd_duck, name):
    sql = getattr(steps, f"{name.upper()}_SQL")
    only_spark, only_sql = differences(getattr(steps, name)(spark, odd), odd_duck, sql)
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_rules_narrow_step_by_step_to_the_cleaned_rows(spark, odd):
    firsts = jobs.dedup_keep_first(spark, odd).count()
    after = [getattr(steps, n)(spark, odd).count()
             for n in ["drop_null_critical", "filter_positive", "filter_range"]]
    assert firsts >= after[0] >= after[1] >= after[2]
    assert after[2] == jobs.clean_orders(spark, odd).count()


def test_ordered_output_is_sorted(spark, sf001):
    rows = steps.ordered_output(spark, sf001).select("order_date", "order_id").collect()
    keys = [(r[0], -1 if r[1] is None else r[1]) for r in rows]
    assert keys == sorted(keys)


def test_csv_scan_keeps_the_good_feed_lines(spark, odd):
    scanned = steps.csv_scan(spark, odd)
    ingested = jobs.feed_csv_ingest(spark, odd)
    assert scanned.columns == SOURCE_COLUMNS + ["file_name", "line_no"]
    assert scanned.exceptAll(ingested.select(*scanned.columns)).count() == 0
    assert ingested.select(*scanned.columns).exceptAll(scanned).count() == 0


def test_lineage_stamp_repeats_with_the_same_run_time(spark, odd):
    at = dt.datetime(2024, 3, 1, 6, 30)
    first = steps.lineage_stamp(spark, odd, at)
    again = steps.lineage_stamp(spark, odd, at)
    assert first.columns == RAW_COLUMNS
    assert first.where(first["_extracted_at"] != at).count() == 0
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_layer_scan_keeps_types(spark, odd):
    stored = steps.layer_scan(spark, odd)
    built = jobs.enrich_orders(spark, odd)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in built.schema]
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0
