"""Enrichment columns, bins, rounding and thresholds on hand-built rows."""

from __future__ import annotations

import pytest

from orderlens.functions.binning import (
    DISCOUNT_EDGES, DISCOUNT_LABELS, RATING_EDGES, RATING_LABELS, VOLUME_EDGES, VOLUME_LABELS,
    right_closed_bins,
)
from orderlens.functions.numeric import r2
from orderlens.operators import cleaning, enrich
from rows import sample_extract, frame, order


def processed(spark, rows, parts=None):
    return enrich.processed_orders(frame(spark, rows, parts), materialize_clean=False)


def test_sample_thresholds(spark):
    clean = cleaning.clean_orders(frame(spark, sample_extract()))
    th = enrich.compute_thresholds(clean)
    assert th.price_edges == (12.5, 29.3, 48.8, 73.7, 89.2, 100.0)
    assert th.revenue_q80 == 218.88


def test_sample_enriched_values(spark):
    got = {r.order_id: r for r in processed(spark, sample_extract()).collect()}
    rows = [got[i] for i in (11, 12, 13, 14)]

    def column(name):
        return [r[name] for r in rows]

    assert [(r.year, r.month, r.month_name, r.quarter, r.week) for r in rows] == [
        (2023, 2, "February", "Q1", 5), (2023, 2, "February", "Q1", 8), (2023, 5, "May", "Q2", 20),
        (2024, 1, "January", "Q1", 1)]
    assert column("day_of_week") == ["Saturday", "Monday", "Thursday", "Sunday"]
    assert column("is_weekend") == [True, False, False, True]
    assert column("revenue_per_unit") == [32.4, 12.5, 41.0, 90.0]
    assert column("discount_amount") == [8.1, 0.0, 41.0, 10.0]
    assert column("has_discount") == [True, False, True, True]
    assert column("effective_margin") == [0.8, 1.0, 0.5, 0.9]
    assert column("price_coherent") == [True] * 4
    assert column("price_segment") == ["Low", "Very Low", "High", "Very High"]
    assert column("discount_segment")[1::2] == ["No discount", "1-10%"]
    assert column("rating_segment")[:2] == ["Excellent (4-5)", "Good (3-4)"]
    assert column("volume_segment")[:2] == ["2 units", "4-5 units"]
    assert column("is_top_revenue") == [False, False, False, True]
    assert column("is_high_rating") == [True, False, False, True]


def test_equal_prices_leave_only_the_segments_undefined(spark):
    rows = [order(order_id=i, total_revenue=10.0 + i) for i in range(5)]
    clean = cleaning.clean_orders(frame(spark, rows))
    assert enrich.enrich_orders(clean).where("year = 2023 and price_segment is null").count() == 5
    with pytest.raises(ValueError):
        enrich.compute_thresholds(clean)


def test_quarter_labels_and_week_follow_iso(spark):
    rows = [order(order_id=1, order_date="2023-01-01"),
            order(order_id=2, order_date="2024-12-30", price=30.0)]
    got = {r.order_id: r for r in processed(spark, rows).collect()}
    assert (got[1].year, got[1].week) == (2023, 52)
    assert (got[2].year, got[2].week) == (2024, 1)
    assert {r.quarter for r in got.values()} <= {"Q1", "Q2", "Q3", "Q4"}


def test_malformed_date_fails_the_job(spark):
    with pytest.raises(Exception, match="order_date"):
        processed(spark, [order(order_id=1), order(order_id=2, order_date="2023/05/04", price=30.0)]
                  ).collect()


@pytest.mark.parametrize("values,edges,labels,lowest,expected", [
    ([0, 0.5, 10, 30, 100, 101], DISCOUNT_EDGES, DISCOUNT_LABELS, False,
     ["No discount", "1-10%", "1-10%", "21-30%", "30%+", None]),
    ([0, 2, 4, 5], RATING_EDGES, RATING_LABELS, True,
     ["Poor (0-2)", "Poor (0-2)", "Good (3-4)", "Excellent (4-5)"]),
    ([5, 6, 100, 101], VOLUME_EDGES, VOLUME_LABELS, False,
     ["4-5 units", "6+ units", "6+ units", None]),
])
def test_fixed_bins_are_right_closed(spark, values, edges, labels, lowest, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(right_closed_bins("v", edges, labels, lowest)).collect()]
    assert got == expected


def test_half_even_rounding(spark):
    # The value is scaled first and the scaled double rounded half to even:
    # 2.675 * 100 is exactly 267.5, which rounds to 268.
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (-0.001,), (2.675,)], "v double")
    assert [r[0] for r in df.select(r2("v")).collect()] == [0.12, 0.55, 1.01, 0.0, 2.68]


def test_price_quintiles_for_one_to_six(spark):
    rows = [order(order_id=i, price=float(i), total_revenue=float(i)) for i in range(1, 7)]
    got = {r.order_id: r.price_segment for r in processed(spark, rows).collect()}
    assert [got[i] for i in range(1, 7)] == ["Very Low", "Very Low", "Low", "Medium", "High", "Very High"]


def test_repeated_quintile_edges_fail_clearly(spark):
    rows = [order(order_id=i, price=10.0) for i in range(1, 6)]
    with pytest.raises(ValueError, match="repeat"):
        processed(spark, rows)


def test_null_discounted_price_is_not_coherent(spark):
    rows = [order(order_id=1, discounted_price=None), order(order_id=2, price=30.0)]
    got = {r.order_id: r for r in processed(spark, rows).collect()}
    assert got[1].price_coherent is False
