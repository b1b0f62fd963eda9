"""Marts, reconciliation and dashboard measures on hand-built rows."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.operators import bi, eda, enrich, marts, quality
from rows import sample_extract, frame, order


@pytest.fixture(scope="module")
def sample_processed(spark):
    return enrich.processed_orders(frame(spark, sample_extract()), materialize_clean=False)


def test_kpis(sample_processed):
    k = marts.mart_kpis(sample_processed).first()
    assert tuple(k) == (605.8, 4, 12, 151.45, 58.75, 20.0, 3.8, 75.0, 450.0, 4, 3)


def test_category_shares(sample_processed):
    got = {r.product_category: r.revenue_share_pct for r in marts.mart_category(sample_processed).collect()}
    assert got == {"Music": 74.28, "Garden": 17.46, "Toys": 8.25}


def test_monthly_trend(sample_processed):
    rows = marts.mart_monthly_trend(sample_processed).collect()
    assert [r.revenue_cumsum for r in rows] == [114.8, 155.8, 605.8]
    assert [r.mom_growth_pct for r in rows] == [None, -64.29, 997.56]


def test_quarterly(sample_processed):
    rows = [(r.quarter, r.total_revenue, r.qoq_growth_pct) for r in marts.mart_quarterly(sample_processed).collect()]
    assert rows == [("Q1", 114.8, None), ("Q2", 41.0, -64.29), ("Q1", 450.0, 997.56)]


def test_reconciliation_passes(sample_processed):
    assert all(r.passed for r in marts.mart_reconciliation(sample_processed).collect())


def test_bi_mom_is_null_without_adjacent_month(sample_processed):
    stg = marts.stg_orders(sample_processed)
    assert [r.prev_revenue for r in bi.bi_revenue_mom(stg).collect()] == [None, None, None]


def test_revenue_lost(spark, sample_processed):
    stg = marts.stg_orders(sample_processed)
    picks = spark.createDataFrame([(1, "year", "2023")], "selection_id bigint, slicer string, picked_value string")
    got = {r.selection_id: r for r in bi.bi_measures(stg, picks).collect()}
    assert got[None].revenue_lost == pytest.approx(107.2)
    assert got[1].total_orders == 3


def test_any_number_of_selections(spark, sample_processed):
    stg = marts.stg_orders(sample_processed)
    many = 60_000
    picks = (spark.range(many).selectExpr("id as selection_id", "'year' as slicer", "string(2000 + id) as picked_value"))
    got = bi.bi_measures(stg, picks)
    assert got.count() == many + 1
    per_year = {r.year: r["count"] for r in stg.groupBy("year").count().collect() if r.year is not None}
    kept = {r.selection_id + 2000: r.total_orders for r in
            got.where("selection_id is not null and total_orders > 0").collect()}
    assert kept == per_year


def test_measures_by_dimension_add_up(spark, odd):
    stg, picks = jobs.stg_orders(spark, odd), jobs.read_input(spark, odd, "slicer_picks")
    whole = {r.selection_id: r for r in bi.bi_measures(stg, picks).collect()}
    parts: dict = {}
    for r in bi.bi_measures_by_dimension(stg, picks).collect():
        parts.setdefault((r.selection_id, r.dimension), []).append(r)
    assert len({d for _, d in parts}) == 10
    assert {i for i, _ in parts} == {i for i, r in whole.items() if r.total_orders}
    for (selection, _), rows in parts.items():
        for name in ["total_revenue", "total_orders", "total_units", "revenue_lost"]:
            assert sum(r[name] for r in rows) == pytest.approx(whole[selection][name])


def test_quality_counts_on_raw_fixture(spark):
    rep = {(r.metric, r.column_name): r.value for r in
           quality.raw_quality_report(frame(spark, sample_extract())).collect()}
    assert rep[("duplicate_ids", None)] == 1
    for m in ["negative_price", "negative_revenue", "bad_rating", "bad_discount"]:
        assert rep[(m, None)] == 1, m


def test_top_products_break_ties_by_id(spark):
    rows = [order(order_id=i, product_id=1000 - i, price=10.0 + i, total_revenue=50.0,
                  _line_no=i) for i in range(1, 102)]
    p = enrich.processed_orders(frame(spark, rows, 4), materialize_clean=False)
    top = marts.mart_top_products(marts.int_orders_by_product(p)).collect()
    assert len(top) == 100
    assert [r.product_id for r in top] == sorted(1000 - i for i in range(1, 102))[:100]
    assert [r["rank"] for r in top] == list(range(1, 101))


def test_time_measures_follow_their_definitions(spark):
    rows = [order(order_id=1, order_date="2022-01-10", total_revenue=10.0, price=10.0),
            order(order_id=2, order_date="2022-12-10", total_revenue=20.0, price=20.0),
            order(order_id=3, order_date="2023-01-10", total_revenue=40.0, price=40.0)]
    p = enrich.processed_orders(frame(spark, rows), materialize_clean=False)
    stg = marts.stg_orders(p)
    trend = {(r.year, r.month): r for r in marts.mart_monthly_trend(p).collect()}
    assert trend[(2023, 1)].revenue_cumsum == 70.0
    assert trend[(2023, 1)].mom_growth_pct == 100.0
    cum = {(r.year, r.month): r.cumulative_revenue for r in bi.bi_cumulative_revenue(stg).collect()}
    assert cum == {(2022, 1): 10.0, (2022, 12): 30.0, (2023, 1): 50.0}
    mom = {(r.year, r.month): r.prev_revenue for r in bi.bi_revenue_mom(stg).collect()}
    assert mom[(2023, 1)] is None
    yoy = {(r.product_category, r.year): r for r in bi.bi_revenue_yoy(stg).collect()}
    assert yoy[("Books", 2023)].yoy_pct == pytest.approx(100 * (40 - 30) / 30)


def test_slicers_and_or_semantics(spark):
    rows = [order(order_id=1, customer_region="Europe", payment_method="Wallet"),
            order(order_id=2, customer_region="Asia", payment_method="Wallet", price=30.0),
            order(order_id=3, customer_region="Asia", payment_method="Cash", price=40.0),
            order(order_id=4, customer_region=None, payment_method="Wallet", price=50.0)]
    stg = marts.stg_orders(enrich.processed_orders(frame(spark, rows), materialize_clean=False))
    picks = spark.createDataFrame(
        [(1, "customer_region", "Europe"), (1, "customer_region", "Asia"),
         (1, "payment_method", "Wallet"), (2, "year", "2023"), (3, "customer_region", "Mars")],
        "selection_id bigint, slicer string, picked_value string")
    kept = sorted((r.selection_id, r.order_id) for r in bi.slicer_filter(stg, picks).collect())
    assert kept == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 4)]
    measures = {r.selection_id: r for r in bi.bi_measures(stg, picks).collect()}
    assert measures[3].total_orders == 0 and measures[3].avg_rating is None


def test_rollup_levels_keep_null_keys_apart(spark):
    rows = [order(order_id=1, customer_region=None), order(order_id=2, price=30.0)]
    stg = marts.stg_orders(enrich.processed_orders(frame(spark, rows), materialize_clean=False))
    levels = sorted((r.level, r.customer_region or "<null>") for r in
                    bi.drilldown_rollup(stg).collect() if r.level in (0, 2))
    assert levels == [(0, "<null>"), (2, "<null>"), (2, "Europe")]


def test_histogram_spans_min_to_max(spark):
    rows = [order(order_id=1, rating=0.0), order(order_id=2, rating=5.0, price=30.0)]
    p = enrich.processed_orders(frame(spark, rows), materialize_clean=False)
    h = eda.eda_rating_histogram(p).collect()
    assert len(h) == 20 and h[0]["count"] == 1 and h[-1]["count"] == 1
    assert sum(r["count"] for r in h) == 2


def test_sample_is_repeatable_across_partitionings(spark):
    rows = [order(order_id=i, price=10.0 + i, _line_no=i) for i in range(1, 3001)]
    stg = marts.stg_orders(enrich.processed_orders(frame(spark, rows), materialize_clean=False))
    a = {r.order_id for r in bi.discount_revenue_sample(stg.repartition(3)).collect()}
    b = {r.order_id for r in bi.discount_revenue_sample(stg.repartition(11)).collect()}
    assert a == b and len(a) == 2000
