"""Dedup, cleaning, rejects and audit on hand-built extract lines."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from orderlens.operators import cleaning, dedup
from rows import ARRIVAL, sample_extract, frame, order


def ids(df):
    return sorted((r["order_id"] for r in df.collect()), key=lambda x: (x is None, x))


def test_sample_keeps_three_orders(spark):
    raw = frame(spark, sample_extract())
    clean = cleaning.clean_orders(raw)
    assert ids(clean) == [11, 12, 13, 14]
    for r in clean.collect():
        assert r["price"] > 0 and r["total_revenue"] > 0
        assert 0 <= r["discount_percent"] <= 100 and 0 <= r["rating"] <= 5


def test_sample_audit(spark):
    a = cleaning.clean_audit(frame(spark, sample_extract())).first()
    assert (a.input_rows, a.duplicates_removed, a.rows_kept, a.rows_removed) == (8, 1, 4, 4)


def test_first_delivery_wins_even_when_invalid(spark):
    rows = [
        order(order_id=7, price=-1.0, _line_no=2),
        order(order_id=7, price=10.0, _extracted_at=ARRIVAL + dt.timedelta(days=1)),
        order(order_id=8, quantity_sold=3, _source_file="b.csv", _line_no=9),
        order(order_id=8, quantity_sold=5, _source_file="a.csv", _line_no=50),
    ]
    first = cleaning.dedup_keep_first(frame(spark, rows, 3))
    got = {r.order_id: r for r in first.collect()}
    assert got[7].price == -1.0
    assert got[8].quantity_sold == 5
    assert ids(cleaning.clean_orders(frame(spark, rows, 3))) == [8]


def test_null_ids_form_one_group(spark):
    rows = [order(order_id=None, _line_no=3, total_revenue=30.0),
            order(order_id=None, _line_no=2, total_revenue=20.0)]
    first = cleaning.dedup_keep_first(frame(spark, rows, 2)).collect()
    assert len(first) == 1 and first[0].total_revenue == 20.0


def test_nan_and_nulls_fail_checks(spark):
    rows = [
        order(order_id=1, rating=None),
        order(order_id=2, price=float("nan")),
        order(order_id=3, price=0.0),
        order(order_id=4, discount_percent=None),
        order(order_id=5, product_category=None),
        order(order_id=6, rating=5.0, discount_percent=100.0),
    ]
    assert ids(cleaning.clean_orders(frame(spark, rows))) == [6]


def test_strip_unicode_whitespace_keeps_case(spark):
    rows = [order(order_id=1, product_category="\t Home & Kitchen ",
                  customer_region="　europe ", payment_method="Wallet "),
            order(order_id=2, product_category="   ")]
    got = {r.order_id: r for r in cleaning.clean_orders(frame(spark, rows)).collect()}
    assert got[1].product_category == "Home & Kitchen"
    assert got[1].customer_region == "europe"
    assert got[1].payment_method == "Wallet"
    assert got[2].product_category == ""


def test_rejects_hold_every_removed_row_once(spark):
    rows = sample_extract() + [
        # An exact re-delivery of a whole line (same file and line): a copy.
        sample_extract()[0],
        order(order_id=9, rating=float("nan"), _line_no=40),
    ]
    raw = frame(spark, rows, 4)
    rejects = cleaning.clean_rejects(raw)
    reasons = sorted((r.order_id, r.reason) for r in rejects.collect())
    assert reasons == [(9, "out_of_range"), (11, "duplicate"), (12, "duplicate"),
                       (15, "not_positive"), (16, "out_of_range"), (17, "out_of_range")]
    clean = cleaning.clean_orders(raw)
    assert rejects.count() + clean.count() == raw.count()
    # Values are unchanged, NaN included.
    nan_row = [r for r in rejects.collect() if r.order_id == 9][0]
    assert math.isnan(nan_row.rating)


def test_rejects_with_one_id_holding_a_third_of_the_rows(spark):
    others = [order(order_id=100 + i, _line_no=2 + i) for i in range(200)]
    hot = [order(order_id=7, quantity_sold=1 + i % 5, _extracted_at=ARRIVAL + dt.timedelta(days=i // 40),
                 _source_file=f"hot_{i // 40}.csv", _line_no=2 + i % 40) for i in range(100)]
    nulls = [order(order_id=None, _line_no=300 + i) for i in range(20)]
    raw = frame(spark, others + hot + nulls, 6)
    rejects = cleaning.clean_rejects(raw)
    clean = cleaning.clean_orders(raw)
    assert rejects.count() + clean.count() == raw.count()
    assert rejects.where("order_id = 7").count() == 99
    kept = clean.where("order_id = 7").collect()
    assert [(r._source_file, r._line_no) for r in kept] == [("hot_0.csv", 2)]
    assert rejects.where("order_id IS NULL").count() == 19


def test_many_copies_of_one_line_are_emitted_in_chunks(spark):
    line = order(order_id=11, price=-1.0, _line_no=9)
    raw = frame(spark, [dict(line) for _ in range(23)] + [order(order_id=12, _line_no=10)], 3)
    for chunk in (1, 4, 100):
        rejects = cleaning.clean_rejects(raw, copy_chunk=chunk)
        reasons = sorted(r.reason for r in rejects.collect())
        assert reasons == ["duplicate"] * 22 + ["not_positive"], chunk


def test_result_does_not_depend_on_partitioning(spark):
    rows = [order(order_id=i % 37, _line_no=i, total_revenue=float(i)) for i in range(2, 400)]
    a = cleaning.clean_orders(frame(spark, rows, 1)).orderBy("order_id").collect()
    b = cleaning.clean_orders(frame(spark, rows, 16)).orderBy("order_id").collect()
    assert a == b


def test_dedup_plans_a_group_limit_before_the_shuffle(spark):
    plan = cleaning.dedup_keep_first(frame(spark, [order()]))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("max_probe_keys", [0, 100])
@pytest.mark.parametrize("stored_null", [False, True])
def test_orders_seen_before_are_dropped(spark, max_probe_keys, stored_null):
    batch = frame(spark, [order(order_id=i, _line_no=n) for n, i in enumerate([1, 1, 2, 3, None, None])], 2)
    seen = frame(spark, [order(order_id=i) for i in [*range(2, 100, 2), *[None] * stored_null]], 2)
    new = dedup.drop_seen(dedup.keep_first(batch), seen, max_probe_keys=max_probe_keys, keys=batch)
    assert ids(new) == ([1, 3] if stored_null else [1, 3, None])


def test_a_large_batch_is_shuffled_once(spark):
    batch, seen = spark.range(1000).withColumnRenamed("id", "order_id"), spark.range(500).withColumnRenamed("id", "order_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = dedup.drop_seen(dedup.keep_first(batch, order=["order_id"]), seen, max_probe_keys=0)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == 500 and plan.count("Exchange hashpartitioning") == 2, plan  # the batch and the stored ids
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
