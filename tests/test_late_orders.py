"""Margins, order versions, category names, compaction and CSV refresh on small made-up rows."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import categories, cleaning, enrich, history, margin, marts
from orderlens.plans import csv_refresh, elt
from orderlens.schema import SOURCE_COLUMNS
from orderlens.session import fresh_path
from orderlens.streaming import orders_stream as st
from rows import ARRIVAL, frame, order


def test_margin_uses_the_cost_of_the_day(spark):
    orders = frame(spark, [
        order(order_id=1, order_date="2023-05-01", quantity_sold=2, total_revenue=40.0),
        order(order_id=2, order_date="2023-05-10", quantity_sold=1, total_revenue=20.0),
        order(order_id=3, order_date="2023-05-20", quantity_sold=1, total_revenue=20.0),  # cost unknown again
        order(order_id=4, order_date="2023-05-20", product_id=None, total_revenue=5.0),
    ])
    day = dt.date.fromisoformat
    costs = spark.createDataFrame([(10, day("2023-04-01"), 3.25), (10, day("2023-05-10"), 25.0),
                                   (10, day("2023-05-15"), None)], "product_id long, valid_from date, unit_cost double")
    row, = margin.mart_margin(enrich.enrich_orders(orders), costs).collect()
    assert (row.total_revenue, row.uncosted_orders, row.costed_revenue, row.total_cost) == (85.0, 2, 60.0, 31.5)
    assert row.gross_margin == 28.5 and abs(row.margin_pct - 47.5) < 1e-9
    none = margin.mart_margin(enrich.enrich_orders(orders), costs.limit(0)).first()
    assert (none.uncosted_orders, none.costed_revenue, none.margin_pct) == (4, 0.0, None)


def test_order_versions_keep_changes_taken_back_but_no_copies(spark):
    quantities = [1, 1, 3, 1]
    rows = [order(quantity_sold=q, _extracted_at=ARRIVAL + dt.timedelta(days=d)) for d, q in enumerate(quantities)]
    got = history.order_revision_history(frame(spark, [*rows, rows[2], order(order_id=None)])).orderBy("version").collect()
    assert [(r.version, r.quantity_sold, r.changed) for r in got] == [
        (1, 1, None), (2, 3, "quantity_sold"), (3, 1, "quantity_sold")]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_restated_months_end_at_all_revenue(spark):
    late = ARRIVAL + dt.timedelta(days=40)
    rows = [order(order_id=1, total_revenue=30.0), order(order_id=2, total_revenue=10.0, _extracted_at=late)]
    got = history.monthly_revenue_restatement(frame(spark, rows)).orderBy("arrival_month").collect()
    assert [(r.new_orders, r.new_revenue, r.known_revenue, r.known_pct) for r in got] == [
        (1, 30.0, 30.0, 75.0), (1, 10.0, 40.0, 100.0)]


def test_category_names_are_mapped_once(spark):
    accepted = spark.createDataFrame([("Books",), ("Home & Kitchen",)], "category_name string")
    spelled = ["books", " BOOKS > Novels", "Home & kitchen", "Boats", ""]
    clean = frame(spark, [order(order_id=i, product_category=c) for i, c in enumerate(spelled)])
    once = categories.normalize_categories(clean, accepted)
    got = [(r.product_category, r.is_accepted) for r in once.orderBy("order_id").collect()]
    assert got == [("Books", True), ("Books", True), ("Home & Kitchen", True), ("Boats", False), ("", False)]
    again = categories.normalize_categories(once.select(*clean.columns), accepted)
    assert [r.product_category for r in again.orderBy("order_id").collect()] == [c for c, _ in got]
    assert categories.category_mapping(once).count() == 5


def test_running_top_products_equal_the_mart(spark):
    root = fresh_path(spark, "t-top")
    outputs = st.ArrivalOutputs(f"{root}/out")
    days = [[order(order_id=10 * d + i, product_id=i % 4 or None, total_revenue=5.0 + i * d, rating=1.0 + i % 4,
                   _extracted_at=ARRIVAL + dt.timedelta(days=d), _source_file=f"day{d}.csv", _line_no=2 + i)
             for i in range(12)] for d in range(3)]
    for rows in days:  # ids 10 and 11 of a day come again on the next
        frame(spark, rows).coalesce(1).write.parquet(f"{root}/landing/{rows[0]['_source_file']}")
        stream = st.extract_stream(spark, f"{root}/landing", frame(spark, rows).schema)
        st.process_arrivals(stream, outputs, st.top_products_step)
    got = st.top_products(spark, outputs)
    batch = enrich.enrich_orders(cleaning.clean_orders(frame(spark, [r for rows in days for r in rows])))
    want = marts.mart_top_products(marts.int_orders_by_product(batch)).select(*got.columns)
    assert got.collect() == want.collect() and got.count() == 3


def test_refresh_from_csv_files(spark, tmp_path):
    # Made-up files: another column order, a Windows line end, a bad date, a short line and a re-sent order.
    def line(i, date="2023-05-04", revenue=20):
        return [str(i), date, "7", '"Toys, small"', str(10 + i), "0", "1", "Europe", "Wallet", "4.5", "3", "20", str(revenue)]

    (tmp_path / "b").mkdir()
    (tmp_path / "a").mkdir()
    first = [SOURCE_COLUMNS, line(1), line(2, "2023-02-30"), line(3), line(4)[:5], line(5), line(6), line(7)]
    (tmp_path / "a" / "z+1.csv").write_text("\r\n".join(",".join(x) for x in first) + "\r\n")
    (tmp_path / "b" / "a.csv").write_text("\n".join(",".join(reversed(x)) for x in [SOURCE_COLUMNS, line(1, revenue=99)]))
    layout = elt.Layout(fresh_path(spark, "t-csv"))
    got = {r.table_name: (r.row_count, r.revenue) for r in
           csv_refresh.refresh_from_csv(spark, str(tmp_path), layout).collect()}
    assert len(got) == 17 and got["raw_orders"] == (7, 219.0)
    assert got["processed_orders"] == got["stg_orders"] == (5, 100.0)
    bad, = spark.read.parquet(layout.table("feed_quarantine")).collect()
    assert bad.line_no == 5 and bad.file_name.endswith("/a/z+1.csv")
