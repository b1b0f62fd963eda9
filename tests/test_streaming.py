"""Streaming ingestion: exactly-once raw append and first-arrival dedup across a restart."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import cleaning, enrich, marts
from orderlens.session import fresh_path
from orderlens.sources import tables
from orderlens.streaming import orders_stream as st
from rows import ARRIVAL, frame, order


def arrivals():
    days = []
    for d in range(4):
        at = ARRIVAL + dt.timedelta(days=d)
        rows = [order(order_id=10 * d + i, order_date=f"2023-05-0{1 + d}", price=5.0 + i + d,
                      total_revenue=7.0 + i, _extracted_at=at, _source_file=f"day{d}.csv",
                      _line_no=2 + i) for i in range(5)]
        # The same order re-sent every day with another quantity; a late row for
        # an early date; a copy of a whole line.
        rows.append(order(order_id=999, quantity_sold=1 + d, _extracted_at=at,
                          _source_file=f"day{d}.csv", _line_no=20))
        rows.append(dict(rows[0]))
        days.append(rows)
    return days


def test_stream_matches_batch_after_restart(spark):
    root = fresh_path(spark, "t-stream")
    landing, outputs = f"{root}/landing", st.ArrivalOutputs(f"{root}/out")
    raw_table, raw_ckpt = f"{root}/raw", f"{root}/raw_ckpt"
    days = arrivals()
    schema = frame(spark, days[0]).schema
    for part in (days[:2], days[2:]):
        for rows in part:
            frame(spark, rows).coalesce(1).write.parquet(f"{landing}/{rows[0]['_source_file']}")
        st.ingest_raw(st.extract_stream(spark, landing, schema), raw_table, raw_ckpt)
        st.process_arrivals(st.extract_stream(spark, landing, schema), outputs)
    # Running again with nothing new changes nothing.
    st.ingest_raw(st.extract_stream(spark, landing, schema), raw_table, raw_ckpt)
    st.process_arrivals(st.extract_stream(spark, landing, schema), outputs)

    batch = frame(spark, [r for rows in days for r in rows])
    raw = spark.read.parquet(raw_table)
    assert sorted(map(tuple, raw.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    firsts = st.first_arrivals(spark, outputs)
    want = cleaning.dedup_keep_first(batch)
    assert sorted(map(tuple, firsts.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert [r.quantity_sold for r in firsts.collect() if r.order_id == 999] == [1]
    daily = sorted(map(tuple, st.daily_revenue(spark, outputs).collect()))
    ref = marts.int_daily_sales(enrich.processed_orders(batch, materialize_clean=False))
    assert daily == sorted(map(tuple, ref.select("order_date", "nb_orders", "total_revenue").collect()))
    lag = {r.lag_days: (r.nb_rows, r.files) for r in st.arrival_lag(spark, outputs).collect()}
    assert sum(n for n, _ in lag.values()) == batch.count()
    want_lag: dict = {}
    for rows in days:
        for r in rows:
            d = (r["_extracted_at"].date() - dt.date.fromisoformat(r["order_date"])).days
            n, files = want_lag.get(d, (0, set()))
            want_lag[d] = (n + 1, files | {r["_source_file"]})
    assert lag == {d: (n, len(f)) for d, (n, f) in want_lag.items()}


def test_the_rows_of_a_batch_are_read_in_short_splits(spark, monkeypatch):
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 4096)
    root, splits = fresh_path(spark, "t-stream"), []
    rows = frame(spark, [order(order_id=i, total_revenue=i / 7) for i in range(2000)])
    rows.coalesce(1).write.parquet(f"{root}/landing")
    st.process_arrivals(st.extract_stream(spark, f"{root}/landing", rows.schema), st.ArrivalOutputs(f"{root}/out"),
                        lambda _: lambda batch, _id: splits.append(batch.rdd.getNumPartitions()))
    assert len(splits) == 1 and splits[0] > 1
