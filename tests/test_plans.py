"""The layered refresh, its restart, year partitions and the incremental upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import enrich
from orderlens.plans import elt
from orderlens.session import fresh_path
from orderlens.sources import tables
from orderlens.sources.csv_io import verify_export
from orderlens.sources.tables import SORTED_SPLIT_BYTES, read_table, short_splits
from rows import ARRIVAL, sample_extract, frame, order


def extract_rows():
    rows = sample_extract()
    for i in range(40):
        rows.append(order(order_id=100 + i % 25, price=5.0 + i, total_revenue=10.0 + i,
                          order_date=f"202{2 + i % 3}-0{1 + i % 9}-1{i % 9}",
                          product_category=["Books", " Toys", "Garden　"][i % 3],
                          _extracted_at=ARRIVAL + dt.timedelta(days=i // 8),
                          _source_file=f"orders_{i // 8}.csv", _line_no=2 + i))
    return rows


def table_rows(spark, layout, name):
    return sorted(map(tuple, read_table(spark, layout.table(name)).collect()), key=repr)


def test_full_refresh_and_rerun_are_identical(spark):
    extract = frame(spark, extract_rows(), 3)
    a, b = elt.Layout(fresh_path(spark, "t-refresh")), elt.Layout(fresh_path(spark, "t-refresh"))
    counts = {r.table_name: r.row_count for r in elt.full_refresh(spark, extract, a).collect()}
    assert len(counts) == 17 and counts["raw_orders"] == extract.count()
    elt.full_refresh(spark, extract, b)
    elt.full_refresh(spark, extract, b)
    for name in elt.ALL_TABLES:
        assert table_rows(spark, a, name) == table_rows(spark, b, name), name


def test_rows_are_sorted_in_short_splits(spark, monkeypatch):
    name, used, store = "spark.sql.files.maxPartitionBytes", [], elt.materialize
    before = spark.conf.get(name)
    monkeypatch.setattr(elt, "materialize", lambda df: used.append(spark.conf.get(name)) or store(df))
    layout = elt.Layout(fresh_path(spark, "t-refresh"))
    elt.run_extract(spark, frame(spark, extract_rows(), 2), layout)
    elt.run_transform(spark, layout)
    assert used == [f"{SORTED_SPLIT_BYTES}b"] and spark.conf.get(name) == before
    try:
        spark.conf.set(name, "1m")  # a smaller setting stays
        with short_splits(spark):
            assert spark.conf.get(name) == f"{1024 ** 2}b"
    finally:
        spark.conf.set(name, before)


def test_one_long_stored_file_is_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 64 * 1024)
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 64 * 1024)
    path = fresh_path(spark, "t-table")
    tables.write_table(spark.range(50_000).select("id", F.rand(7).alias("x")).coalesce(1), path)
    with short_splits(spark):
        per_task = [r["count"] for r in read_table(spark, path).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 50_000 and max(per_task) < 25_000


def test_refresh_exports_read_back_to_every_table(spark):
    extract = frame(spark, extract_rows(), 2)
    layout = elt.Layout(fresh_path(spark, "t-refresh"))
    elt.full_refresh(spark, extract, layout, verify_exports=True)
    for name in ["processed_orders"] + elt.LOAD_TABLES:
        table = read_table(spark, layout.table(name))
        assert verify_export(table, layout.export(name)) == table.count(), name


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark):
    extract = frame(spark, extract_rows(), 2)
    done = elt.Layout(fresh_path(spark, "t-refresh"))
    elt.full_refresh(spark, extract, done)
    stopped = elt.Layout(fresh_path(spark, "t-refresh"))
    elt.run_extract(spark, extract, stopped)
    # A transform cut off before its commit leaves files but no success marker.
    spark.read.parquet(stopped.table("raw_orders")).limit(3).write.mode("overwrite") \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(stopped.table("processed_orders"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, stopped.table("processed_orders"))
    elt.resume(spark, extract, stopped)
    for name in elt.ALL_TABLES:
        assert table_rows(spark, stopped, name) == table_rows(spark, done, name), name


@pytest.mark.parametrize("finished", [1, 2])
def test_a_second_refresh_stopped_between_stages_resumes_to_the_new_data(spark, finished):
    old, new = extract_rows()[:20], extract_rows()
    layout, want = elt.Layout(fresh_path(spark, "t-refresh")), elt.Layout(fresh_path(spark, "t-refresh"))
    elt.full_refresh(spark, frame(spark, old), layout)
    elt.run_extract(spark, frame(spark, new), layout)
    if finished == 2:
        elt.run_transform(spark, layout)
    assert [elt.stage_finished(spark, layout, s) for s in elt.STAGES] == [True, finished == 2, False]
    elt.resume(spark, frame(spark, new), layout)
    elt.full_refresh(spark, frame(spark, new), want)
    for name in ("processed_orders", "mart_kpis"):
        assert table_rows(spark, layout, name) == table_rows(spark, want, name), name


def test_year_partitions_prune_and_read_back(spark):
    processed = enrich.processed_orders(frame(spark, extract_rows()), materialize_clean=False)
    path = fresh_path(spark, "t-years")
    counts = {r.year: r.row_count for r in elt.store_by_year(processed, path).collect()}
    assert sum(counts.values()) == processed.count()
    stored = spark.read.parquet(path).select(*processed.columns)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, processed.collect()), key=repr)
    one = spark.read.parquet(path).where(F.col("year") == 2023)
    assert one.count() == counts[2023]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023" in plan
