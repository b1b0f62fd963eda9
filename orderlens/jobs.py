"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, reads what it needs and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls.  The folder must hold
``order_extract.parquet`` and, for the dashboard jobs, ``slicer_picks.parquet``,
``accepted_regions.parquet`` and ``order_feed_lines.parquet``; margins need
``product_costs.parquet`` and category names ``accepted_categories.parquet``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, bi, categories, cleaning, eda, enrich, history, margin, marts, quality
from orderlens.plans import elt, incremental
from orderlens.plans.compaction import SnapshotTable
from orderlens.session import fresh_path, materialize
from orderlens.sources import feed
from orderlens.sources.csv_io import verify_export
from orderlens.sources.tables import (
    read_extract,
    read_input,
    read_table,
    table_row_count,
    write_table,
)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_extract(spark, data_dir))


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed orders for one pass, without the two columns that need global quantiles."""
    return enrich.enrich_orders(_clean(spark, data_dir))


def _processed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`_processed`, with the cleaned rows stored for jobs that scan them repeatedly."""
    return enrich.enrich_orders(materialize(_clean(spark, data_dir)))


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed orders with every column; fails where equal price edges leave segments undefined."""
    return enrich.processed_orders(read_extract(spark, data_dir))


# ------------------------------------------------------------- cleaning

def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row of every order id (null ids as one order)."""
    return cleaning.dedup_keep_first(read_extract(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, validated and stripped order rows."""
    return _clean(spark, data_dir)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, duplicates removed, rows kept and rows removed by cleaning."""
    return cleaning.clean_audit(read_extract(spark, data_dir))


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global price quintile edges and the revenue 80th percentile."""
    return enrich.segment_thresholds(read_extract(spark, data_dir))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed orders: cleaned rows with calendar, price, segment and flag columns."""
    return _segmented(spark, data_dir)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-column reporting projection of processed orders."""
    return marts.stg_orders(_segmented(spark, data_dir))


# ------------------------------------------------- intermediate and marts

def int_orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.int_orders_by_product(_processed(spark, data_dir))


def int_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.int_daily_sales(_processed(spark, data_dir))


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_kpis(_processed(spark, data_dir))


def mart_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_category(_processed(spark, data_dir))


def mart_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_region(_processed(spark, data_dir))


def mart_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_payment(_processed(spark, data_dir))


def mart_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_monthly_trend(_processed(spark, data_dir))


def mart_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_quarterly(_processed(spark, data_dir))


def mart_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_category_region(_processed(spark, data_dir))


def mart_discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_discount_analysis(_processed(spark, data_dir))


def mart_rating_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_rating_analysis(_processed(spark, data_dir))


def mart_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_price_segment(_segmented(spark, data_dir))


def mart_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_category_monthly(_processed(spark, data_dir))


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_top_products(marts.int_orders_by_product(_processed_once(spark, data_dir)))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_reconciliation(_processed_once(spark, data_dir))


def mart_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per category and month, stored as a mart and read back."""
    path = fresh_path(spark, "mart_margin")
    write_table(margin.mart_margin(_processed(spark, data_dir), read_input(spark, data_dir, "product_costs")), path)
    return read_table(spark, path)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's known revenue grew with every month in which orders arrived."""
    return history.monthly_revenue_restatement(_clean(spark, data_dir))


def order_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order, stored as the history table and read back."""
    path = fresh_path(spark, "order_history")
    write_table(history.order_revision_history(read_extract(spark, data_dir)), path)
    return read_table(spark, path)


def category_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders under accepted category names; stores them, what was mapped, and the category marts."""
    root = fresh_path(spark, "normalized")
    write_table(categories.normalize_categories(_clean(spark, data_dir),
                                                read_input(spark, data_dir, "accepted_categories")), f"{root}/orders")
    orders = read_table(spark, f"{root}/orders")
    write_table(categories.category_mapping(orders), f"{root}/category_mapping")
    processed = enrich.enrich_orders(orders)
    for name in ("mart_category", "mart_category_region", "mart_category_monthly"):
        write_table(marts.MART_BUILDERS[name](processed), f"{root}/{name}")
    return orders.select("order_id", "source_category", "product_category", "is_accepted", "total_revenue")


# -------------------------------------------------------- quality reports

def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning removes, tagged with the first rule it failed,
    stored as the quarantine table and read back."""
    path = fresh_path(spark, "quarantine_orders")
    write_table(cleaning.clean_rejects(read_extract(spark, data_dir)), path)
    return read_table(spark, path)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_report(read_extract(spark, data_dir))


def processed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.processed_quality_report(_processed_once(spark, data_dir))


def dq_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_expectations(_processed_once(spark, data_dir),
                                   read_input(spark, data_dir, "accepted_regions"))


# ---------------------------------------------------------- exploration

def _eda(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        build = _segmented if name in eda.SEGMENT_TABLES else _processed_once
        return eda.EDA_TABLES[name](build(spark, data_dir))
    job.__name__ = name
    job.__doc__ = eda.EDA_TABLES[name].__doc__
    return job


eda_overview = _eda("eda_overview")
eda_describe = _eda("eda_describe")
eda_revenue_by_category = _eda("eda_revenue_by_category")
eda_revenue_by_region = _eda("eda_revenue_by_region")
eda_monthly_revenue = _eda("eda_monthly_revenue")
eda_payment_share = _eda("eda_payment_share")
eda_discount_impact = _eda("eda_discount_impact")
eda_category_region_pivot = _eda("eda_category_region_pivot")
eda_rating_histogram = _eda("eda_rating_histogram")
eda_price_histogram = _eda("eda_price_histogram")
eda_revenue_by_rating_segment = _eda("eda_revenue_by_rating_segment")
eda_revenue_by_price_segment = _eda("eda_revenue_by_price_segment")
eda_quarterly_revenue = _eda("eda_quarterly_revenue")
top_by_revenue = _eda("top_by_revenue")
distinct_values = _eda("distinct_values")
eda_insights = _eda("eda_insights")
eda_rating_revenue_corr = _eda("eda_rating_revenue_corr")
eda_busiest_region = _eda("eda_busiest_region")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every exploratory table over one processed table, store each, and
    return (table_name, row_count) for the stored tables."""
    processed = _segmented(spark, data_dir)
    root = fresh_path(spark, "eda_report")
    rows = []
    for name, build in eda.EDA_TABLES.items():
        path = f"{root}/{name}"
        write_table(build(processed).coalesce(1), path)
        rows.append((name, table_row_count(spark, path)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ------------------------------------------------------------- dashboard

def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stg_orders(_processed_once(spark, data_dir))


def _picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "slicer_picks")


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_measures(_stg(spark, data_dir), _picks(spark, data_dir))


def bi_measures_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_measures_by_dimension(stg_orders(spark, data_dir), _picks(spark, data_dir))


def bi_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_revenue_yoy(_stg(spark, data_dir))


def bi_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_revenue_mom(_stg(spark, data_dir))


def bi_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_revenue_share(marts.mart_category(_processed(spark, data_dir)),
                               _picks(spark, data_dir))


def bi_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_cumulative_revenue(_stg(spark, data_dir))


def bi_time_measures_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_time_measures_by_selection(_stg(spark, data_dir), _picks(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = _segmented(spark, data_dir)
    built = {name: marts.MART_BUILDERS[name](processed) for name in
             ["mart_category", "mart_region", "mart_payment", "mart_monthly_trend",
              "mart_category_region"]}
    return bi.star_join(marts.stg_orders(processed), built)


def slicer_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.slicer_filter(stg_orders(spark, data_dir), _picks(spark, data_dir))


def drilldown_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.drilldown_rollup(_stg(spark, data_dir))


def year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.year_comparison(_stg(spark, data_dir))


def year_comparison_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.year_comparison_quarterly(_stg(spark, data_dir))


def discount_revenue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.discount_revenue_sample(_stg(spark, data_dir))


# ------------------------------------------------------- approximations

def approx_price_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quintiles(_clean(spark, data_dir))


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_products(_clean(spark, data_dir))


def approx_describe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_describe_quartiles(_processed_once(spark, data_dir))


# ---------------------------------------------------- storage and refresh

def _layout(spark: SparkSession, name: str) -> elt.Layout:
    return elt.Layout(fresh_path(spark, name))


def raw_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract untouched as the raw layer and return the stored table."""
    layout = _layout(spark, "refresh")
    elt.run_extract(spark, read_extract(spark, data_dir), layout)
    return read_table(spark, layout.table("raw_orders"))


def transform_processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer to the stored (and CSV-exported) processed table."""
    layout = _layout(spark, "refresh")
    elt.run_extract(spark, read_extract(spark, data_dir), layout)
    elt.run_transform(spark, layout)
    return read_table(spark, layout.table("processed_orders"))


def load_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 reporting tables from a stored processed table; their row counts."""
    layout = _layout(spark, "refresh")
    elt.run_extract(spark, read_extract(spark, data_dir), layout)
    elt.run_transform(spark, layout)
    counts = elt.run_load(spark, layout)
    return spark.createDataFrame([(n, counts[n]) for n in elt.LOAD_TABLES],
                                 "table_name string, row_count bigint")


def elt_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages into a fresh folder; stored row count of each of the 17 tables."""
    return elt.full_refresh(spark, read_extract(spark, data_dir), _layout(spark, "refresh"))


def csv_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export processed orders and the 15 reporting tables as CSV, each checked by reading
    it back; rows written per table."""
    layout = _layout(spark, "refresh")
    elt.full_refresh(spark, read_extract(spark, data_dir), layout)
    names = ["processed_orders"] + elt.LOAD_TABLES
    # The checks are independent small jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=elt.LOAD_PARALLELISM) as pool:
        written = list(pool.map(lambda n: verify_export(read_table(spark, layout.table(n)),
                                                        layout.export(n)), names))
    rows = list(zip(names, written))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def processed_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store processed orders partitioned by year; rows per stored year."""
    return elt.store_by_year(_segmented(spark, data_dir), fresh_path(spark, "processed_by_year"))


def feed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed lines into typed rows (stored as a raw table) and quarantine bad lines."""
    root = fresh_path(spark, "feed")
    # Parse once into a staging table, then split it into the two outputs.
    write_table(feed.parse_lines(read_input(spark, data_dir, "order_feed_lines")), f"{root}/parsed")
    parsed = read_table(spark, f"{root}/parsed")
    write_table(feed.typed_rows(parsed), f"{root}/feed_orders")
    write_table(feed.quarantined(parsed), f"{root}/feed_quarantine")
    return read_table(spark, f"{root}/feed_orders")


def incremental_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract file by file in arrival order into processed orders, first
    arrival winning; the final table equals the full rebuild."""
    state = incremental.IncrementalOrders(spark, fresh_path(spark, "incremental"))
    return state.run(read_extract(spark, data_dir))


def processed_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extract in batches, then merge each year's small files; files before and after."""
    state = incremental.IncrementalOrders(spark, fresh_path(spark, "incremental"))
    processed = state.run(read_extract(spark, data_dir))
    return SnapshotTable(spark, state.processed, processed.schema).compact()
