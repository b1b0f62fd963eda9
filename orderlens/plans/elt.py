"""The layered refresh: raw, processed and reporting tables.

Three stages, each reading the previous stage's stored table:

* **extract** stores the extract rows untouched as ``raw_orders``;
* **transform** cleans and enriches ``raw_orders`` into ``processed_orders``,
  exports it as CSV and stores the cleaning audit;
* **load** builds the staging table, two intermediate tables and twelve
  marts from the stored ``processed_orders``, storing and exporting each.

Tables are replaced whole through Spark's commit protocol, so a reader that
checks the ``_SUCCESS`` marker never sees a half-written table.  Each stage
records a marker after all its tables are committed; :func:`resume` reruns
only the stages without one, which makes a stopped refresh restartable and
leaves the final tables equal to an uninterrupted run.  Every step is a
deterministic function of its input table, so reruns give identical tables.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import real_date_text
from orderlens.operators import cleaning, enrich, marts
from orderlens.operators.dedup import keep_first
from orderlens.schema import RAW_COLUMNS
from orderlens.session import materialize
from orderlens.sources.csv_io import export_table
from orderlens.sources.tables import (
    read_marker,
    read_table,
    short_splits,
    table_row_count,
    write_marker,
    write_table,
)

STAGES = ["extract", "transform", "load"]
LOAD_TABLES = ["stg_orders", "int_orders_by_product", "int_daily_sales", "mart_kpis",
               "mart_category", "mart_region", "mart_payment", "mart_monthly_trend",
               "mart_quarterly", "mart_category_region", "mart_discount_analysis",
               "mart_rating_analysis", "mart_price_segment", "mart_category_monthly",
               "mart_top_products"]
ALL_TABLES = ["raw_orders", "processed_orders"] + LOAD_TABLES
# Reporting tables that grow with the orders or the catalogue.
GROWING_TABLES = {"stg_orders", "int_orders_by_product"}
# Reporting tables built at the same time by the load stage.
LOAD_PARALLELISM = 8


class Layout:
    """Where a refresh keeps its tables, exports and stage markers."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/csv/{name}"

    def marker(self, stage: str) -> str:
        return f"{self.root}/_stages/{stage}.done"


def _mark(spark: SparkSession, layout: Layout, stage: str, run: str, counts: dict[str, int] | None) -> None:
    """Record that a run of a stage began (no counts) or finished, and which run it read."""
    before = STAGES.index(stage) - 1
    read = _marked(spark, layout, STAGES[before])["run"] if before >= 0 else None
    write_marker(spark, layout.marker(stage), json.dumps({"run": run, "read": read, "counts": counts}))


def _begin(spark: SparkSession, layout: Layout, stage: str) -> str:
    run = uuid.uuid4().hex
    _mark(spark, layout, stage, run, None)
    return run


def _marked(spark: SparkSession, layout: Layout, stage: str) -> dict:
    text = read_marker(spark, layout.marker(stage))
    return json.loads(text) if text else {"run": None, "read": None, "counts": None}


def stage_finished(spark: SparkSession, layout: Layout, stage: str) -> bool:
    """True when the stage's latest run finished and read the latest run of the stage before."""
    marked, before = _marked(spark, layout, stage), STAGES.index(stage) - 1
    return marked["counts"] is not None and (
        before < 0 or (stage_finished(spark, layout, STAGES[before])
                       and marked["read"] == _marked(spark, layout, STAGES[before])["run"]))


def run_extract(spark: SparkSession, extract: DataFrame, layout: Layout,
                more_columns: list[str] | None = None) -> dict[str, int]:
    """Store the extract rows untouched as ``raw_orders`` and read back the count."""
    run = _begin(spark, layout, "extract")
    path = layout.table("raw_orders")
    write_table(extract.select(*RAW_COLUMNS, *(more_columns or [])), path)
    counts = {"raw_orders": table_row_count(spark, path)}
    if counts["raw_orders"] != (read := extract.count()):
        raise AssertionError(f"the raw layer holds {counts['raw_orders']} of {read} extract rows")
    _mark(spark, layout, "extract", run, counts)
    return counts


def run_transform(spark: SparkSession, layout: Layout, verify_exports: bool = False,
                  file_order: list[str] | None = None, bad_dates_missing: bool = False) -> dict[str, int]:
    """Clean and enrich the stored raw layer into ``processed_orders``.

    Also stores the cleaning audit and exports the processed table as CSV
    (read back and compared with the table when ``verify_exports``).
    The first rows per order are stored once; cleaning, the threshold passes,
    the enrichment and the audit counts all read that table.  ``file_order`` names
    the columns that tell which row came first; ``bad_dates_missing`` treats an
    order date that is no real date as missing instead of failing.
    """
    run = _begin(spark, layout, "transform")
    raw = read_table(spark, layout.table("raw_orders"))
    firsts = cleaning.nan_to_null(keep_first(raw, "order_id", file_order).select(*RAW_COLUMNS))
    if bad_dates_missing:
        firsts = firsts.withColumn("order_date", real_date_text("order_date"))
    with short_splits(spark):
        firsts = materialize(firsts)
    clean = cleaning.strip_dimensions(cleaning.valid_rows(firsts)).select(*RAW_COLUMNS)
    processed = enrich.enrich_orders(clean, enrich.compute_thresholds(clean))
    path = layout.table("processed_orders")
    write_table(processed, path)
    stored = read_table(spark, path)
    kept = stored.count()
    audit = cleaning.audit_counts(raw.count(), firsts.count(), kept)
    write_table(spark.createDataFrame([audit], cleaning.AUDIT_SCHEMA), layout.table("clean_audit"))
    export_table(stored, layout.export("processed_orders"), kept, verify_exports)
    counts = {"processed_orders": kept}
    _mark(spark, layout, "transform", run, counts)
    return counts


def build_load_tables(processed: DataFrame) -> dict[str, DataFrame]:
    """The 15 reporting tables over one processed table.

    All but the staging projection come from one shared grouping-sets
    aggregate, so the processed table is scanned once for them.
    """
    tables = marts.reporting_tables(processed)
    tables["stg_orders"] = marts.stg_orders(processed)
    return {name: tables[name] for name in LOAD_TABLES}


def run_load(spark: SparkSession, layout: Layout, parallel: int = LOAD_PARALLELISM,
             verify_exports: bool = False) -> dict[str, int]:
    """Build, store and export the 15 reporting tables from the stored processed table.

    The tables are independent, so their jobs are submitted from a few
    threads at once; Spark runs their tasks side by side instead of leaving
    cores idle while each small aggregate finishes.
    """
    run = _begin(spark, layout, "load")
    processed = read_table(spark, layout.table("processed_orders"))
    tables = build_load_tables(processed)

    def store(name: str) -> int:
        path = layout.table(name)
        df = tables[name]
        write_table(df if name in GROWING_TABLES else df.coalesce(1), path)
        stored = read_table(spark, path)
        return export_table(stored, layout.export(name), stored.count(), verify_exports)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = dict(zip(tables, pool.map(store, tables)))
    _mark(spark, layout, "load", run, counts)
    return counts


def _counts_frame(spark: SparkSession, layout: Layout) -> DataFrame:
    rows = [(name, table_row_count(spark, layout.table(name))) for name in ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, extract: DataFrame, layout: Layout,
                 verify_exports: bool = False) -> DataFrame:
    """Run extract, transform and load in order; a failing stage stops the run.

    Returns one row per stored table with its stored row count.
    """
    run_extract(spark, extract, layout)
    run_transform(spark, layout, verify_exports)
    run_load(spark, layout, verify_exports=verify_exports)
    return _counts_frame(spark, layout)


def resume(spark: SparkSession, extract: DataFrame, layout: Layout) -> DataFrame:
    """Finish a stopped refresh: rerun only the stages without a finished marker.

    A stage that stopped half way left no marker, and its half-written tables
    never committed; rerunning it replaces them.  Later stages always rerun
    after an earlier one does, since they read its output.
    """
    rerun = False
    for stage in STAGES:
        if rerun or not stage_finished(spark, layout, stage):
            rerun = True
            if stage == "extract":
                run_extract(spark, extract, layout)
            elif stage == "transform":
                run_transform(spark, layout)
            else:
                run_load(spark, layout)
    return _counts_frame(spark, layout)


def store_by_year(processed: DataFrame, path: str) -> DataFrame:
    """Store processed orders with one partition folder per year, replacing the old table.

    Later reads filtering on ``year`` list only the matching folders.  Each
    write task writes its own rows into the year folders it holds, so no
    shuffle funnels a whole year through one task.
    Returns (year, row_count) per stored partition.
    """
    spark = processed.sparkSession
    write_table(processed, path, partition_by=["year"])
    # The schema is given, so a table with no rows (no year folders) still reads.
    stored = read_table(spark, path, processed.schema)
    return (stored.groupBy("year").agg(F.count("*").alias("row_count"))
            .select(F.col("year").cast("int"), "row_count").orderBy("year"))


# Reference SQL (DuckDB dialect): the stored raw layer is the extract unchanged,
# and the year partitions hold the processed rows of each year.
RAW_ORDERS_SQL = "SELECT * FROM order_extract"


def _year_partitions_sql() -> str:
    return enrich.with_processed("SELECT year, count(*) AS row_count FROM processed GROUP BY year")


PROCESSED_YEAR_PARTITIONS_SQL = _year_partitions_sql()
