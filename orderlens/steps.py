"""Single steps of the order job, each runnable on its own over the whole input.

The composite jobs in :mod:`orderlens.jobs` chain these steps; here each one is
exposed by itself so a single rule, derived column, window or measure can be
inspected, reused or checked against its definition.  Every job takes a
SparkSession and the folder holding the input tables, like the jobs in
:mod:`orderlens.jobs`, and reads the full tables.

Each step reuses the operator that the composite jobs use, so a step and the
composite it belongs to can never disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.numeric import r1, r2
from orderlens.operators import cleaning, marts
from orderlens.operators.bi import BI_MEASURES_SQL
from orderlens.operators.cleaning import CLEAN_ORDERS_CTE
from orderlens.operators.enrich import enrich_orders, with_processed
from orderlens.operators.marts import (
    INT_ORDERS_BY_PRODUCT_SQL,
    MART_CATEGORY_SQL,
    MART_MONTHLY_TREND_SQL,
    MART_TOP_PRODUCTS_SQL,
)
from orderlens.operators.quality import PROCESSED_QUALITY_REPORT_SQL, RAW_QUALITY_REPORT_SQL
from orderlens.schema import PROCESSED_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS, STAGING_COLUMNS
from orderlens.sources import feed
from orderlens.session import fresh_path
from orderlens.sources.tables import read_extract, read_input, read_table, table_row_count, write_table

# ------------------------------------------------------------ sources and sinks


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the CSV feed: fields bound to columns by each file's
    header, missing-value tokens read as null, bad lines left out."""
    return feed.typed_rows(feed.parse_lines(read_input(spark, data_dir, "order_feed_lines")))


def stamp_lineage(rows: DataFrame, extracted_at: dt.datetime) -> DataFrame:
    """The 13 source columns followed by the raw layer's lineage columns.

    ``extracted_at`` is one value for the whole run, as for one extract file;
    it is an argument so that a rerun with the same value gives the same rows.
    """
    return rows.select(
        *SOURCE_COLUMNS,
        F.lit(extracted_at.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz").alias("_extracted_at"),
        F.col("file_name").alias("_source_file"),
        F.col("line_no").cast("long").alias("_line_no"),
    )


def lineage_stamp(spark: SparkSession, data_dir: str,
                  extracted_at: dt.datetime | None = None) -> DataFrame:
    """Feed rows stamped with the extraction time and their source file and line."""
    if extracted_at is None:
        extracted_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return stamp_lineage(csv_scan(spark, data_dir), extracted_at)


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store processed orders as a layer and read the whole layer back.

    Types survive the round trip (the order date stays a date), so readers of a
    stored layer need no re-parsing.
    """
    path = fresh_path(spark, "processed_orders")
    write_table(jobs.enrich_orders(spark, data_dir), path)
    return read_table(spark, path).select(*PROCESSED_COLUMNS)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one stored table twice with the raw extract; what a reader sees
    afterwards is one full copy, so a rerun never duplicates rows."""
    path = fresh_path(spark, "raw_orders")
    extract = read_extract(spark, data_dir).select(*RAW_COLUMNS)
    write_table(extract, path)
    first = table_row_count(spark, path)
    write_table(extract, path)
    if table_row_count(spark, path) != first:
        raise RuntimeError(f"replacing {path} changed its row count")
    return read_table(spark, path)


# ------------------------------------------------------------- cleaning rules

def _firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nan_to_null(cleaning.dedup_keep_first(read_extract(spark, data_dir).select(*RAW_COLUMNS)))


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows per order that have a date, category, price, revenue and quantity."""
    return _firsts(spark, data_dir).where(~cleaning.missing_critical())


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that also have a price, revenue and quantity above zero."""
    return drop_null_critical(spark, data_dir).where(~cleaning.not_positive())


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that also have a discount in [0, 100] and a rating in [0, 5]."""
    return filter_positive(spark, data_dir).where(~cleaning.out_of_range())


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id and the stripped category, region and payment method of every first row.

    Stripping removes Unicode whitespace (tabs, no-break and ideographic
    spaces included) at both ends and keeps the case.
    """
    stripped = cleaning.strip_dimensions(_firsts(spark, data_dir))
    return stripped.select("order_id", "product_category", "customer_region", "payment_method")


_FIRSTS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM firsts"
_NOT_NULL = ("order_date IS NOT NULL AND product_category IS NOT NULL AND price IS NOT NULL "
             "AND total_revenue IS NOT NULL AND quantity_sold IS NOT NULL")
_POSITIVE = "price > 0 AND total_revenue > 0 AND quantity_sold > 0"
_IN_RANGE = "coalesce(discount_percent BETWEEN 0 AND 100 AND rating BETWEEN 0 AND 5, false)"

DROP_NULL_CRITICAL_SQL = f"SELECT * FROM ({_FIRSTS_SQL}) WHERE {_NOT_NULL}"
FILTER_POSITIVE_SQL = f"SELECT * FROM ({_FIRSTS_SQL}) WHERE {_NOT_NULL} AND {_POSITIVE}"
FILTER_RANGE_SQL = f"SELECT * FROM ({_FIRSTS_SQL}) WHERE {_NOT_NULL} AND {_POSITIVE} AND {_IN_RANGE}"


def _strip_sql() -> str:
    from orderlens.functions.text import UNICODE_WHITESPACE

    ws = "'" + UNICODE_WHITESPACE.replace("'", "''") + "'"
    return (f"SELECT order_id, trim(product_category, {ws}) AS product_category, "
            f"trim(customer_region, {ws}) AS customer_region, "
            f"trim(payment_method, {ws}) AS payment_method FROM ({_FIRSTS_SQL})")


STRIP_STRINGS_SQL = _strip_sql()


# --------------------------------------------------- derived order columns

def _derived(*columns: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        if {"price_segment", "is_top_revenue"} & {*columns}:
            return jobs.enrich_orders(spark, data_dir).select("order_id", *columns)
        return enrich_orders(jobs.clean_orders(spark, data_dir)).select("order_id", *columns)
    return job


parse_order_date = _derived("order_date")
parse_order_date.__doc__ = "The order date parsed from its yyyy-MM-dd text."
year_month = _derived("year", "month")
year_month.__doc__ = "Calendar year and month number of each order."
month_name = _derived("month_name")
month_name.__doc__ = "Full English month name of each order."
quarter_label = _derived("quarter")
quarter_label.__doc__ = "Quarter of each order as Q1 to Q4."
iso_week = _derived("week")
iso_week.__doc__ = "ISO week number of each order date."
day_of_week = _derived("day_of_week")
day_of_week.__doc__ = "Full English weekday name of each order date."
is_weekend = _derived("is_weekend")
is_weekend.__doc__ = "Whether each order was placed on a Saturday or Sunday."
revenue_per_unit = _derived("total_revenue", "quantity_sold", "revenue_per_unit")
revenue_per_unit.__doc__ = "Revenue over quantity, rounded half-even to 2 places."
discount_amount = _derived("price", "discount_percent", "discount_amount")
discount_amount.__doc__ = "Discount per unit in dollars, rounded half-even to 2 places."
has_discount = _derived("discount_percent", "has_discount")
has_discount.__doc__ = "Whether each order has a discount above zero."
effective_margin = _derived("discount_percent", "effective_margin")
effective_margin.__doc__ = "Fraction of list price retained after the discount, 4 places."
price_coherent = _derived("price", "discount_percent", "discounted_price", "price_coherent")
price_coherent.__doc__ = "Whether the recomputed unit price is within 5 cents of the delivered one."
price_segment = _derived("price", "price_segment")
price_segment.__doc__ = "Global price quintile segment of each order."
discount_segment = _derived("discount_percent", "discount_segment")
discount_segment.__doc__ = "Right-closed discount band of each order."
rating_segment = _derived("rating", "rating_segment")
rating_segment.__doc__ = "Rating band of each order, the lowest band closed at 0."
volume_segment = _derived("quantity_sold", "volume_segment")
volume_segment.__doc__ = "Quantity band of each order; above 100 units has no band."
is_top_revenue = _derived("total_revenue", "is_top_revenue")
is_top_revenue.__doc__ = "Whether revenue is at or above the global 80th percentile."
is_high_rating = _derived("rating", "is_high_rating")
is_high_rating.__doc__ = "Whether the rating is 4.0 or more."


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per unit of each order beside its half-even roundings
    to 2 and 1 places, the rounding every metric uses."""
    per_unit = F.try_divide(F.col("total_revenue"), F.col("quantity_sold"))
    return jobs.clean_orders(spark, data_dir).select(
        "order_id", per_unit.alias("per_unit"), r2(per_unit).alias("per_unit_r2"),
        r1(per_unit).alias("per_unit_r1"))


def _projection_sql(*columns: str) -> str:
    return with_processed(f"SELECT order_id, {', '.join(columns)} FROM processed")


PARSE_ORDER_DATE_SQL = _projection_sql("order_date")
YEAR_MONTH_SQL = _projection_sql("year", "month")
MONTH_NAME_SQL = _projection_sql("month_name")
QUARTER_LABEL_SQL = _projection_sql("quarter")
ISO_WEEK_SQL = _projection_sql("week")
DAY_OF_WEEK_SQL = _projection_sql("day_of_week")
IS_WEEKEND_SQL = _projection_sql("is_weekend")
REVENUE_PER_UNIT_SQL = _projection_sql("total_revenue", "quantity_sold", "revenue_per_unit")
DISCOUNT_AMOUNT_SQL = _projection_sql("price", "discount_percent", "discount_amount")
HAS_DISCOUNT_SQL = _projection_sql("discount_percent", "has_discount")
EFFECTIVE_MARGIN_SQL = _projection_sql("discount_percent", "effective_margin")
PRICE_COHERENT_SQL = _projection_sql("price", "discount_percent", "discounted_price", "price_coherent")
PRICE_SEGMENT_SQL = _projection_sql("price", "price_segment")
DISCOUNT_SEGMENT_SQL = _projection_sql("discount_percent", "discount_segment")
RATING_SEGMENT_SQL = _projection_sql("rating", "rating_segment")
VOLUME_SEGMENT_SQL = _projection_sql("quantity_sold", "volume_segment")
IS_TOP_REVENUE_SQL = _projection_sql("total_revenue", "is_top_revenue")
IS_HIGH_RATING_SQL = _projection_sql("rating", "is_high_rating")
ROUND_HALF_EVEN_SQL = with_processed("""
SELECT order_id, total_revenue / quantity_sold AS per_unit,
       round_even(total_revenue / quantity_sold * 100, 0) / 100 + 0.0 AS per_unit_r2,
       round_even(total_revenue / quantity_sold * 10, 0) / 10 + 0.0 AS per_unit_r1
FROM clean""")


# ------------------------------------------------------------------ windows

def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with its running total over all months, not reset each year."""
    return jobs.mart_monthly_trend(spark, data_dir).select(
        "year", "month", "total_revenue", "revenue_cumsum")


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with its percent change from the previous month row."""
    return jobs.mart_monthly_trend(spark, data_dir).select(
        "year", "month", "total_revenue", "mom_growth_pct")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percent of all revenue."""
    return jobs.mart_category(spark, data_dir).select(
        "product_category", "total_revenue", "revenue_share_pct")


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1 to n of the top products; ties get different ranks."""
    return jobs.mart_top_products(spark, data_dir).select(
        "product_id", "product_category", "total_revenue", "rank")


RUNNING_TOTAL_SQL = f"SELECT year, month, total_revenue, revenue_cumsum FROM ({MART_MONTHLY_TREND_SQL})"
PERIOD_GROWTH_SQL = f"SELECT year, month, total_revenue, mom_growth_pct FROM ({MART_MONTHLY_TREND_SQL})"
SHARE_OF_TOTAL_SQL = (f"SELECT product_category, total_revenue, revenue_share_pct "
                      f"FROM ({MART_CATEGORY_SQL})")
ORDINAL_RANK_SQL = (f"SELECT product_id, product_category, total_revenue, rank "
                    f"FROM ({MART_TOP_PRODUCTS_SQL})")


# ---------------------------------------------------------- sorts and top-k

def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged orders in one total order: by order date, then order id.

    A range-partitioned distributed sort; no task holds more than its range.
    """
    return jobs.stg_orders(spark, data_dir).orderBy("order_date", F.asc_nulls_first("order_id"))


def top_k(spark: SparkSession, data_dir: str, k: int = marts.TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the most rounded revenue; ties broken by product and category."""
    by_product = jobs.int_orders_by_product(spark, data_dir)
    return by_product.orderBy(F.desc("total_revenue"), "product_id", "product_category").limit(k)


def _top_k_sql(k: int) -> str:
    return (f"SELECT * FROM ({INT_ORDERS_BY_PRODUCT_SQL}) "
            f"ORDER BY total_revenue DESC, product_id, product_category LIMIT {k}")


ORDERED_OUTPUT_SQL = with_processed(
    f"SELECT {', '.join(STAGING_COLUMNS)} FROM processed ORDER BY order_date, order_id NULLS FIRST")
TOP_K_SQL = _top_k_sql(marts.TOP_PRODUCTS)


# ------------------------------------------------------------ data quality

def dq_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """(layer, row_count, column_count) of the raw extract and of processed orders."""
    raw = read_extract(spark, data_dir).select(*RAW_COLUMNS)
    processed = jobs.enrich_orders(spark, data_dir)
    return (raw.agg(F.lit("raw_orders").alias("layer"), F.count("*").alias("row_count"),
                    F.lit(len(raw.columns)).cast("long").alias("column_count"))
            .unionByName(processed.agg(F.lit("processed_orders").alias("layer"),
                                       F.count("*").alias("row_count"),
                                       F.lit(len(processed.columns)).cast("long").alias("column_count"))))


def _raw_metrics(*metrics: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return jobs.raw_quality_report(spark, data_dir).where(F.col("metric").isin(*metrics))
    return job


def _processed_sections(*sections: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return jobs.processed_quality_report(spark, data_dir).where(F.col("section").isin(*sections))
    return job


dq_null_profile = _raw_metrics("null_count", "null_pct")
dq_null_profile.__doc__ = "Null count and percent of each raw column that has nulls (NaN counts as null)."
dq_duplicate_keys = _raw_metrics("duplicate_ids")
dq_duplicate_keys.__doc__ = "Raw rows beyond the first of each order id; null ids count as one id."
dq_rule_violations = _raw_metrics("negative_price", "negative_revenue", "bad_rating", "bad_discount")
dq_rule_violations.__doc__ = "Raw rows with a negative price or revenue, or a rating or discount out of range."
dq_critical_nulls = _processed_sections("critical_nulls")
dq_critical_nulls.__doc__ = "Null count and pass or fail of each critical processed column."
dq_distribution = _processed_sections("distribution_count", "distribution_pct")
dq_distribution.__doc__ = "Count and percent of processed orders by category and by region."
dq_key_stats = _processed_sections("stats")
dq_key_stats.__doc__ = "Revenue, means, distinct products and date span of processed orders."


def _metrics_sql(*metrics: str) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"SELECT * FROM ({RAW_QUALITY_REPORT_SQL}) WHERE metric IN ({names})"


def _sections_sql(*sections: str) -> str:
    names = ", ".join(f"'{s}'" for s in sections)
    return f"SELECT * FROM ({PROCESSED_QUALITY_REPORT_SQL}) WHERE section IN ({names})"


DQ_SHAPE_SQL = with_processed(f"""
SELECT 'raw_orders' AS layer, count(*) AS row_count, CAST({len(RAW_COLUMNS)} AS BIGINT) AS column_count
FROM order_extract
UNION ALL
SELECT 'processed_orders', count(*), CAST({len(PROCESSED_COLUMNS)} AS BIGINT) FROM processed""")
DQ_NULL_PROFILE_SQL = _metrics_sql("null_count", "null_pct")
DQ_DUPLICATE_KEYS_SQL = _metrics_sql("duplicate_ids")
DQ_RULE_VIOLATIONS_SQL = _metrics_sql("negative_price", "negative_revenue", "bad_rating", "bad_discount")
DQ_CRITICAL_NULLS_SQL = _sections_sql("critical_nulls")
DQ_DISTRIBUTION_SQL = _sections_sql("distribution_count", "distribution_pct")
DQ_KEY_STATS_SQL = _sections_sql("stats")


# ----------------------------------------------------- dashboard measures

def _measure(column: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return jobs.bi_measures(spark, data_dir).select("selection_id", column)
    return job


bi_total_revenue = _measure("total_revenue")
bi_total_revenue.__doc__ = "Sum of revenue for all orders and for each saved selection."
bi_total_orders = _measure("total_orders")
bi_total_orders.__doc__ = "Order count for all orders and for each saved selection."
bi_total_units = _measure("total_units")
bi_total_units.__doc__ = "Units sold for all orders and for each saved selection."
bi_avg_order_value = _measure("avg_order_value")
bi_avg_order_value.__doc__ = "Mean revenue per order; blank when a selection keeps no order."
bi_avg_rating = _measure("avg_rating")
bi_avg_rating.__doc__ = "Mean rating; blank when a selection keeps no order."
bi_avg_discount = _measure("avg_discount")
bi_avg_discount.__doc__ = "Mean discount percent; blank when a selection keeps no order."
bi_pct_discounted = _measure("pct_discounted")
bi_pct_discounted.__doc__ = "Percent of orders with a discount."
bi_revenue_lost = _measure("revenue_lost")
bi_revenue_lost.__doc__ = "Sum over orders of the rounded unit discount times quantity."
bi_pct_high_rating = _measure("pct_high_rating")
bi_pct_high_rating.__doc__ = "Percent of orders rated 4.0 or more."


def _measure_sql(column: str) -> str:
    return f"SELECT selection_id, {column} FROM ({BI_MEASURES_SQL})"


BI_TOTAL_REVENUE_SQL = _measure_sql("total_revenue")
BI_TOTAL_ORDERS_SQL = _measure_sql("total_orders")
BI_TOTAL_UNITS_SQL = _measure_sql("total_units")
BI_AVG_ORDER_VALUE_SQL = _measure_sql("avg_order_value")
BI_AVG_RATING_SQL = _measure_sql("avg_rating")
BI_AVG_DISCOUNT_SQL = _measure_sql("avg_discount")
BI_PCT_DISCOUNTED_SQL = _measure_sql("pct_discounted")
BI_REVENUE_LOST_SQL = _measure_sql("revenue_lost")
BI_PCT_HIGH_RATING_SQL = _measure_sql("pct_high_rating")
