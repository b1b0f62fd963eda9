"""Staging, intermediate and mart tables built from processed orders.

Every mart is a grouped aggregate: Spark computes partial sums on each map
task and shuffles only one row per group and task, so the fact rows never
move.  Sums are exact decimals and measures are rounded half-even to 2
places.  Rows with a null group key are dropped, as the reporting layer
expects.  The windows over marts (running totals, growth, shares, ranks) run
over at most one row per day, month or group, never over fact rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import mean_r2, r2, rounded_mean_sql, rounded_ratio, sum_r2
from orderlens.operators.enrich import with_processed
from orderlens.schema import STAGING_COLUMNS
from orderlens.session import materialize

TOP_PRODUCTS = 100


def _measures() -> dict[str, Column]:
    """The shared mart measures, by output name."""
    return {
        "total_revenue": sum_r2("total_revenue"),
        "total_units": F.sum("quantity_sold").cast("long"),
        "nb_orders": F.count("order_id"),
        "avg_price": mean_r2("price"),
        "avg_discount": mean_r2("discount_percent"),
        "avg_rating": mean_r2("rating"),
        "avg_review_count": mean_r2("review_count", integral=True),
        "avg_order_val": mean_r2("total_revenue"),
        "avg_quantity": mean_r2("quantity_sold", integral=True),
    }


def grouped_measures(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Group by ``keys`` (null keys dropped) and compute the named measures."""
    m = _measures()
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[m[name].alias(name) for name in measures])


def running_total(c: str, order: list[str]) -> Column:
    """Running sum of an already rounded column in ``order``, rounded to 2 places.

    The window has no partition: it is only applied to marts with one row per
    day or month.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.bround(F.sum(F.col(c).cast("decimal(18,2)")).over(w), 2).cast("double")


def growth_pct(c: str, order: list[str]) -> Column:
    """Percent change from the previous row, 2 places; null first or after a zero."""
    prev = F.lag(c).over(Window.orderBy(*order))
    return r2((F.try_divide(F.col(c), F.when(prev != 0, prev)) - F.lit(1)) * F.lit(100))


def share_pct(c: str, places: int = 2) -> Column:
    """Each row's percent of the column total over all rows of a small mart."""
    total = F.sum(F.col(c).cast("decimal(18,2)")).over(Window.partitionBy()).cast("double")
    share = F.try_divide(F.col(c), total) * F.lit(100)
    return r2(share) if places == 2 else F.rint(share * 10.0) / 10.0 + F.lit(0.0)


# ---------------------------------------------------------------- staging

def stg_orders(processed: DataFrame) -> DataFrame:
    """The reporting projection: 30 columns in a fixed order."""
    return processed.select(*STAGING_COLUMNS)


# ------------------------------------------------- keys, measures, finishing
#
# Each reporting table is a grouping of processed orders (its keys and
# measures) followed by a small finishing step over the grouped rows.  The
# grouping is either a plain groupBy (one table) or one grouping set of a
# shared aggregate (all tables at once, see ``reporting_tables``).

SPECS: dict[str, tuple[list[str], list[str]]] = {
    "int_orders_by_product": (["product_id", "product_category"],
                              ["total_revenue", "total_units", "nb_orders", "avg_price",
                               "avg_discount", "avg_rating", "avg_review_count"]),
    "int_daily_sales": (["order_date"],
                        ["nb_orders", "total_revenue", "total_units", "avg_price", "avg_discount",
                         "avg_rating"]),
    "mart_category": (["product_category"],
                      ["total_revenue", "total_units", "nb_orders", "avg_price", "avg_discount",
                       "avg_rating", "avg_review_count"]),
    "mart_region": (["customer_region"],
                    ["total_revenue", "total_units", "nb_orders", "avg_price", "avg_discount",
                     "avg_rating"]),
    "mart_payment": (["payment_method"],
                     ["total_revenue", "nb_orders", "total_units", "avg_order_val"]),
    "mart_monthly_trend": (["year", "month", "month_name", "quarter"],
                           ["total_revenue", "nb_orders", "total_units", "avg_price",
                            "avg_discount", "avg_rating"]),
    "mart_quarterly": (["year", "quarter"],
                       ["total_revenue", "nb_orders", "total_units", "avg_rating"]),
    "mart_category_region": (["product_category", "customer_region"],
                             ["total_revenue", "nb_orders", "avg_rating"]),
    "mart_discount_analysis": (["discount_segment"],
                               ["total_revenue", "nb_orders", "avg_rating", "avg_quantity",
                                "total_units"]),
    "mart_rating_analysis": (["rating_segment"],
                             ["total_revenue", "nb_orders", "avg_review_count", "avg_price",
                              "avg_discount"]),
    "mart_price_segment": (["price_segment"],
                           ["total_revenue", "nb_orders", "avg_rating", "avg_discount",
                            "total_units"]),
    "mart_category_monthly": (["product_category", "year", "month", "month_name"],
                              ["total_revenue", "nb_orders"]),
}


def _finish(name: str, grouped: DataFrame) -> DataFrame:
    """Windows and ordering applied to a table's grouped rows."""
    if name == "int_daily_sales":
        return (grouped.withColumn("revenue_cumsum", running_total("total_revenue", ["order_date"]))
                .orderBy("order_date"))
    if name in ("mart_category", "mart_region", "mart_payment"):
        key = SPECS[name][0][0]
        return (grouped.withColumn("revenue_share_pct", share_pct("total_revenue"))
                .orderBy(F.desc("total_revenue"), key))
    if name == "mart_monthly_trend":
        return (grouped.withColumn("revenue_cumsum", running_total("total_revenue", ["year", "month"]))
                .withColumn("mom_growth_pct", growth_pct("total_revenue", ["year", "month"]))
                .orderBy("year", "month"))
    if name == "mart_quarterly":
        return (grouped.withColumn("qoq_growth_pct", growth_pct("total_revenue", ["year", "quarter"]))
                .orderBy("year", "quarter"))
    if name == "mart_category_region":
        return grouped.orderBy(F.desc("total_revenue"), "product_category", "customer_region")
    return grouped.orderBy(*SPECS[name][0])


def _table(name: str, processed: DataFrame) -> DataFrame:
    keys, measures = SPECS[name]
    return _finish(name, grouped_measures(processed, keys, measures))


# ----------------------------------------------------------- intermediate

def int_orders_by_product(processed: DataFrame) -> DataFrame:
    """Per observed (product_id, product_category): revenue, units, orders, means."""
    return _table("int_orders_by_product", processed)


def int_daily_sales(processed: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, units, means and the running revenue total."""
    return _table("int_daily_sales", processed)


# ------------------------------------------------------------------ marts

def mart_kpis(processed: DataFrame) -> DataFrame:
    """One row of headline KPIs over all processed orders, null keys included.

    Totals over no orders are 0; means and the maximum are then null.
    """
    return processed.agg(
        F.coalesce(sum_r2("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("long").alias("total_units_sold"),
        mean_r2("total_revenue").alias("avg_order_value"),
        mean_r2("price").alias("avg_price"),
        mean_r2("discount_percent").alias("avg_discount_pct"),
        mean_r2("rating").alias("avg_rating"),
        rounded_ratio(F.count_if(F.col("has_discount")) * 100, F.count("*"), 2).alias("pct_orders_discounted"),
        F.bround(F.max(F.col("total_revenue").cast("decimal(18,4)")), 2).cast("double")
        .alias("max_order_revenue"),
        F.countDistinct("product_id").alias("unique_products"),
        F.countDistinct("product_category").alias("unique_categories"),
    )


def mart_category(processed: DataFrame) -> DataFrame:
    return _table("mart_category", processed)


def mart_region(processed: DataFrame) -> DataFrame:
    return _table("mart_region", processed)


def mart_payment(processed: DataFrame) -> DataFrame:
    return _table("mart_payment", processed)


def mart_monthly_trend(processed: DataFrame) -> DataFrame:
    return _table("mart_monthly_trend", processed)


def mart_quarterly(processed: DataFrame) -> DataFrame:
    return _table("mart_quarterly", processed)


def mart_category_region(processed: DataFrame) -> DataFrame:
    return _table("mart_category_region", processed)


def mart_discount_analysis(processed: DataFrame) -> DataFrame:
    return _table("mart_discount_analysis", processed)


def mart_rating_analysis(processed: DataFrame) -> DataFrame:
    return _table("mart_rating_analysis", processed)


def mart_price_segment(processed: DataFrame) -> DataFrame:
    return _table("mart_price_segment", processed)


def mart_category_monthly(processed: DataFrame) -> DataFrame:
    return _table("mart_category_monthly", processed)


def mart_top_products(by_product: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the most revenue, from ``int_orders_by_product``.

    ``orderBy().limit()`` plans as a top-k on every partition followed by one
    merge of at most ``k`` rows per task; the rank window then sees ``k`` rows.
    """
    order = [F.desc("total_revenue"), F.asc("product_id"), F.asc("product_category")]
    top = by_product.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("product_id", "product_category", "total_revenue", "nb_orders", "total_units",
                    "avg_price", "avg_rating", "avg_review_count", "avg_discount", "rank"))


MART_BUILDERS = {
    "mart_kpis": mart_kpis,
    "mart_category": mart_category,
    "mart_region": mart_region,
    "mart_payment": mart_payment,
    "mart_monthly_trend": mart_monthly_trend,
    "mart_quarterly": mart_quarterly,
    "mart_category_region": mart_category_region,
    "mart_discount_analysis": mart_discount_analysis,
    "mart_rating_analysis": mart_rating_analysis,
    "mart_price_segment": mart_price_segment,
    "mart_category_monthly": mart_category_monthly,
}


# ------------------------------------------------ all tables in one pass

def _statistics() -> list[Column]:
    """Exact sums, counts and a max from which every mart measure follows."""
    def dsum(c: str) -> Column:
        return F.sum(F.col(c).cast("decimal(18,4)"))

    return [
        dsum("total_revenue").alias("_rev"), F.count("total_revenue").alias("_rev_n"),
        F.max(F.col("total_revenue").cast("decimal(18,4)")).alias("_rev_max"),
        F.sum("quantity_sold").alias("_units"), F.count("quantity_sold").alias("_units_n"),
        F.count("order_id").alias("_orders"), F.count("*").alias("_rows"),
        dsum("price").alias("_price"), F.count("price").alias("_price_n"),
        dsum("discount_percent").alias("_disc"), F.count("discount_percent").alias("_disc_n"),
        dsum("rating").alias("_rating"), F.count("rating").alias("_rating_n"),
        F.sum("review_count").alias("_reviews"), F.count("review_count").alias("_reviews_n"),
        F.count_if(F.col("has_discount")).alias("_discounted"),
    ]


def _from_statistics() -> dict[str, Column]:
    def mean(s: str, n: str) -> Column:
        return rounded_ratio(F.col(s), F.col(n), 2)

    return {
        "total_revenue": F.bround("_rev", 2).cast("double"),
        "total_units": F.col("_units").cast("long"),
        "nb_orders": F.col("_orders"),
        "avg_price": mean("_price", "_price_n"),
        "avg_discount": mean("_disc", "_disc_n"),
        "avg_rating": mean("_rating", "_rating_n"),
        "avg_review_count": mean("_reviews", "_reviews_n"),
        "avg_order_val": mean("_rev", "_rev_n"),
        "avg_quantity": mean("_units", "_units_n"),
    }


PARENTS = [
    ["discount_segment", "rating_segment", "price_segment"],
    ["product_category", "customer_region", "payment_method"],
    ["product_category", "order_date", "year", "month", "month_name", "quarter"],
    ["product_id", "product_category"],
]
"""Groupings that are summed from the orders, those with the fewest groups first.  Every
reporting table groups by a part of one of them and is summed from its rows."""


def parent_statistics(processed: DataFrame) -> list[DataFrame]:
    """Statistics of the orders for each of :data:`PARENTS`, from one stored aggregate.

    Spark expands an order once per parent, not once per reporting table.
    """
    keys = list(dict.fromkeys(k for parent in PARENTS for k in parent))
    stats = materialize(processed.groupingSets(PARENTS, *keys).agg(*_statistics(), F.grouping_id().alias("_gid")))
    return [stats.where(F.col("_gid") == sum(1 << i for i, k in enumerate(reversed(keys)) if k not in parent))
            .drop("_gid", *[k for k in keys if k not in parent]) for parent in PARENTS]


def _summed_up(parent: DataFrame, keys: list[str]) -> DataFrame:
    """Statistics by some of a parent's keys; counts and exact sums add up, rounding comes after."""
    for k in keys:
        parent = parent.where(F.col(k).isNotNull())
    return parent.groupBy(*keys).agg(*[(F.max(c) if c == "_rev_max" else F.sum(c)).alias(c)
                                       for c in parent.columns if c.startswith("_")])


def reporting_tables(processed: DataFrame) -> dict[str, DataFrame]:
    """Every intermediate table and mart (not the staging table), summed up from a few parents."""
    parents = parent_statistics(processed)
    measure = _from_statistics()

    def grouped(name: str) -> DataFrame:
        keys, measures = SPECS[name]
        parent = next(p for p, own in zip(parents, PARENTS) if set(keys) <= set(own))
        return _summed_up(parent, keys).select(*keys, *[measure[m].alias(m) for m in measures])

    tables = {name: _finish(name, grouped(name)) for name in SPECS}
    tables["mart_top_products"] = mart_top_products(grouped("int_orders_by_product"))
    products, categories = parents[-1].agg(F.count_distinct("product_id"), F.count_distinct("product_category")).first()
    # Sums without keys give one row also over no orders.
    tables["mart_kpis"] = _summed_up(parents[0], []).select(
        F.coalesce(measure["total_revenue"], F.lit(0.0)).alias("total_revenue"),
        F.coalesce("_rows", F.lit(0)).alias("total_orders"),
        F.coalesce(measure["total_units"], F.lit(0)).cast("long").alias("total_units_sold"),
        measure["avg_order_val"].alias("avg_order_value"),
        measure["avg_price"].alias("avg_price"),
        measure["avg_discount"].alias("avg_discount_pct"),
        measure["avg_rating"].alias("avg_rating"),
        rounded_ratio(F.col("_discounted") * 100, F.col("_rows"), 2).alias("pct_orders_discounted"),
        F.bround("_rev_max", 2).cast("double").alias("max_order_revenue"),
        F.lit(products).cast("long").alias("unique_products"),
        F.lit(categories).cast("long").alias("unique_categories"))
    return tables


def mart_reconciliation(processed: DataFrame) -> DataFrame:
    """Checks that marts add up to the headline KPIs.

    Each check is one row: name, expected, actual, passed.  Expected values
    come from ``mart_kpis``; actual values add up the marts plus the orders
    each mart leaves out (null region, null payment, null id).  Every input
    is a small mart or a one-row aggregate.
    """
    spark = processed.sparkSession
    kpi = mart_kpis(processed).first()

    def total(df: DataFrame, c: str = "total_revenue") -> Decimal:
        v = df.agg(F.sum(F.col(c).cast("decimal(38,4)")).alias("s")).first()["s"]
        return Decimal(0) if v is None else Decimal(v)

    def revenue_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("total_revenue").cast("decimal(18,4)")))

    left_out = processed.agg(
        revenue_where(F.col("customer_region").isNull()).alias("region"),
        revenue_where(F.col("payment_method").isNull()).alias("payment"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
    ).first()
    daily = int_daily_sales(processed)
    last = daily.orderBy(F.desc("order_date")).select("revenue_cumsum").first()
    revenue = Decimal(repr(kpi["total_revenue"] or 0.0))
    orders = Decimal(kpi["total_orders"])
    region_out = Decimal(left_out["region"] or 0)
    payment_out = Decimal(left_out["payment"] or 0)
    checks = [
        ("category_revenue", revenue, total(mart_category(processed))),
        ("region_revenue", revenue, total(mart_region(processed)) + region_out),
        ("payment_revenue", revenue, total(mart_payment(processed)) + payment_out),
        ("monthly_revenue", revenue, total(mart_monthly_trend(processed))),
        ("daily_cumsum_last", revenue,
         Decimal(repr(last["revenue_cumsum"])) if last else Decimal(0)),
        ("order_count", orders, total(daily, "nb_orders") + Decimal(left_out["null_ids"])),
    ]
    rows = [(n, float(e), float(a), e == a) for n, e, a in checks]
    return spark.createDataFrame(rows, "name string, expected double, actual double, passed boolean")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the staging, intermediate and mart
# tables, over the ``processed`` CTE of processed orders.

def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def _sum2(c: str) -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(18,4))), 2) AS DOUBLE)"


_SQL_MEASURES = {
    "total_revenue": _sum2("total_revenue"),
    "total_units": "CAST(sum(quantity_sold) AS BIGINT)",
    "nb_orders": "count(order_id)",
    "avg_price": rounded_mean_sql("price"),
    "avg_discount": rounded_mean_sql("discount_percent"),
    "avg_rating": rounded_mean_sql("rating"),
    "avg_review_count": rounded_mean_sql("review_count"),
    "avg_order_val": rounded_mean_sql("total_revenue"),
    "avg_quantity": rounded_mean_sql("quantity_sold"),
}


def _grouped_sql(keys: list[str], measures: list[str]) -> str:
    ms = ",\n       ".join(f"{_SQL_MEASURES[m]} AS {m}" for m in measures)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"SELECT {', '.join(keys)},\n       {ms}\nFROM processed WHERE {nn}\nGROUP BY ALL"


_SHARE = _r2("total_revenue / CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) OVER () AS DOUBLE) * 100")


def _growth(order: str) -> str:
    prev = f"lag(total_revenue) OVER (ORDER BY {order})"
    return _r2(f"(total_revenue / (CASE WHEN {prev} <> 0 THEN {prev} END) - 1) * 100")


def _cumsum(order: str) -> str:
    return (f"CAST(round(sum(CAST(total_revenue AS DECIMAL(18,2))) OVER (ORDER BY {order} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE)")


STG_ORDERS_SQL = with_processed(f"SELECT {', '.join(STAGING_COLUMNS)} FROM processed")

INT_ORDERS_BY_PRODUCT_SQL = with_processed(_grouped_sql(
    ["product_id", "product_category"],
    ["total_revenue", "total_units", "nb_orders", "avg_price", "avg_discount", "avg_rating",
     "avg_review_count"]))

INT_DAILY_SALES_SQL = with_processed(f"""
SELECT *, {_cumsum("order_date")} AS revenue_cumsum FROM (
{_grouped_sql(["order_date"], ["nb_orders", "total_revenue", "total_units", "avg_price",
                                "avg_discount", "avg_rating"])}) d
""")

MART_KPIS_SQL = with_processed(f"""
SELECT coalesce({_sum2("total_revenue")}, 0.0) AS total_revenue,
       count(*) AS total_orders,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS total_units_sold,
       {rounded_mean_sql("total_revenue")} AS avg_order_value,
       {rounded_mean_sql("price")} AS avg_price,
       {rounded_mean_sql("discount_percent")} AS avg_discount_pct,
       {rounded_mean_sql("rating")} AS avg_rating,
       {rounded_mean_sql("(CASE WHEN has_discount THEN 100 ELSE 0 END)")} AS pct_orders_discounted,
       CAST(round(max(CAST(total_revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS max_order_revenue,
       count(DISTINCT product_id) AS unique_products,
       count(DISTINCT product_category) AS unique_categories
FROM processed
""")

MART_CATEGORY_SQL = with_processed(f"""
SELECT *, {_SHARE} AS revenue_share_pct FROM (
{_grouped_sql(["product_category"], ["total_revenue", "total_units", "nb_orders", "avg_price",
                                      "avg_discount", "avg_rating", "avg_review_count"])}) m
""")

MART_REGION_SQL = with_processed(f"""
SELECT *, {_SHARE} AS revenue_share_pct FROM (
{_grouped_sql(["customer_region"], ["total_revenue", "total_units", "nb_orders", "avg_price",
                                     "avg_discount", "avg_rating"])}) m
""")

MART_PAYMENT_SQL = with_processed(f"""
SELECT *, {_SHARE} AS revenue_share_pct FROM (
{_grouped_sql(["payment_method"], ["total_revenue", "nb_orders", "total_units",
                                    "avg_order_val"])}) m
""")

MART_MONTHLY_TREND_SQL = with_processed(f"""
SELECT *, {_cumsum("year, month")} AS revenue_cumsum,
       {_growth("year, month")} AS mom_growth_pct FROM (
{_grouped_sql(["year", "month", "month_name", "quarter"],
              ["total_revenue", "nb_orders", "total_units", "avg_price", "avg_discount",
               "avg_rating"])}) m
""")

MART_QUARTERLY_SQL = with_processed(f"""
SELECT *, {_growth("year, quarter")} AS qoq_growth_pct FROM (
{_grouped_sql(["year", "quarter"], ["total_revenue", "nb_orders", "total_units",
                                     "avg_rating"])}) m
""")

MART_CATEGORY_REGION_SQL = with_processed(_grouped_sql(
    ["product_category", "customer_region"], ["total_revenue", "nb_orders", "avg_rating"]))

MART_DISCOUNT_ANALYSIS_SQL = with_processed(_grouped_sql(
    ["discount_segment"], ["total_revenue", "nb_orders", "avg_rating", "avg_quantity",
                           "total_units"]))

MART_RATING_ANALYSIS_SQL = with_processed(_grouped_sql(
    ["rating_segment"], ["total_revenue", "nb_orders", "avg_review_count", "avg_price",
                         "avg_discount"]))

MART_PRICE_SEGMENT_SQL = with_processed(_grouped_sql(
    ["price_segment"], ["total_revenue", "nb_orders", "avg_rating", "avg_discount",
                        "total_units"]))

MART_CATEGORY_MONTHLY_SQL = with_processed(_grouped_sql(
    ["product_category", "year", "month", "month_name"], ["total_revenue", "nb_orders"]))

MART_TOP_PRODUCTS_SQL = with_processed(f"""
SELECT product_id, product_category, total_revenue, nb_orders, total_units, avg_price,
       avg_rating, avg_review_count, avg_discount,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id, product_category)
            AS INTEGER) AS rank
FROM ({_grouped_sql(["product_id", "product_category"],
                    ["total_revenue", "total_units", "nb_orders", "avg_price", "avg_discount",
                     "avg_rating", "avg_review_count"])}) p
ORDER BY total_revenue DESC, product_id, product_category
LIMIT 100
""")
