"""Data-quality reports and table checks.

Each report is a handful of counts.  They are gathered in as few aggregate
passes as possible (one pass for every null count and rule count) and then
reshaped into long rows; a failed check is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import mean_r2, r1, r2, rounded_mean, rounded_mean_sql, sum_r2
from orderlens.functions.text import strip_unicode
from orderlens.schema import CRITICAL_COLUMNS, DOUBLE_COLUMNS, PROCESSED_COLUMNS, RAW_COLUMNS

YEAR_BOUNDS = (2020, 2030)
DISTRIBUTION_COLUMNS = ["product_category", "customer_region"]
CRITICAL_CHECK_COLUMNS = CRITICAL_COLUMNS + ["rating"]


def _missing(c: str, doubles: list[str]) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if c in doubles else col.isNull()


def _ids(orders: DataFrame) -> DataFrame:
    """One row: the number of distinct order ids, all nulls counted as one.

    A distinct count beside other aggregates would make each task keep the buffers of all of
    them for every id; counted by itself it keeps the ids only.
    """
    return orders.select("order_id").distinct().agg(F.count("*").alias("ids"))


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """(metric, column_name, value): shape, null profile, duplicate ids, rule violations."""
    cols = RAW_COLUMNS
    price, revenue = F.col("price"), F.col("total_revenue")
    rating, discount = F.col("rating"), F.col("discount_percent")
    a = raw.select(*cols).agg(
        F.count("*").alias("rows"),
        *[F.count_if(_missing(c, DOUBLE_COLUMNS)).alias(f"n_{c}") for c in cols],
        F.count_if(price < 0).alias("negative_price"),
        F.count_if(revenue < 0).alias("negative_revenue"),
        F.count_if(~F.coalesce(F.nanvl(rating, F.lit(None).cast("double")).between(0, 5),
                               F.lit(False))).alias("bad_rating"),
        F.count_if(~F.coalesce(F.nanvl(discount, F.lit(None).cast("double")).between(0, 100),
                               F.lit(False))).alias("bad_discount"),
    ).crossJoin(_ids(raw))
    rows = F.col("rows").cast("double")

    def item(metric: str, column: str | None, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"),
                        F.lit(column).cast("string").alias("column_name"),
                        value.cast("double").alias("value"))

    items = [item("row_count", None, F.col("rows")),
             item("column_count", None, F.lit(len(cols)))]
    for c in cols:
        n = F.col(f"n_{c}")
        items.append(F.when(n > 0, item("null_count", c, n)))
        items.append(F.when(n > 0, item("null_pct", c, r2(F.try_divide(n.cast("double"), rows)
                                                           * F.lit(100.0)))))
    items += [item("duplicate_ids", None, F.col("rows") - F.col("ids"))]
    items += [item(m, None, F.col(m)) for m in
              ["negative_price", "negative_revenue", "bad_rating", "bad_discount"]]
    return (a.select(F.explode(F.array(*items)).alias("i"))
            .where(F.col("i").isNotNull()).select("i.*"))


def processed_quality_report(processed: DataFrame) -> DataFrame:
    """(section, name, label, value): shape, critical nulls, distributions, key statistics."""
    a = processed.agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in CRITICAL_CHECK_COLUMNS],
        sum_r2("total_revenue").alias("total_revenue"),
        mean_r2("total_revenue").alias("avg_revenue"),
        mean_r2("price").alias("avg_price"),
        mean_r2("rating").alias("avg_rating"),
        rounded_mean("discount_percent", 1).alias("avg_discount"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("last_date"),
    )

    def item(section: str, name: str, label: Column | None, value: Column | None) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(name).alias("name"),
                        (label if label is not None else F.lit(None)).cast("string").alias("label"),
                        (value if value is not None else F.lit(None)).cast("double").alias("value"))

    items = [item("shape", "row_count", None, F.col("rows")),
             item("shape", "column_count", None, F.lit(len(PROCESSED_COLUMNS)))]
    for c in CRITICAL_CHECK_COLUMNS:
        n = F.col(f"n_{c}")
        items.append(item("critical_nulls", c, F.when(n == 0, "pass").otherwise("fail"), n))
    for s in ["total_revenue", "avg_revenue", "avg_price", "avg_rating", "avg_discount",
              "distinct_products"]:
        items.append(item("stats", s, None, F.col(s)))
    items.append(item("stats", "first_date", F.col("first_date"), None))
    items.append(item("stats", "last_date", F.col("last_date"), None))
    head = a.select(F.explode(F.array(*items)).alias("i")).select("i.*")

    long = processed.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("name"), F.col(d).alias("label")) for d in DISTRIBUTION_COLUMNS
    ])).alias("d")).select("d.name", "d.label")
    counts = long.groupBy("name", "label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("name"))
    counts = counts.withColumn("pct", r1(F.col("n").cast("double") / total.cast("double")
                                         * F.lit(100.0))).where(F.col("label").isNotNull())
    dist = counts.select(F.explode(F.array(
        F.struct(F.lit("distribution_count").alias("section"), "name", "label",
                 F.col("n").cast("double").alias("value")),
        F.struct(F.lit("distribution_pct").alias("section"), "name", "label",
                 F.col("pct").alias("value")))).alias("i")).select("i.*")
    return head.unionByName(dist)


def dq_expectations(processed: DataFrame, accepted_regions: DataFrame) -> DataFrame:
    """(rule, failures, passed) for the table checks on processed orders.

    Orders are counted by region before the accepted regions are taken out.
    """
    outside = (processed.where("customer_region is not null").groupBy("customer_region").count()
               .join(accepted_regions, F.col("customer_region") == F.col("region_name"), "left_anti")
               .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failures")))
    lo, hi = YEAR_BOUNDS
    a = processed.agg(
        F.count("*").alias("rows"),
        F.count_if(F.coalesce(F.col("price") <= 0, F.lit(False))).alias("price_positive"),
        F.count_if(F.coalesce(F.col("total_revenue") <= 0, F.lit(False))).alias("revenue_positive"),
        F.count_if(~F.coalesce(F.col("discount_percent").between(0, 100), F.lit(False)))
        .alias("discount_range"),
        F.count_if(~F.coalesce(F.col("rating").between(0, 5), F.lit(False))).alias("rating_range"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in CRITICAL_COLUMNS])).alias("critical_not_null"),
        F.count_if(F.col("product_category") != strip_unicode("product_category")).alias("category_stripped"),
        F.count_if(~F.coalesce(F.col("year").between(lo, hi), F.lit(False))).alias("year_range"),
    ).crossJoin(_ids(processed)).withColumn("unique_order_id", F.col("rows") - F.col("ids"))
    rules = ["unique_order_id", "price_positive", "revenue_positive", "discount_range",
             "rating_range", "critical_not_null", "category_stripped", "year_range"]
    items = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failures"),
                      (F.col(r) == 0).alias("passed")) for r in rules]
    return (a.select(F.explode(F.array(*items)).alias("i")).select("i.*")
            .union(outside.select(F.lit("region_accepted"), "failures", F.col("failures") == 0)))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _nan_or_null(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLE_COLUMNS else f"{c} IS NULL"


RAW_QUALITY_REPORT_SQL = "WITH t AS (SELECT * FROM order_extract), n AS (SELECT count(*) AS rows FROM t)\n" + \
    "\nUNION ALL\n".join(
        ["SELECT 'row_count' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(rows AS DOUBLE) AS value FROM n",
         f"SELECT 'column_count', NULL, {len(RAW_COLUMNS)}.0"]
        + [f"SELECT 'null_count', '{c}', CAST(count_if({_nan_or_null(c)}) AS DOUBLE) FROM t "
           f"HAVING count_if({_nan_or_null(c)}) > 0" for c in RAW_COLUMNS]
        + [f"SELECT 'null_pct', '{c}', round_even(CAST(count_if({_nan_or_null(c)}) AS DOUBLE) / "
           f"count(*) * 100.0 * 100, 0) / 100 + 0.0 FROM t HAVING count_if({_nan_or_null(c)}) > 0"
           for c in RAW_COLUMNS]
        + ["SELECT 'duplicate_ids', NULL, CAST(count(*) - count(DISTINCT order_id) - "
           "max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE) FROM t",
           "SELECT 'negative_price', NULL, CAST(count_if(price < 0) AS DOUBLE) FROM t",
           "SELECT 'negative_revenue', NULL, CAST(count_if(total_revenue < 0) AS DOUBLE) FROM t",
           "SELECT 'bad_rating', NULL, CAST(count_if(NOT coalesce(NOT isnan(rating) AND rating "
           "BETWEEN 0 AND 5, false)) AS DOUBLE) FROM t",
           "SELECT 'bad_discount', NULL, CAST(count_if(NOT coalesce(NOT isnan(discount_percent) AND "
           "discount_percent BETWEEN 0 AND 100, false)) AS DOUBLE) FROM t"])


def _processed_quality_sql() -> str:
    from orderlens.operators.enrich import with_processed

    def r(expr: str, places: int) -> str:
        f = 10 ** places
        return f"round_even(({expr}) * {f}, 0) / {f} + 0.0"

    parts = [
        "SELECT 'shape' AS section, 'row_count' AS name, CAST(NULL AS VARCHAR) AS label, "
        "CAST(count(*) AS DOUBLE) AS value FROM processed",
        f"SELECT 'shape', 'column_count', NULL, {len(PROCESSED_COLUMNS)}.0",
    ]
    parts += [f"SELECT 'critical_nulls', '{c}', CASE WHEN count_if({c} IS NULL) = 0 THEN 'pass' "
              f"ELSE 'fail' END, CAST(count_if({c} IS NULL) AS DOUBLE) FROM processed"
              for c in CRITICAL_CHECK_COLUMNS]
    for d in DISTRIBUTION_COLUMNS:
        parts.append(f"SELECT 'distribution_count', '{d}', {d}, CAST(count(*) AS DOUBLE) FROM processed "
                     f"WHERE {d} IS NOT NULL GROUP BY {d}")
        parts.append(f"SELECT 'distribution_pct', '{d}', {d}, "
                     f"{r(f'CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM processed) * 100.0', 1)} "
                     f"FROM processed WHERE {d} IS NOT NULL GROUP BY {d}")
    parts += [
        "SELECT 'stats', 'total_revenue', NULL, CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2) "
        "AS DOUBLE) FROM processed",
        f"SELECT 'stats', 'avg_revenue', NULL, {rounded_mean_sql('total_revenue')} FROM processed",
        f"SELECT 'stats', 'avg_price', NULL, {rounded_mean_sql('price')} FROM processed",
        f"SELECT 'stats', 'avg_rating', NULL, {rounded_mean_sql('rating')} FROM processed",
        f"SELECT 'stats', 'avg_discount', NULL, {rounded_mean_sql('discount_percent', 1)} FROM processed",
        "SELECT 'stats', 'distinct_products', NULL, CAST(count(DISTINCT product_id) AS DOUBLE) FROM processed",
        "SELECT 'stats', 'first_date', strftime(min(order_date), '%Y-%m-%d'), NULL FROM processed",
        "SELECT 'stats', 'last_date', strftime(max(order_date), '%Y-%m-%d'), NULL FROM processed",
    ]
    return with_processed("\nUNION ALL\n".join(parts))


PROCESSED_QUALITY_REPORT_SQL = _processed_quality_sql()


def _dq_expectations_sql() -> str:
    from orderlens.operators.enrich import with_processed
    from orderlens.functions.text import UNICODE_WHITESPACE

    ws = "'" + UNICODE_WHITESPACE + "'"
    any_critical = " OR ".join(f"{c} IS NULL" for c in CRITICAL_COLUMNS)
    rules = [
        ("unique_order_id", "count(*) - count(DISTINCT order_id) - "
                            "max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)"),
        ("price_positive", "count_if(price <= 0)"),
        ("revenue_positive", "count_if(total_revenue <= 0)"),
        ("discount_range", "count_if(NOT coalesce(discount_percent BETWEEN 0 AND 100, false))"),
        ("rating_range", "count_if(NOT coalesce(rating BETWEEN 0 AND 5, false))"),
        ("critical_not_null", f"count_if({any_critical})"),
        ("category_stripped", f"count_if(product_category <> trim(product_category, {ws}))"),
        ("year_range", f"count_if(NOT coalesce(year BETWEEN {YEAR_BOUNDS[0]} AND {YEAR_BOUNDS[1]}, false))"),
        ("region_accepted", "count_if(customer_region IS NOT NULL AND customer_region NOT IN "
                            "(SELECT region_name FROM accepted_regions))"),
    ]
    return with_processed("\nUNION ALL\n".join(
        f"SELECT '{n}' AS rule, CAST({e} AS BIGINT) AS failures, ({e}) = 0 AS passed FROM processed"
        for n, e in rules))


DQ_EXPECTATIONS_SQL = _dq_expectations_sql()
