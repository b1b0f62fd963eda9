"""Exploratory tables over processed orders: the data behind each chart.

Each function returns the table a chart plots: grouped sums, shares, bins,
leaders and a one-row insight summary.  Grouped sums are partial aggregates;
anything computed across groups (shares, leaders, positions) runs on the
small grouped result only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.binning import equal_width_histogram
from orderlens.functions.numeric import exact_sum, mean_r2, r1, r2, round_half_even, rounded_mean_sql, rounded_ratio, sum_r2
from orderlens.functions.quantiles import order_statistics
from orderlens.operators.enrich import with_processed
from orderlens.schema import PROCESSED_COLUMNS

DESCRIBE_COLUMNS = ["price", "discount_percent", "quantity_sold", "total_revenue", "rating"]
QUARTILES = [0.25, 0.5, 0.75]
RATING_BINS = 20
PRICE_BINS = 30
LEADER_DIMENSIONS = ["product_category", "customer_region", "payment_method"]


def revenue_by(processed: DataFrame, keys: list[str]) -> DataFrame:
    """Exact revenue per group, rounded to 2 places; null keys left out."""
    present = processed
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(sum_r2("total_revenue").alias("total_revenue"))


def eda_overview(processed: DataFrame) -> DataFrame:
    """(item, value) rows: row count, date span, category and region lists, null counts."""
    def listing(c: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(c)), "|")

    stats = processed.agg(
        F.count("*").cast("string").alias("rows"),
        F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("last_date"),
        listing("product_category").alias("categories"),
        listing("customer_region").alias("regions"),
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in PROCESSED_COLUMNS],
    )
    items = ["rows", "first_date", "last_date", "categories", "regions"]
    pairs = [F.struct(F.lit(i).alias("item"), F.col(f"`{i}`").alias("value")) for i in items]
    pairs += [F.struct(F.lit(f"null:{c}").alias("item"),
                       F.when(F.col(f"`null:{c}`") > 0, F.col(f"`null:{c}`").cast("string"))
                       .alias("value")) for c in PROCESSED_COLUMNS]
    out = stats.select(F.explode(F.array(*pairs)).alias("p")).select("p.item", "p.value")
    return out.where(~F.col("item").startswith("null:") | F.col("value").isNotNull())


def eda_describe(processed: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the main numeric columns."""
    spark = processed.sparkSession
    moments = processed.agg(*[
        F.struct(F.count(c).alias("n"),
                 mean_r2(c).alias("mean"),
                 F.stddev_samp(c).alias("std")).alias(c)
        for c in DESCRIBE_COLUMNS]).first()
    stats = order_statistics(processed, {c: QUARTILES for c in DESCRIBE_COLUMNS})
    rows = []
    for c in DESCRIBE_COLUMNS:
        s, q = stats[c], stats[c]["quantiles"]
        m = moments[c]
        rows.append((c, int(m["n"]), m["mean"], m["std"],
                     None if s["min"] is None else float(s["min"]),
                     q[0.25], q[0.5], q[0.75],
                     None if s["max"] is None else float(s["max"])))
    raw = spark.createDataFrame(
        rows, "column_name string, count long, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return raw.select("column_name", "count",
                      *[r2(c).alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]])


def eda_revenue_by_category(processed: DataFrame) -> DataFrame:
    return revenue_by(processed, ["product_category"]).orderBy(F.desc("total_revenue"),
                                                               "product_category")


def eda_revenue_by_region(processed: DataFrame) -> DataFrame:
    return revenue_by(processed, ["customer_region"]).orderBy("total_revenue", "customer_region")


def eda_monthly_revenue(processed: DataFrame) -> DataFrame:
    m = revenue_by(processed, ["year", "month"])
    return (m.select(F.format_string("%d-%02d", "year", "month").alias("period"),
                     "year", "month", "total_revenue")
            .orderBy("year", "month"))


def eda_quarterly_revenue(processed: DataFrame) -> DataFrame:
    q = revenue_by(processed, ["year", "quarter"])
    return (q.select(F.concat_ws(" ", F.col("year").cast("string"), "quarter").alias("period"),
                     "year", "quarter", "total_revenue")
            .orderBy("year", "quarter"))


def eda_payment_share(processed: DataFrame) -> DataFrame:
    """Revenue per payment method with its share of all non-null-method revenue, 1 place."""
    m = (processed.where(F.col("payment_method").isNotNull())
         .groupBy("payment_method").agg(exact_sum("total_revenue").alias("_exact")))
    total = F.sum("_exact").over(Window.partitionBy())
    return (m.select("payment_method",
                     F.bround("_exact", 2).cast("double").alias("total_revenue"),
                     r1(F.try_divide(F.col("_exact").cast("double"), total.cast("double"))
                        * F.lit(100.0)).alias("share_pct"))
            .orderBy(F.desc("total_revenue"), "payment_method"))


def eda_discount_impact(processed: DataFrame) -> DataFrame:
    return (processed.where(F.col("discount_segment").isNotNull())
            .groupBy("discount_segment")
            .agg(mean_r2("total_revenue").alias("avg_revenue"),
                 mean_r2("quantity_sold", integral=True).alias("avg_quantity"))
            .orderBy("discount_segment"))


def eda_category_region_pivot(processed: DataFrame) -> DataFrame:
    """Every observed category against every observed region, 0.0 where a pair never occurs.

    Orders are summed by pair first; the matrix, which is the result itself, is then
    laid out from the categories and regions among those sums.
    """
    sums = (processed.where("product_category is not null and customer_region is not null")
            .groupBy("product_category", "customer_region").agg(sum_r2("total_revenue").alias("total_revenue")))
    regions = sums.select(F.collect_set("customer_region").alias("regions"))
    matrix = (sums.select("product_category").distinct().join(regions)
              .select("product_category", F.explode("regions").alias("customer_region")))
    return (matrix.join(sums, ["product_category", "customer_region"], "left")
            .select("product_category", "customer_region", F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))
            .orderBy("product_category", "customer_region"))


def eda_rating_histogram(processed: DataFrame) -> DataFrame:
    return equal_width_histogram(processed, "rating", RATING_BINS)


def eda_price_histogram(processed: DataFrame) -> DataFrame:
    return equal_width_histogram(processed, "price", PRICE_BINS)


def eda_revenue_by_rating_segment(processed: DataFrame) -> DataFrame:
    return revenue_by(processed, ["rating_segment"]).orderBy("rating_segment")


def eda_revenue_by_price_segment(processed: DataFrame) -> DataFrame:
    return revenue_by(processed, ["price_segment"]).orderBy("price_segment")


def _dimension_sums(processed: DataFrame, dims: list[str]) -> DataFrame:
    """(dimension, value, exact revenue) for each non-null value of each dimension."""
    long = processed.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                            for d in dims])).alias("d"),
        "total_revenue")
    return (long.where(F.col("d.value").isNotNull())
            .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(exact_sum("total_revenue").alias("_exact")))


def top_by_revenue(processed: DataFrame) -> DataFrame:
    """Leading value of category, region and payment method by exact revenue.

    A tie goes to the smallest value by code point (Spark compares strings by
    their UTF-8 bytes, which is code-point order).
    """
    sums = _dimension_sums(processed, LEADER_DIMENSIONS)
    w = Window.partitionBy("dimension").orderBy(F.desc("_exact"), F.asc("value"))
    return (sums.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("dimension", F.col("value").alias("leader"),
                    F.bround("_exact", 2).cast("double").alias("total_revenue"))
            .orderBy("dimension"))


def distinct_values(processed: DataFrame) -> DataFrame:
    """Distinct non-null categories and regions, numbered in code-point order."""
    long = processed.select(F.explode(F.array(
        F.struct(F.lit("product_category").alias("dimension"), F.col("product_category").alias("value")),
        F.struct(F.lit("customer_region").alias("dimension"), F.col("customer_region").alias("value")),
    )).alias("d")).select("d.dimension", "d.value").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return (long.withColumn("position", F.row_number().over(w).cast("int"))
            .orderBy("dimension", "position"))


def eda_insights(processed: DataFrame) -> DataFrame:
    """One row of headline numbers with the revenue leaders."""
    leaders = {r["dimension"]: r["leader"] for r in top_by_revenue(processed).collect()}
    return processed.agg(
        sum_r2("total_revenue").alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.lit(leaders.get("product_category")).cast("string").alias("top_category"),
        F.lit(leaders.get("customer_region")).cast("string").alias("top_region"),
        F.lit(leaders.get("payment_method")).cast("string").alias("top_payment"),
        mean_r2("rating").alias("avg_rating"),
        mean_r2("discount_percent").alias("avg_discount"),
        rounded_ratio(F.count_if("has_discount") * 100, F.count("*"), 2).alias("pct_discounted"),
        mean_r2("total_revenue").alias("avg_order_value"),
        F.countDistinct("product_id").alias("unique_products"),
    )


def eda_rating_revenue_corr(processed: DataFrame) -> DataFrame:
    """Pearson correlation of rating and revenue per category, 6 places.

    Null when a category has fewer than two rows or either column is constant
    in it (``F.corr`` divides by zero there).
    """
    r, v = F.col("rating"), F.col("total_revenue")
    corr = F.try_divide(F.covar_samp(r, v), F.stddev_samp(r) * F.stddev_samp(v))
    return (processed.where(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(F.count("*").alias("n"),
                 F.when(F.count("*") >= 2, round_half_even(corr, 6)).alias("corr"))
            .orderBy("product_category"))


def eda_busiest_region(processed: DataFrame) -> DataFrame:
    """The non-null region with the most orders (ties to the smallest name)."""
    return (processed.where(F.col("customer_region").isNotNull())
            .groupBy("customer_region").agg(F.count("*").alias("nb_orders"))
            .orderBy(F.desc("nb_orders"), F.asc("customer_region")).limit(1))


# Tables that read the quantile-based segments.
SEGMENT_TABLES = {"eda_overview", "eda_revenue_by_price_segment"}
EDA_TABLES = {
    "eda_overview": eda_overview,
    "eda_describe": eda_describe,
    "eda_revenue_by_category": eda_revenue_by_category,
    "eda_revenue_by_region": eda_revenue_by_region,
    "eda_monthly_revenue": eda_monthly_revenue,
    "eda_payment_share": eda_payment_share,
    "eda_discount_impact": eda_discount_impact,
    "eda_category_region_pivot": eda_category_region_pivot,
    "eda_rating_histogram": eda_rating_histogram,
    "eda_revenue_by_rating_segment": eda_revenue_by_rating_segment,
    "eda_price_histogram": eda_price_histogram,
    "eda_revenue_by_price_segment": eda_revenue_by_price_segment,
    "eda_quarterly_revenue": eda_quarterly_revenue,
    "top_by_revenue": top_by_revenue,
    "distinct_values": distinct_values,
    "eda_insights": eda_insights,
    "eda_rating_revenue_corr": eda_rating_revenue_corr,
    "eda_busiest_region": eda_busiest_region,
}


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the ``processed`` CTE of processed orders.

def _sum2(c: str = "total_revenue") -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(18,4))), 2) AS DOUBLE)"


def _revenue_by_sql(keys: list[str]) -> str:
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return with_processed(f"SELECT {', '.join(keys)}, {_sum2()} AS total_revenue "
                          f"FROM processed WHERE {nn} GROUP BY ALL")


EDA_REVENUE_BY_CATEGORY_SQL = _revenue_by_sql(["product_category"])
EDA_REVENUE_BY_REGION_SQL = _revenue_by_sql(["customer_region"])
EDA_REVENUE_BY_RATING_SEGMENT_SQL = _revenue_by_sql(["rating_segment"])
EDA_REVENUE_BY_PRICE_SEGMENT_SQL = _revenue_by_sql(["price_segment"])

EDA_MONTHLY_REVENUE_SQL = with_processed(f"""
SELECT printf('%d-%02d', year, month) AS period, year, month, {_sum2()} AS total_revenue
FROM processed WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
""")

EDA_QUARTERLY_REVENUE_SQL = with_processed(f"""
SELECT CAST(year AS VARCHAR) || ' ' || quarter AS period, year, quarter, {_sum2()} AS total_revenue
FROM processed WHERE year IS NOT NULL AND quarter IS NOT NULL GROUP BY year, quarter
""")

EDA_PAYMENT_SHARE_SQL = with_processed("""
SELECT payment_method, CAST(round(s, 2) AS DOUBLE) AS total_revenue,
       round_even(CAST(s AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) * 100.0 * 10, 0) / 10 + 0.0
         AS share_pct
FROM (SELECT payment_method, sum(CAST(total_revenue AS DECIMAL(18,4))) AS s
      FROM processed WHERE payment_method IS NOT NULL GROUP BY 1) m
""")

EDA_DISCOUNT_IMPACT_SQL = with_processed(f"""
SELECT discount_segment, {rounded_mean_sql("total_revenue")} AS avg_revenue,
       {rounded_mean_sql("quantity_sold")} AS avg_quantity
FROM processed WHERE discount_segment IS NOT NULL GROUP BY 1
""")

_DIMENSION_SUMS = """
dims AS (
  SELECT 'product_category' AS dimension, product_category AS value, total_revenue FROM processed
  UNION ALL SELECT 'customer_region', customer_region, total_revenue FROM processed
  UNION ALL SELECT 'payment_method', payment_method, total_revenue FROM processed
),
sums AS (
  SELECT dimension, value, sum(CAST(total_revenue AS DECIMAL(18,4))) AS s
  FROM dims WHERE value IS NOT NULL GROUP BY 1, 2
),
leaders AS (
  SELECT dimension, value AS leader, CAST(round(s, 2) AS DOUBLE) AS total_revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY s DESC, value) AS rn
        FROM sums) WHERE rn = 1
)"""

TOP_BY_REVENUE_SQL = with_processed("SELECT * FROM leaders", _DIMENSION_SUMS)

DISTINCT_VALUES_SQL = with_processed("""
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'product_category' AS dimension, product_category AS value FROM processed
      WHERE product_category IS NOT NULL
      UNION
      SELECT DISTINCT 'customer_region', customer_region FROM processed
      WHERE customer_region IS NOT NULL) d
""")

EDA_BUSIEST_REGION_SQL = with_processed("""
SELECT customer_region, count(*) AS nb_orders FROM processed
WHERE customer_region IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
""")

EDA_INSIGHTS_SQL = with_processed(f"""
SELECT {_sum2()} AS total_revenue, count(*) AS total_orders,
       (SELECT leader FROM leaders WHERE dimension = 'product_category') AS top_category,
       (SELECT leader FROM leaders WHERE dimension = 'customer_region') AS top_region,
       (SELECT leader FROM leaders WHERE dimension = 'payment_method') AS top_payment,
       {rounded_mean_sql("rating")} AS avg_rating, {rounded_mean_sql("discount_percent")} AS avg_discount,
       {rounded_mean_sql("(CASE WHEN has_discount THEN 100 ELSE 0 END)")}
         AS pct_discounted,
       {rounded_mean_sql("total_revenue")} AS avg_order_value,
       count(DISTINCT product_id) AS unique_products
FROM processed
""", _DIMENSION_SUMS)

EDA_CATEGORY_REGION_PIVOT_SQL = with_processed("""
SELECT c.product_category, r.customer_region, coalesce(p.total_revenue, 0.0) AS total_revenue
FROM cats c CROSS JOIN regs r
LEFT JOIN pairs p ON p.product_category = c.product_category AND p.customer_region = r.customer_region
""", f"""
present AS (SELECT * FROM processed
            WHERE product_category IS NOT NULL AND customer_region IS NOT NULL),
cats AS (SELECT DISTINCT product_category FROM present),
regs AS (SELECT DISTINCT customer_region FROM present),
pairs AS (SELECT product_category, customer_region, {_sum2()} AS total_revenue
          FROM present GROUP BY 1, 2)""")


def _histogram_sql(column: str, n: int) -> str:
    return with_processed("""
SELECT b.bin, b.bin_start, b.bin_end, CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM bins b LEFT JOIN counts c USING (bin)
""", f"""
vals AS (SELECT CAST({column} AS DOUBLE) AS v FROM processed WHERE {column} IS NOT NULL),
span AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {n}) AS bin_start,
                CASE WHEN i = {n - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {n}) END AS bin_end
         FROM span, range({n}) t(i)),
counts AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / {n})), {n - 1}) AS INTEGER) AS bin,
                  count(*) AS c FROM vals, span GROUP BY 1)""")


EDA_RATING_HISTOGRAM_SQL = _histogram_sql("rating", RATING_BINS)
EDA_PRICE_HISTOGRAM_SQL = _histogram_sql("price", PRICE_BINS)

EDA_DESCRIBE_SQL = with_processed("\n UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, {rounded_mean_sql(c)} AS mean,
       round_even(stddev_samp({c}) * 100, 0) / 100 + 0.0 AS std,
       round_even(min({c}) * 100, 0) / 100 + 0.0 AS min,
       round_even(quantile_cont({c}, 0.25) * 100, 0) / 100 + 0.0 AS q25,
       round_even(quantile_cont({c}, 0.5) * 100, 0) / 100 + 0.0 AS q50,
       round_even(quantile_cont({c}, 0.75) * 100, 0) / 100 + 0.0 AS q75,
       round_even(max({c}) * 100, 0) / 100 + 0.0 AS max
FROM processed""" for c in DESCRIBE_COLUMNS))
