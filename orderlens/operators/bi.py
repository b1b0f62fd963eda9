"""Dashboard measures, slicer selections, drill-down and time intelligence.

Orders are first summed by the values that slicers can pick.  Saved selections are
a table that meets those sums in an equi-join on (slicer, value), so orders are
aggregated once, however many selections there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum, pct, sum_r2
from orderlens.functions.text import strip_unicode
from orderlens.session import materialize

# The slicers a saved selection may use.
SLICERS = ["year", "quarter", "product_category", "customer_region", "payment_method"]
TIME_SLICERS = ["year", "quarter"]
DIMENSION_SLICERS = [s for s in SLICERS if s not in TIME_SLICERS]
COMPARISON_YEARS = [2022, 2023, 2024]
SAMPLE_SIZE = 2000
SAMPLE_SEED = 42


# ------------------------------------------------------------- selections

def selection_picks(picks: DataFrame) -> DataFrame:
    """(selection_id, slicer, value), each pick once; an unknown slicer is an error."""
    unknown = picks.where(~F.coalesce(F.col("slicer").isin(SLICERS), F.lit(False))).first()
    if unknown:
        raise ValueError(f"unknown slicer {unknown['slicer']!r}")
    return picks.select("selection_id", "slicer", strip_unicode("picked_value").alias("value")).distinct()


def selection_ids(picks: DataFrame) -> DataFrame:
    """Every selection, and a null id that stands for all orders."""
    every = picks.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("selection_id"))
    return picks.select(F.col("selection_id").cast("bigint")).distinct().union(every)


def kept_values(values: DataFrame, picks: DataFrame, slicers: list[str]) -> DataFrame:
    """(selection_id, *slicers): the combinations in ``values`` that each selection keeps.

    Values picked for one slicer are alternatives and different slicers must all hold;
    slicers outside ``slicers`` are ignored.  A null value never matches.  A selection
    without any of the slicers keeps everything, as does the null selection.
    """
    used = F.col("slicer").isin(slicers)
    chosen = selection_picks(picks).where(used)
    needed = chosen.groupBy("selection_id").agg(F.count_distinct("slicer").alias("needed"))
    free = (selection_ids(picks).alias("i").join(needed.alias("n"), F.expr("i.selection_id = n.selection_id"), "left_anti")
            .select("selection_id", F.lit("").alias("slicer"), F.lit("").alias("value"), F.lit(1).alias("needed")))
    rules = chosen.join(needed, "selection_id").select("selection_id", "slicer", "value", "needed").union(free)
    offered = [F.struct(F.lit(s).alias("slicer"), F.col(s).cast("string").alias("value")) for s in slicers]
    offered.append(F.struct(F.lit("").alias("slicer"), F.lit("").alias("value")))
    return (values.select(*slicers).distinct()
            .select(*slicers, F.inline(F.array(*offered)))
            .join(rules, ["slicer", "value"])
            .groupBy("selection_id", "needed", *slicers).count()
            .where("count = needed").select("selection_id", *slicers))


def by_selection(rows: DataFrame, picks: DataFrame, slicers: list[str]) -> DataFrame:
    """``rows`` once for each selection that keeps them, with its ``selection_id``."""
    kept = kept_values(rows, picks, slicers).withColumnsRenamed({s: f"_{s}" for s in slicers})
    same = F.lit(True)
    for s in slicers:
        same = same & F.col(s).eqNullSafe(F.col(f"_{s}"))
    return rows.join(kept, same).drop(*[f"_{s}" for s in slicers])


def slicer_filter(stg: DataFrame, picks: DataFrame) -> DataFrame:
    """(selection_id, order_id, total_revenue) for every order a selection keeps."""
    orders = stg.select("order_id", "total_revenue", *SLICERS)
    return (by_selection(orders, picks, SLICERS).where("selection_id is not null")
            .select("selection_id", "order_id", "total_revenue"))


def _partial_measures() -> list[Column]:
    """Sums and counts that add up over groups of orders."""
    return [
        exact_sum("total_revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.sum("quantity_sold").cast("long").alias("units"),
        exact_sum("rating").alias("ratings"), F.count("rating").alias("rated"),
        exact_sum("discount_percent").alias("discounts"), F.count("discount_percent").alias("with_percent"),
        F.count_if("has_discount").alias("discounted"), F.count_if("is_high_rating").alias("high_rated"),
        F.sum((F.col("discount_amount") * F.col("quantity_sold")).cast("decimal(28,4)")).alias("lost"),
    ]


def _measures() -> list[Column]:
    """Dashboard measures from the sums of :func:`_partial_measures`."""
    def total(name: str) -> Column:
        return F.sum(name).cast("double")

    orders = total("orders")
    return [
        F.coalesce(total("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("total_units"),
        F.try_divide(total("revenue"), orders).alias("avg_order_value"),
        F.try_divide(total("ratings"), total("rated")).alias("avg_rating"),
        F.try_divide(total("discounts"), total("with_percent")).alias("avg_discount"),
        pct(F.sum("discounted"), orders).alias("pct_discounted"),
        pct(F.sum("high_rated"), orders).alias("pct_high_rating"),
        F.coalesce(total("lost"), F.lit(0.0)).alias("revenue_lost"),
    ]


def bi_measures(stg: DataFrame, picks: DataFrame) -> DataFrame:
    """Base dashboard measures for each saved selection and for all orders (null id).

    Sums and counts are 0 for a selection that keeps nothing; means and
    percents are then null.  Unrounded, from exact sums.
    """
    sums = materialize(stg.groupBy(*SLICERS).agg(*_partial_measures()))
    kept = by_selection(sums, picks, SLICERS).withColumnRenamed("selection_id", "_kept_by")
    return (selection_ids(picks).join(kept, F.expr("selection_id <=> _kept_by"), "left")
            .groupBy("selection_id").agg(*_measures())
            .orderBy(F.asc_nulls_first("selection_id")))


def bi_measures_by_dimension(stg: DataFrame, picks: DataFrame) -> DataFrame:
    """The measures of :func:`bi_measures` for every value of every dimension a chart can use.

    One row per selection (null: all orders), dimension and value present among its
    orders.  Orders without a value form a group of their own with a null value.
    """
    values = {
        "year": F.col("year").cast("string"),
        "quarter": F.concat(F.col("year").cast("string"), F.lit(" "), "quarter"),
        "month": F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")),
        **{c: F.col(c).cast("string") for c in ["product_category", "customer_region", "payment_method", "product_id",
                                                "price_segment", "discount_segment", "rating_segment"]},
    }
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()]))
    sums = materialize(stg.select("*", each).groupBy("dimension", "value", *SLICERS).agg(*_partial_measures()))
    return by_selection(sums, picks, SLICERS).groupBy("selection_id", "dimension", "value").agg(*_measures())


# --------------------------------------------------------- time measures

def _change_pct(cur: Column, prev: Column) -> Column:
    return F.try_divide((cur - prev) * F.lit(100.0), F.when(prev != 0, prev))


def bi_revenue_yoy(stg: DataFrame) -> DataFrame:
    """Revenue per (category, year) against the same category's previous calendar year."""
    y = (stg.where(F.col("product_category").isNotNull() & F.col("year").isNotNull())
         .groupBy("product_category", "year").agg(exact_sum("total_revenue").alias("_r")))
    w = Window.partitionBy("product_category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("_r").over(w))
    return (y.select("product_category", "year", F.col("_r").cast("double").alias("revenue"),
                     prev.cast("double").alias("prev_revenue"))
            .withColumn("yoy_pct", _change_pct(F.col("revenue"), F.col("prev_revenue")))
            .orderBy("product_category", "year"))


def _monthly(stg: DataFrame) -> DataFrame:
    return (stg.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(exact_sum("total_revenue").alias("_r")))


def bi_revenue_mom(stg: DataFrame) -> DataFrame:
    """Revenue per (year, month) against month - 1 of the same year (null for January)."""
    w = Window.partitionBy("year").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.col("month") - 1, F.lag("_r").over(w))
    return (_monthly(stg).select("year", "month", F.col("_r").cast("double").alias("revenue"),
                                 prev.cast("double").alias("prev_revenue"))
            .withColumn("mom_pct", _change_pct(F.col("revenue"), F.col("prev_revenue")))
            .orderBy("year", "month"))


def _dominance_sum(monthly: DataFrame) -> DataFrame:
    """For each observed (year, month): revenue of all months with year' <= year and
    month' <= month, as the dashboard's cumulative measure defines it.

    Two running sums do it without pairing rows: summing over years within
    each month number, then over month numbers within each year, after
    completing the (year, month) grid so every year sees every month number.
    The grid holds years x 12 cells, a calendar size, not a data size.
    """
    years = monthly.select("year").distinct()
    cells = (years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
             .join(monthly, ["year", "month"], "left")
             .withColumn("_r", F.coalesce("_r", F.lit(0).cast("decimal(38,4)"))))
    by_year = Window.partitionBy("month").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    step1 = cells.withColumn("_ry", F.sum("_r").over(by_year))
    step2 = step1.withColumn("_cum", F.sum("_ry").over(by_month))
    return step2.join(monthly.select("year", "month"), ["year", "month"], "left_semi")


def bi_cumulative_revenue(stg: DataFrame) -> DataFrame:
    """Literal dashboard cumulative revenue: months not later in year and in month number."""
    return (_dominance_sum(_monthly(stg))
            .select("year", "month", F.col("_cum").cast("double").alias("cumulative_revenue"))
            .orderBy("year", "month"))


def bi_revenue_share(mart_category: DataFrame, picks: DataFrame) -> DataFrame:
    """Share of all category revenue held by the categories each selection picks.

    A selection without a category slicer gets 100; picked categories the
    mart does not hold add 0.  Unrounded.  Both inputs are small tables; the
    grand total is one scalar.
    """
    selection_picks(picks)
    money = F.col("total_revenue").cast("decimal(18,2)")
    mart = mart_category.select("product_category", money.alias("_r"))
    total = mart.agg(F.sum("_r").alias("t")).first()["t"]
    picked = (picks.where(F.col("slicer") == "product_category")
              .select("selection_id", strip_unicode("picked_value").alias("product_category"))
              .distinct())
    part = (picked.join(mart, "product_category", "left")
            .groupBy("selection_id").agg(F.sum(F.coalesce("_r", F.lit(0))).alias("_part")))
    ids = picks.select("selection_id").distinct()
    share = F.when(F.col("_part").isNull(), F.lit(100.0)).otherwise(
        F.try_divide(F.lit(100.0) * F.col("_part").cast("double"),
                     F.lit(float(total) if total is not None else None).cast("double")))
    return (ids.join(part, "selection_id", "left")
            .select("selection_id", share.alias("share_pct"))
            .orderBy("selection_id"))


def _join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (selection_id, year, month); the null selection (all orders) matches itself."""
    r = right.select(*[F.col(c).alias(f"_right_{c}") if c in ("selection_id", "year", "month") else F.col(c)
                       for c in right.columns])
    cond = (left["selection_id"].eqNullSafe(r["_right_selection_id"])
            & (left["year"] == r["_right_year"]) & (left["month"] == r["_right_month"]))
    return left.join(r, cond, "left").drop("_right_selection_id", "_right_year", "_right_month")


def bi_time_measures_by_selection(stg: DataFrame, picks: DataFrame) -> DataFrame:
    """Monthly revenue with year-over-year, month-over-month and cumulative revenue under
    each saved selection.

    Every measure ignores the selection's own time slicers when reading
    earlier periods (so January of a selected year still sees last December's
    year), then the year and quarter slicers pick which output rows are shown.
    Rows: selection_id, year, month, revenue, prev_year_revenue (same month a
    year earlier), yoy_pct, prev_month_revenue (month - 1 of the same year),
    mom_pct and cumulative_revenue (the literal dashboard form).
    """
    sums = materialize(stg.where("year is not null").groupBy(*DIMENSION_SLICERS, "year", "month")
                       .agg(exact_sum("total_revenue").alias("_r")))
    monthly = materialize(by_selection(sums, picks, DIMENSION_SLICERS)
                          .groupBy("selection_id", "year", "month").agg(F.sum("_r").alias("_r")))
    w_year = Window.partitionBy("selection_id", "month").orderBy("year")
    w_month = Window.partitionBy("selection_id", "year").orderBy("month")
    prev_year = F.when(F.lag("year").over(w_year) == F.col("year") - 1, F.lag("_r").over(w_year))
    prev_month = F.when(F.lag("month").over(w_month) == F.col("month") - 1, F.lag("_r").over(w_month))
    base = monthly.select("selection_id", "year", "month", F.col("_r"),
                          prev_year.alias("_py"), prev_month.alias("_pm"))
    years = monthly.select("selection_id", "year").distinct()
    months = years.select("selection_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    cells = (_join_cells(months, monthly.select("selection_id", "year", "month", "_r"))
             .withColumn("_r", F.coalesce("_r", F.lit(0).cast("decimal(38,4)"))))
    by_year = Window.partitionBy("selection_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("selection_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = (cells.withColumn("_ry", F.sum("_r").over(by_year))
           .withColumn("_cum", F.sum("_ry").over(by_month))
           .select("selection_id", "year", "month", "_cum"))
    out = _join_cells(base, cum)
    # Apply the time slicers to the output rows.
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
    shown = kept_values(monthly.withColumn("quarter", quarter), picks, TIME_SLICERS)
    out = (out.withColumn("quarter", quarter).alias("o")
           .join(shown.alias("s"), F.expr("o.selection_id <=> s.selection_id and o.year = s.year "
                                          "and o.quarter <=> s.quarter"), "left_semi"))
    r = F.col("_r").cast("double")
    return (out.select(
        "selection_id", "year", "month", r.alias("revenue"),
        F.col("_py").cast("double").alias("prev_year_revenue"),
        _change_pct(r, F.col("_py").cast("double")).alias("yoy_pct"),
        F.col("_pm").cast("double").alias("prev_month_revenue"),
        _change_pct(r, F.col("_pm").cast("double")).alias("mom_pct"),
        F.col("_cum").cast("double").alias("cumulative_revenue"))
        .orderBy(F.asc_nulls_first("selection_id"), "year", "month"))


# ------------------------------------------------------ joins and drill-down

def star_join(stg: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Every staged order with the figures of the marts its keys point to.

    The marts hold one row per category, region, payment method, month or
    category-region pair.  Adaptive execution measures each mart when its
    stage finishes and broadcasts it when small, so the order rows are never
    shuffled for these lookups; a large mart falls back to a shuffle join.
    """
    cat = marts["mart_category"].select(F.col("product_category").alias("_k1"),
                                        F.col("revenue_share_pct").alias("cat_revenue_share_pct"))
    reg = marts["mart_region"].select(F.col("customer_region").alias("_k2"),
                                      F.col("total_revenue").alias("region_total_revenue"))
    pay = marts["mart_payment"].select(F.col("payment_method").alias("_k3"),
                                       F.col("total_revenue").alias("payment_total_revenue"))
    mon = marts["mart_monthly_trend"].select(F.col("year").alias("_k4"), F.col("month").alias("_k5"),
                                             F.col("total_revenue").alias("month_total_revenue"),
                                             F.col("mom_growth_pct").alias("month_mom_growth_pct"))
    cr = marts["mart_category_region"].select(F.col("product_category").alias("_k6"),
                                              F.col("customer_region").alias("_k7"),
                                              F.col("total_revenue").alias("catreg_total_revenue"))
    o = stg.select("order_id", "product_category", "customer_region", "payment_method", "year", "month")
    o = o.join(cat, o["product_category"] == cat["_k1"], "left")
    o = o.join(reg, o["customer_region"] == reg["_k2"], "left")
    o = o.join(pay, o["payment_method"] == pay["_k3"], "left")
    o = o.join(mon, (o["year"] == mon["_k4"]) & (o["month"] == mon["_k5"]), "left")
    o = o.join(cr, (o["product_category"] == cr["_k6"]) & (o["customer_region"] == cr["_k7"]), "left")
    return o.select("order_id", "product_category", "customer_region", "payment_method", "year",
                    "month", "cat_revenue_share_pct", "region_total_revenue",
                    "payment_total_revenue", "month_total_revenue", "month_mom_growth_pct",
                    "catreg_total_revenue")


def drilldown_rollup(stg: DataFrame) -> DataFrame:
    """Revenue at four levels: total, category, category-region, category-region-product.

    ``rollup`` expands each row into its four grouping sets before the partial
    aggregate; ``grouping_id`` tells a rolled-up null from a null key value.
    """
    keys = ["product_category", "customer_region", "product_id"]
    g = (stg.rollup(*keys)
         .agg(sum_r2("total_revenue").alias("total_revenue"), F.count("*").alias("nb_orders"),
              F.grouping_id(*keys).alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return (g.select(level.alias("level"), *keys, "total_revenue", "nb_orders")
            .orderBy("level", *keys))


def _year_pivot(stg: DataFrame, period: str, years: list[int]) -> DataFrame:
    """Exact revenue per period with one column per year (null when the year has no rows)."""
    present = stg.where(F.col("year").isin(years) & F.col(period).isNotNull())
    wide = present.groupBy(period).pivot("year", years).agg(sum_r2("total_revenue"))
    return wide.select(period, *[F.col(str(y)).alias(f"revenue_{y}") for y in years]).orderBy(period)


def year_comparison(stg: DataFrame, years: list[int] | None = None) -> DataFrame:
    return _year_pivot(stg, "month", years or COMPARISON_YEARS)


def year_comparison_quarterly(stg: DataFrame, years: list[int] | None = None) -> DataFrame:
    return _year_pivot(stg, "quarter", years or COMPARISON_YEARS)


def discount_revenue_sample(stg: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable uniform sample of ``n`` orders (all if fewer) for the scatter chart.

    Orders are ranked by a seeded hash of their id and the lowest ``n`` kept:
    every order has the same chance, and the set depends only on the seed and
    the data, not on partitioning.  The top-``n`` runs per partition first,
    so at most ``n`` rows per task reach the final merge.
    """
    keyed = stg.where(F.col("order_id").isNotNull()).select(
        "order_id", "discount_percent", "total_revenue",
        F.xxhash64(F.lit(seed), "order_id").alias("_h"))
    return keyed.orderBy("_h", "order_id").limit(n).drop("_h")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the ``processed`` CTE; ``stg`` is the
# staging projection, ``slicer_picks`` the saved selections.

def _bi_sql():
    from orderlens.functions.text import UNICODE_WHITESPACE
    from orderlens.operators.enrich import with_processed

    ws = "'" + UNICODE_WHITESPACE + "'"
    selections = f"""
sel AS (SELECT DISTINCT selection_id, slicer, trim(picked_value, {ws}) AS v FROM slicer_picks),
sel_n AS (SELECT selection_id, count(DISTINCT slicer) AS n FROM sel GROUP BY 1),
order_values AS (
  SELECT order_id, 'year' AS slicer, CAST(year AS VARCHAR) AS v FROM processed
  UNION ALL SELECT order_id, 'quarter', quarter FROM processed
  UNION ALL SELECT order_id, 'product_category', product_category FROM processed
  UNION ALL SELECT order_id, 'customer_region', customer_region FROM processed
  UNION ALL SELECT order_id, 'payment_method', payment_method FROM processed
),
kept AS (
  SELECT s.selection_id, o.order_id
  FROM order_values o JOIN sel s ON o.slicer = s.slicer AND o.v = s.v
  GROUP BY s.selection_id, o.order_id
  HAVING count(DISTINCT s.slicer) = (SELECT n FROM sel_n WHERE sel_n.selection_id = s.selection_id)
)"""
    slicer_filter = with_processed("""
SELECT k.selection_id, p.order_id, p.total_revenue
FROM kept k JOIN processed p ON p.order_id IS NOT DISTINCT FROM k.order_id
""", selections)

    measures = """
CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_revenue,
count(total_revenue) AS total_orders,
CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS total_units,
CAST(sum(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(total_revenue), 0) AS avg_order_value,
CAST(sum(CAST(rating AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating,
CAST(sum(CAST(discount_percent AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(discount_percent), 0) AS avg_discount,
CAST(count_if(has_discount) AS DOUBLE) / nullif(count(total_revenue), 0) * 100.0 AS pct_discounted,
CAST(count_if(is_high_rating) AS DOUBLE) / nullif(count(total_revenue), 0) * 100.0 AS pct_high_rating,
CAST(coalesce(sum(CAST(discount_amount * quantity_sold AS DECIMAL(28,4))), 0) AS DOUBLE) AS revenue_lost"""
    bi_measures = with_processed(f"""
SELECT CAST(NULL AS BIGINT) AS selection_id, {measures} FROM processed
UNION ALL
SELECT i.selection_id, {measures}
FROM (SELECT DISTINCT selection_id FROM sel) i
LEFT JOIN kept k ON k.selection_id = i.selection_id
LEFT JOIN processed p ON k.selection_id IS NOT NULL AND p.order_id IS NOT DISTINCT FROM k.order_id
GROUP BY i.selection_id
""", selections)

    monthly = "monthly AS (SELECT year, month, sum(CAST(total_revenue AS DECIMAL(18,4))) AS r " \
              "FROM processed GROUP BY 1, 2)"
    change = "(cur - prev) * 100.0 / CASE WHEN prev <> 0 THEN prev END"
    yoy = with_processed(f"""
SELECT product_category, year, cur AS revenue, prev AS prev_revenue, {change} AS yoy_pct
FROM (SELECT a.product_category, a.year, CAST(a.r AS DOUBLE) AS cur, CAST(b.r AS DOUBLE) AS prev
      FROM y a LEFT JOIN y b ON b.product_category = a.product_category AND b.year = a.year - 1)
""", "y AS (SELECT product_category, year, sum(CAST(total_revenue AS DECIMAL(18,4))) AS r "
     "FROM processed WHERE product_category IS NOT NULL GROUP BY 1, 2)")
    mom = with_processed(f"""
SELECT year, month, cur AS revenue, prev AS prev_revenue, {change} AS mom_pct
FROM (SELECT a.year, a.month, CAST(a.r AS DOUBLE) AS cur, CAST(b.r AS DOUBLE) AS prev
      FROM monthly a LEFT JOIN monthly b ON b.year = a.year AND b.month = a.month - 1)
""", monthly)
    cumulative = with_processed("""
SELECT a.year, a.month, CAST(sum(b.r) AS DOUBLE) AS cumulative_revenue
FROM monthly a JOIN monthly b ON b.year <= a.year AND b.month <= a.month
GROUP BY a.year, a.month
""", monthly)
    share = with_processed(f"""
SELECT i.selection_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sel s WHERE s.selection_id = i.selection_id
                             AND s.slicer = 'product_category') THEN 100.0
            ELSE 100.0 * CAST(coalesce((SELECT sum(m.r) FROM mart m WHERE m.product_category IN
                 (SELECT v FROM sel s WHERE s.selection_id = i.selection_id
                  AND s.slicer = 'product_category')), 0) AS DOUBLE)
                 / CAST((SELECT sum(r) FROM mart) AS DOUBLE) END AS share_pct
FROM (SELECT DISTINCT selection_id FROM sel) i
""", f"""
sel AS (SELECT DISTINCT selection_id, slicer, trim(picked_value, {ws}) AS v FROM slicer_picks),
mart AS (SELECT product_category, CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2)
                AS DECIMAL(18,2)) AS r FROM processed WHERE product_category IS NOT NULL GROUP BY 1)""")
    rollup = with_processed("""
SELECT CAST(3 - (grouping(product_category) + grouping(customer_region) + grouping(product_id))
            AS INTEGER) AS level,
       product_category, customer_region, product_id,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue,
       count(*) AS nb_orders
FROM processed GROUP BY ROLLUP (product_category, customer_region, product_id)
""")

    def pivot(period: str) -> str:
        cols = ", ".join(
            f"CAST(round(sum(CASE WHEN year = {y} THEN CAST(total_revenue AS DECIMAL(18,4)) END), 2) "
            f"AS DOUBLE) AS revenue_{y}" for y in COMPARISON_YEARS)
        years = ", ".join(str(y) for y in COMPARISON_YEARS)
        return with_processed(f"SELECT {period}, {cols} FROM processed "
                              f"WHERE year IN ({years}) AND {period} IS NOT NULL GROUP BY {period}")

    return slicer_filter, bi_measures, yoy, mom, cumulative, share, rollup, pivot("month"), pivot("quarter")


(SLICER_FILTER_SQL, BI_MEASURES_SQL, BI_REVENUE_YOY_SQL, BI_REVENUE_MOM_SQL,
 BI_CUMULATIVE_REVENUE_SQL, BI_REVENUE_SHARE_SQL, DRILLDOWN_ROLLUP_SQL, YEAR_COMPARISON_SQL,
 YEAR_COMPARISON_QUARTERLY_SQL) = _bi_sql()
