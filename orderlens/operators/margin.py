"""Gross margin per category and month, from what each product cost on the day of the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum, exact_value, pct, r2
from orderlens.operators.enrich import with_processed

MARGIN_KEYS = ["product_category", "year", "month"]


def cost_periods(costs: DataFrame) -> DataFrame:
    """Cost rows with the day from which the product's next row holds (``_until``, null for the last)."""
    by_product = Window.partitionBy("product_id").orderBy("valid_from", "unit_cost")
    return costs.select(F.col("product_id").alias("_product"), "valid_from", "unit_cost",
                        F.lead("valid_from").over(by_product).alias("_until"))


def mart_margin(processed: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per category, year and month.

    Orders are first summed per product, category and day, which no product can
    outgrow, however many orders it has; only those sums meet the costs.  An order
    without a known cost on its day counts as uncosted.
    """
    daily = (processed.groupBy("product_id", "order_date", *MARGIN_KEYS)
             .agg(F.count("*").alias("_orders"), exact_sum("total_revenue").alias("_revenue"),
                  F.sum("quantity_sold").cast("decimal(18,0)").alias("_units")))
    periods = cost_periods(costs)
    on_day = ((F.col("product_id") == F.col("_product")) & (F.col("order_date") >= F.col("valid_from"))
              & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until"))))
    # NaN is above infinity in comparisons, so it is no known cost either.
    known = F.coalesce((F.col("unit_cost") >= 0) & (F.col("unit_cost") < float("inf")), F.lit(False))
    costed = daily.join(periods, on_day, "left").withColumn("_known", known)
    cost = F.when(F.col("_known"), exact_value("unit_cost") * F.col("_units"))

    def total(c) -> Column:
        return F.coalesce(F.bround(F.sum(c), 2).cast("double"), F.lit(0.0))

    return (costed.groupBy(*MARGIN_KEYS)
            .agg(total("_revenue").alias("total_revenue"),
                 F.coalesce(F.sum(F.when(~F.col("_known"), F.col("_orders"))), F.lit(0)).alias("uncosted_orders"),
                 total(F.when(F.col("_known"), F.col("_revenue"))).alias("costed_revenue"),
                 total(cost).alias("total_cost"))
            .withColumn("gross_margin", r2(F.col("costed_revenue") - F.col("total_cost")))
            .withColumn("margin_pct", pct(F.col("gross_margin"), F.col("costed_revenue"))))


# Reference SQL (DuckDB dialect) over the views ``order_extract`` and ``product_costs``.
MART_MARGIN_SQL = with_processed("""
SELECT *, 100 * gross_margin / nullif(costed_revenue, 0) AS margin_pct FROM (
  SELECT *, round(costed_revenue - total_cost, 2) AS gross_margin FROM (
    SELECT product_category, year, month,
           CAST(round(sum(revenue), 2) AS DOUBLE) AS total_revenue,
           count_if(NOT known) AS uncosted_orders,
           CAST(coalesce(round(sum(revenue) FILTER (known), 2), 0) AS DOUBLE) AS costed_revenue,
           CAST(coalesce(round(sum(CAST(unit_cost AS DECIMAL(12,4)) * CAST(quantity_sold AS DECIMAL(12,0)))
                               FILTER (known), 2), 0) AS DOUBLE) AS total_cost
    FROM priced GROUP BY ALL))
""", """
priced AS (
  SELECT p.*, CAST(total_revenue AS DECIMAL(18,4)) AS revenue, c.unit_cost,
         coalesce(c.unit_cost >= 0 AND isfinite(c.unit_cost), false) AS known
  FROM processed p ASOF LEFT JOIN product_costs c
    ON p.product_id = c.product_id AND p.order_date >= c.valid_from
)
""")
