"""Enrichment of cleaned orders into processed orders.

Calendar, price and flag columns are row-local expressions.  The price
segments and the top-revenue flag depend on global quantiles of all cleaned
rows; those few numbers are computed first by distributed selection
(:mod:`orderlens.functions.quantiles`) and enter the plan as literals, so the
enrichment itself is one narrow projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.binning import (
    DISCOUNT_EDGES,
    DISCOUNT_LABELS,
    PRICE_LABELS,
    RATING_EDGES,
    RATING_LABELS,
    VOLUME_EDGES,
    VOLUME_LABELS,
    quantile_bins,
    right_closed_bins,
)
from orderlens.functions.calendar import calendar_columns, parse_date_strict
from orderlens.functions.numeric import r2, r4
from orderlens.functions.quantiles import order_statistics
from orderlens.operators.cleaning import CLEAN_ORDERS_CTE, clean_orders
from orderlens.schema import PROCESSED_COLUMNS
from orderlens.session import materialize

# Quantiles of price that bound the five price segments, and the revenue
# quantile at or above which an order counts as top revenue.
PRICE_PROBS = [0.2, 0.4, 0.6, 0.8]
TOP_REVENUE_PROB = 0.8
# A unit price agrees with its discount when within this many dollars.
COHERENCE_TOLERANCE = 0.05
HIGH_RATING = 4.0
# Interpolated quantiles of values with at most a few decimals are rounded
# back to 6 places, so binary noise from the interpolation cannot move a value
# that sits exactly on an edge into the wrong segment.
EDGE_PLACES = 6

THRESHOLD_COLUMNS = ["price_min", "price_q20", "price_q40", "price_q60", "price_q80",
                     "price_max", "revenue_q80"]


@dataclass(frozen=True)
class SegmentThresholds:
    """Global price quintile edges (min to max) and the revenue 80th percentile."""

    price_edges: tuple | None
    revenue_q80: float | None

    def check(self) -> "SegmentThresholds":
        if self.price_edges is not None and len(set(self.price_edges)) != len(self.price_edges):
            raise ValueError(
                f"price quintile edges {list(self.price_edges)} repeat a value, so the five "
                "price segments are undefined for this data")
        return self

    def to_frame(self, spark) -> DataFrame:
        edges = list(self.price_edges) if self.price_edges else [None] * 6
        schema = T.StructType([T.StructField(c, T.DoubleType(), True) for c in THRESHOLD_COLUMNS])
        return spark.createDataFrame([tuple(edges) + (self.revenue_q80,)], schema)


def _edge(x: float | None) -> float | None:
    return None if x is None else round(float(x), EDGE_PLACES)


def compute_thresholds(clean: DataFrame, check: bool = True) -> SegmentThresholds:
    """Exact quantiles over every cleaned row (rows, not distinct values).

    Two or three aggregate passes over ``clean``; pass a materialized frame.
    """
    stats = order_statistics(clean, {"price": PRICE_PROBS, "total_revenue": [TOP_REVENUE_PROB]})
    price, revenue = stats["price"], stats["total_revenue"]
    if price["count"] == 0:
        edges = None
    else:
        edges = tuple(_edge(x) for x in
                      [price["min"], *[price["quantiles"][p] for p in PRICE_PROBS], price["max"]])
    q80 = _edge(revenue["quantiles"][TOP_REVENUE_PROB]) if revenue["count"] else None
    th = SegmentThresholds(edges, q80)
    return th.check() if check else th


def enrich_orders(clean: DataFrame, th: SegmentThresholds | None = None) -> DataFrame:
    """Processed orders: the 16 cleaned columns with a parsed date and 18 derived columns.

    Without thresholds, ``price_segment`` and ``is_top_revenue`` are null.
    """
    th = (th or SegmentThresholds(None, None)).check()
    pct = F.col("discount_percent")
    price = F.col("price")
    revenue = F.col("total_revenue")
    df = clean.withColumn("order_date", parse_date_strict("order_date"))
    if th.price_edges is None:
        price_segment = F.lit(None).cast("string")
    else:
        price_segment = quantile_bins(price, list(th.price_edges), PRICE_LABELS)
    top = (revenue >= F.lit(th.revenue_q80)) if th.revenue_q80 is not None else F.lit(None).cast("boolean")
    derived = {
        **calendar_columns(F.col("order_date")),
        "revenue_per_unit": r2(F.try_divide(revenue, F.col("quantity_sold"))),
        "discount_amount": r2(price * pct / F.lit(100)),
        "has_discount": pct > 0,
        "effective_margin": r4(F.lit(1) - pct / F.lit(100)),
        "price_coherent": F.coalesce(
            F.abs(r2(price * (F.lit(1) - pct / F.lit(100))) - F.col("discounted_price"))
            < F.lit(COHERENCE_TOLERANCE), F.lit(False)),
        "price_segment": price_segment,
        "discount_segment": right_closed_bins(pct, DISCOUNT_EDGES, DISCOUNT_LABELS),
        "rating_segment": right_closed_bins("rating", RATING_EDGES, RATING_LABELS, include_lowest=True),
        "volume_segment": right_closed_bins("quantity_sold", VOLUME_EDGES, VOLUME_LABELS),
        "is_top_revenue": top,
        "is_high_rating": F.col("rating") >= F.lit(HIGH_RATING),
    }
    return df.withColumns(derived).select(*PROCESSED_COLUMNS)


def processed_orders(raw: DataFrame, materialize_clean: bool = True) -> DataFrame:
    """Clean then enrich raw extract rows.

    The cleaned rows are stored in the shared folder first: the threshold
    passes and the enrichment then read them without repeating the dedup
    shuffle, and a lost executor re-reads the table.
    """
    clean = clean_orders(raw)
    if materialize_clean:
        clean = materialize(clean)
    return enrich_orders(clean, compute_thresholds(clean))


def segment_thresholds(raw: DataFrame) -> DataFrame:
    """One row with the price quintile edges and the revenue 80th percentile."""
    clean = materialize(clean_orders(raw))
    return compute_thresholds(clean).to_frame(raw.sparkSession)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for processed orders over ``order_extract``.

def _r(expr: str, places: int) -> str:
    """Half-even rounding, the SQL twin of ``round_half_even``."""
    f = 10 ** places
    return f"(round_even(({expr}) * {f}, 0) / {f} + 0.0)"


def _bins_sql(col: str, edges: list, labels: list, include_lowest: bool = False) -> str:
    arms = []
    for i, label in enumerate(labels):
        lo_op = ">=" if (i == 0 and include_lowest) else ">"
        arms.append(f"WHEN {col} {lo_op} {edges[i]} AND {col} <= {edges[i + 1]} THEN '{label}'")
    return "CASE " + " ".join(arms) + " END"


# CTEs of CLEAN_ORDERS_CTE plus ``thresholds`` (one row) and ``processed``.
PROCESSED_ORDERS_CTE = f"""{CLEAN_ORDERS_CTE},
thresholds AS (
  SELECT round(min(price), 6) AS e0,
         round(quantile_cont(price, 0.2), 6) AS e1,
         round(quantile_cont(price, 0.4), 6) AS e2,
         round(quantile_cont(price, 0.6), 6) AS e3,
         round(quantile_cont(price, 0.8), 6) AS e4,
         round(max(price), 6) AS e5,
         round(quantile_cont(total_revenue, 0.8), 6) AS q80
  FROM clean
),
dated AS (SELECT clean.* REPLACE (CAST(order_date AS DATE) AS order_date), thresholds.* FROM clean, thresholds),
processed AS (
  SELECT order_id, order_date, product_id, product_category, price, discount_percent,
         quantity_sold, customer_region, payment_method, rating, review_count,
         discounted_price, total_revenue, _extracted_at, _source_file, _line_no,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         strftime(order_date, '%B') AS month_name,
         'Q' || quarter(order_date) AS quarter,
         CAST(weekofyear(order_date) AS INTEGER) AS week,
         strftime(order_date, '%A') AS day_of_week,
         dayofweek(order_date) IN (0, 6) AS is_weekend,
         {_r("total_revenue / quantity_sold", 2)} AS revenue_per_unit,
         {_r("price * discount_percent / 100", 2)} AS discount_amount,
         discount_percent > 0 AS has_discount,
         {_r("1 - discount_percent / 100", 4)} AS effective_margin,
         coalesce(abs({_r("price * (1 - discount_percent / 100)", 2)} - discounted_price) < 0.05,
                  false) AS price_coherent,
         CASE WHEN price >= e0 AND price <= e1 THEN 'Very Low'
              WHEN price > e1 AND price <= e2 THEN 'Low'
              WHEN price > e2 AND price <= e3 THEN 'Medium'
              WHEN price > e3 AND price <= e4 THEN 'High'
              WHEN price > e4 AND price <= e5 THEN 'Very High' END AS price_segment,
         {_bins_sql("discount_percent", DISCOUNT_EDGES, DISCOUNT_LABELS)} AS discount_segment,
         {_bins_sql("rating", RATING_EDGES, RATING_LABELS, True)} AS rating_segment,
         {_bins_sql("quantity_sold", VOLUME_EDGES, VOLUME_LABELS)} AS volume_segment,
         total_revenue >= q80 AS is_top_revenue,
         rating >= 4.0 AS is_high_rating
  FROM dated
)"""

SEGMENT_THRESHOLDS_SQL = f"""
WITH {PROCESSED_ORDERS_CTE}
SELECT e0 AS price_min, e1 AS price_q20, e2 AS price_q40, e3 AS price_q60, e4 AS price_q80,
       e5 AS price_max, q80 AS revenue_q80
FROM thresholds
"""

ENRICH_ORDERS_SQL = f"""
WITH {PROCESSED_ORDERS_CTE}
SELECT * FROM processed
"""


def with_processed(select_sql: str, more_ctes: str = "") -> str:
    """A query over the ``processed`` CTE of processed orders, with optional further CTEs."""
    extra = f",\n{more_ctes.strip()}" if more_ctes.strip() else ""
    return f"WITH {PROCESSED_ORDERS_CTE}{extra}\n{select_sql}"
