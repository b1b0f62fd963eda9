"""What late and re-sent rows changed: versions of each order and restated months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import parse_date_strict, utc_date
from orderlens.functions.numeric import exact_sum, pct
from orderlens.functions.text import UNICODE_WHITESPACE
from orderlens.operators.cleaning import CLEAN_ORDERS_CTE, nan_to_null, strip_dimensions
from orderlens.schema import DOUBLE_COLUMNS, FILE_ORDER, SOURCE_COLUMNS, TEXT_DIMENSIONS

VERSIONED_COLUMNS = [c for c in SOURCE_COLUMNS if c != "order_id"]


def order_revision_history(raw: DataFrame) -> DataFrame:
    """One row per version of an order: its values, what changed and when it held.

    A delivered row starts a new version if it differs from the row before it in any
    column, so copies add none and a change taken back adds one.  Rows without an
    order id belong to no order and are left out.
    """
    rows = strip_dimensions(nan_to_null(raw.where(F.col("order_id").isNotNull())))
    in_file_order = Window.partitionBy("order_id").orderBy(*FILE_ORDER)
    before = F.lag(F.struct(*VERSIONED_COLUMNS)).over(in_file_order)
    compared = rows.withColumn("_before", before)
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in VERSIONED_COLUMNS])
    changed = F.when(F.col("_before").isNotNull(), differing)
    # Both windows share their partitioning and order, so the rows are shuffled and sorted once.
    return (compared.withColumn("changed", changed)
            .where(F.col("changed").isNull() | (F.col("changed") != ""))
            .select("order_id", F.row_number().over(in_file_order).alias("version"), *VERSIONED_COLUMNS, "changed",
                    F.col("_extracted_at").alias("valid_from"),
                    F.lead("_extracted_at").over(in_file_order).alias("valid_to")))


def monthly_revenue_restatement(clean: DataFrame) -> DataFrame:
    """Per order month and arrival month: new orders, and the revenue known by then.

    The windows run over one row per pair of months, not over orders.
    """
    pairs = (clean.groupBy(F.trunc(parse_date_strict("order_date"), "month").alias("order_month"),
                           F.trunc(utc_date(F.col("_extracted_at")), "month").alias("arrival_month"))
             .agg(F.count("*").alias("new_orders"), exact_sum("total_revenue").alias("_new")))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def money(c) -> Column:
        return F.bround(c, 2).cast("double")

    return pairs.select("order_month", "arrival_month", "new_orders", money(F.col("_new")).alias("new_revenue"),
                        money(F.sum("_new").over(so_far)).alias("known_revenue"),
                        pct(F.sum("_new").over(so_far), F.sum("_new").over(month)).alias("known_pct"))


# Reference SQL (DuckDB dialect) over the view ``order_extract``.

def _value(column: str) -> str:
    if column in DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS {column}"
    return f"trim({column}, '{UNICODE_WHITESPACE}') AS {column}" if column in TEXT_DIMENSIONS else column


_IN_ORDER = f"PARTITION BY order_id ORDER BY {', '.join(FILE_ORDER)}"

ORDER_REVISION_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT order_id, {", ".join(map(_value, VERSIONED_COLUMNS))}, {", ".join(FILE_ORDER)}
  FROM order_extract WHERE order_id IS NOT NULL
),
compared AS (
  SELECT *, row_number() OVER w AS place,
         concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                                   for c in VERSIONED_COLUMNS)}) AS differing
  FROM delivered WINDOW w AS ({_IN_ORDER})
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(VERSIONED_COLUMNS)},
       CASE WHEN place > 1 THEN differing END AS changed,
       _extracted_at AS valid_from, lead(_extracted_at) OVER w AS valid_to
FROM compared WHERE place = 1 OR differing <> ''
WINDOW w AS ({_IN_ORDER})
"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
pairs AS (
  SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month,
         CAST(date_trunc('month', _extracted_at) AS DATE) AS arrival_month,
         count(*) AS new_orders, sum(CAST(total_revenue AS DECIMAL(18,4))) AS revenue
  FROM clean GROUP BY 1, 2
),
known AS (
  SELECT *, sum(revenue) OVER (PARTITION BY order_month ORDER BY arrival_month) AS so_far,
         sum(revenue) OVER (PARTITION BY order_month) AS total
  FROM pairs
)
SELECT order_month, arrival_month, new_orders, CAST(round(revenue, 2) AS DOUBLE) AS new_revenue,
       CAST(round(so_far, 2) AS DOUBLE) AS known_revenue,
       100 * (CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE)) AS known_pct
FROM known
"""
