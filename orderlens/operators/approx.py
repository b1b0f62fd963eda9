"""Approximate statistics for very large data, each one aggregate pass.

``percentile_approx`` keeps a mergeable quantile sketch per task and answers
within count / accuracy ranks; ``approx_count_distinct`` keeps a
HyperLogLog++ sketch.  Both have fixed-size state per task and per group, so
they cost one scan whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.enrich import PRICE_PROBS, THRESHOLD_COLUMNS, TOP_REVENUE_PROB
from orderlens.operators.eda import DESCRIBE_COLUMNS

# Rank error of the quantile sketch: count / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _finite(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def approx_price_quintiles(clean: DataFrame) -> DataFrame:
    """Price quintile edges (exact min and max) and the revenue 80th percentile."""
    price, revenue = _finite("price"), _finite("total_revenue")
    q = F.percentile_approx(price, PRICE_PROBS, ACCURACY)
    return clean.agg(
        F.min(price).alias(THRESHOLD_COLUMNS[0]),
        q[0].alias(THRESHOLD_COLUMNS[1]), q[1].alias(THRESHOLD_COLUMNS[2]),
        q[2].alias(THRESHOLD_COLUMNS[3]), q[3].alias(THRESHOLD_COLUMNS[4]),
        F.max(price).alias(THRESHOLD_COLUMNS[5]),
        F.percentile_approx(revenue, TOP_REVENUE_PROB, ACCURACY).alias(THRESHOLD_COLUMNS[6]),
    )


def approx_unique_products(clean: DataFrame) -> DataFrame:
    """Approximate distinct products per category, plus an all-rows total (null category).

    ``rollup`` computes both levels in one pass; ``grouping`` marks the total.
    """
    g = (clean.rollup("product_category")
         .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("unique_products"),
              F.count("*").alias("nb_rows"),
              F.grouping("product_category").alias("_total")))
    return (g.select(F.when(F.col("_total") == 0, F.col("product_category")).alias("product_category"),
                     F.col("unique_products").cast("long"), F.col("nb_rows").cast("long"))
            .orderBy(F.asc_nulls_first("product_category")))


def approx_describe_quartiles(processed: DataFrame) -> DataFrame:
    """Exact count, min and max with sketched quartiles of the main numeric columns."""
    per_column = []
    for c in DESCRIBE_COLUMNS:
        v = _finite(c)
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], ACCURACY)
        per_column.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"),
            F.min(v).alias("min"), q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"),
            F.max(v).alias("max")))
    return (processed.agg(F.array(*per_column).alias("s"))
            .select(F.explode("s").alias("r")).select("r.*"))
