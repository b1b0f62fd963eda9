"""Fixed right-closed bins, quantile bins and equal-width histograms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Discount segments: right-closed bins over discount percent.
DISCOUNT_EDGES = [-1, 0, 10, 20, 30, 100]
DISCOUNT_LABELS = ["No discount", "1-10%", "11-20%", "21-30%", "30%+"]

# Rating segments: right-closed bins over rating, the first also holding 0.
RATING_EDGES = [0, 2, 3, 4, 5]
RATING_LABELS = ["Poor (0-2)", "Average (2-3)", "Good (3-4)", "Excellent (4-5)"]

# Volume segments: right-closed bins over units sold; above 100 has no segment.
VOLUME_EDGES = [0, 1, 2, 3, 5, 100]
VOLUME_LABELS = ["1 unit", "2 units", "3 units", "4-5 units", "6+ units"]

# Price quintile segments, lowest first.
PRICE_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def right_closed_bins(c: str | Column, edges: list[float], labels: list[str],
                      include_lowest: bool = False) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding the value; null outside all bins.

    With ``include_lowest`` the first bin is closed on the left too.  MLlib's
    Bucketizer and ``width_bucket`` are left-closed, hence the ``when`` chain.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"bin edges must increase strictly: {edges}")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, label in enumerate(labels):
        lo, hi = F.lit(edges[i]), F.lit(edges[i + 1])
        lower = (col >= lo) if (i == 0 and include_lowest) else (col > lo)
        cond = lower & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def quantile_bins(c: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Quantile segments: right-closed bins whose first bin includes the minimum.

    Repeated edges leave some segment empty and the labels no longer fit the
    data, so they are rejected with a clear error.
    """
    if len(set(edges)) != len(edges):
        raise ValueError(
            f"quantile edges {edges} repeat a value; the {len(labels)} segments are undefined "
            "for this data"
        )
    return right_closed_bins(c, edges, labels, include_lowest=True)


def histogram_range(lo: float | None, hi: float | None) -> tuple[float, float] | None:
    """The histogram span: observed min and max, widened by 0.5 each way when equal."""
    if lo is None or hi is None:
        return None
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def equal_width_histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Counts of ``column`` in ``n_bins`` equal-width bins between its min and max.

    Bins are left-closed and the last also holds the maximum; empty bins are
    kept.  The span is one small aggregate; the counts are a partial aggregate
    keyed by bin number, so the work is spread over all partitions.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    row = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    span = histogram_range(row["lo"], row["hi"])
    schema = T.StructType([
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("bin_start", T.DoubleType(), False),
        T.StructField("bin_end", T.DoubleType(), False),
        T.StructField("count", T.LongType(), False),
    ])
    if span is None:
        return spark.createDataFrame([], schema)
    lo, hi = span
    width = (hi - lo) / n_bins
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(n_bins - 1)).cast("int")
    counts = values.groupBy(idx.alias("bin")).agg(F.count("*").alias("count"))
    # The bins themselves: n_bins rows, a size fixed by the argument; the counts
    # hold at most n_bins rows too, so broadcasting them is bounded.
    edges = [lo + i * width for i in range(n_bins)] + [hi]
    bins = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(n_bins)],
        "bin int, bin_start double, bin_end double")
    out = (bins.join(F.broadcast(counts), "bin", "left")
           .select("bin", "bin_start", "bin_end",
                   F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
           .orderBy("bin"))
    return out
