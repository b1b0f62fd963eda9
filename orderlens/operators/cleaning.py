"""Cleaning of raw order rows: dedup, critical nulls, sign and range checks, stripping.

The steps run in this order, which matters: dedup comes first, so an order
whose first delivered row is invalid is lost even when a later copy is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import UNICODE_WHITESPACE, strip_unicode
from orderlens.operators.dedup import flag_first, keep_first
from orderlens.schema import CRITICAL_COLUMNS, DOUBLE_COLUMNS, RAW_COLUMNS, TEXT_DIMENSIONS

# Inclusive ranges for the range check.
DISCOUNT_RANGE = (0, 100)
RATING_RANGE = (0, 5)

# Extra copies of one line are emitted in chunks of at most this many rows.
COPY_CHUNK = 1_000_000

# Rejection reasons, in the order the rules are applied.
REASONS = ["duplicate", "missing_critical", "not_positive", "out_of_range"]


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NaN counts as missing: turn it into null (``NaN > 0`` is true in Spark)."""
    cols = DOUBLE_COLUMNS if columns is None else columns
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def missing_critical() -> Column:
    cond = F.lit(False)
    for c in CRITICAL_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def not_positive() -> Column:
    return ~((F.col("price") > 0) & (F.col("total_revenue") > 0) & (F.col("quantity_sold") > 0))


def out_of_range() -> Column:
    ok = (F.col("discount_percent").between(*DISCOUNT_RANGE)
          & F.col("rating").between(*RATING_RANGE))
    return ~F.coalesce(ok, F.lit(False))


def strip_dimensions(df: DataFrame) -> DataFrame:
    return df.withColumns({c: strip_unicode(c) for c in TEXT_DIMENSIONS})


def valid_rows(df: DataFrame) -> DataFrame:
    """Steps after dedup: no critical nulls, positive amounts, values in range."""
    return df.where(~missing_critical() & ~not_positive() & ~out_of_range())


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """First row in file order per order_id, all columns unchanged."""
    return keep_first(raw, "order_id")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Deduplicated, valid, stripped order rows with the 16 raw columns."""
    firsts = nan_to_null(dedup_keep_first(raw.select(*RAW_COLUMNS)))
    return strip_dimensions(valid_rows(firsts)).select(*RAW_COLUMNS)


def clean_rejects(raw: DataFrame, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Every raw row cleaning removes, unchanged, with the first rule it failed.

    Rows that are not at their order's first file position are duplicates
    outright.  Rows at the first position are copies of one line: one copy
    stands for the order and is checked by the rules; the other copies are
    duplicates.  Together with ``clean_orders`` this holds every input row once.
    """
    flagged = flag_first(raw.select(*RAW_COLUMNS), "order_id")
    at_first = F.col("_at_first")
    # Later rows are duplicates, and a key with one row has no copies: both are
    # decided row by row.  Only first-position rows of keys with several rows
    # are grouped to count their copies, so that grouping shuffles the few
    # repeated orders only.
    decided = (flagged.where(~at_first | (F.col("_key_rows") == 1))
               .select(*RAW_COLUMNS, F.when(~at_first, F.lit("duplicate"))
                       .otherwise(_reason_reading_nan_as_null()).alias("reason"))
               .where(F.col("reason").isNotNull()))
    copies = (flagged.where(at_first & (F.col("_key_rows") > 1))
              .groupBy(*RAW_COLUMNS).agg(F.count("*").alias("_copies")))
    # One copy stands for the order and keeps its values (NaN included; the
    # rules read NaN as null); every other copy is a duplicate.  The extra
    # copies are emitted in chunks of at most ``copy_chunk`` rows, spread over
    # tasks before they are expanded, so a line delivered billions of times
    # never becomes one array or one task.  Chunk -1 is the standing copy.
    extra = F.col("_copies") - F.lit(1)
    n_chunks = F.ceil(extra / F.lit(copy_chunk)).cast("long")
    units = (copies.select(*RAW_COLUMNS, "_copies",
                           F.explode(F.sequence(F.lit(-1).cast("long"), n_chunks - F.lit(1))).alias("_chunk"))
             .repartition("_chunk", "_source_file", "_line_no"))
    chunk = F.col("_chunk")
    sized = units.select(
        *RAW_COLUMNS,
        F.when(chunk == -1, _reason_reading_nan_as_null()).otherwise(F.lit("duplicate")).alias("reason"),
        F.when(chunk == -1, F.lit(1).cast("long"))
        .otherwise(F.least(F.lit(copy_chunk).cast("long"), extra - chunk * F.lit(copy_chunk))).alias("_n"))
    grouped = (sized.where(F.col("reason").isNotNull())
               .select(*RAW_COLUMNS, "reason", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_i"))
               .drop("_i"))
    return decided.unionByName(grouped)


def _reason_reading_nan_as_null() -> Column:
    """First failing rule of a first-position row, reading NaN as null; null when kept."""
    def v(c: str) -> Column:
        return F.nanvl(F.col(c), F.lit(None).cast("double")) if c in DOUBLE_COLUMNS else F.col(c)

    missing = F.lit(False)
    for c in CRITICAL_COLUMNS:
        missing = missing | v(c).isNull()
    positive = (v("price") > 0) & (v("total_revenue") > 0) & (v("quantity_sold") > 0)
    in_range = F.coalesce(v("discount_percent").between(*DISCOUNT_RANGE)
                          & v("rating").between(*RATING_RANGE), F.lit(False))
    return (F.when(missing, "missing_critical")
            .when(~positive, "not_positive")
            .when(~in_range, "out_of_range"))


AUDIT_SCHEMA = "input_rows bigint, duplicates_removed bigint, rows_kept bigint, rows_removed bigint"


def audit_counts(input_rows: int, first_rows: int, kept_rows: int) -> tuple[int, int, int, int]:
    """(input rows, duplicates removed, rows kept, rows removed) from three counts."""
    return input_rows, input_rows - first_rows, kept_rows, input_rows - kept_rows


def clean_audit(raw: DataFrame) -> DataFrame:
    """One row: input rows, duplicates removed, rows kept, rows removed in total.

    One shuffle for the dedup and one aggregate over its output; the counts
    of kept and first rows come from the same pass.
    """
    firsts = nan_to_null(dedup_keep_first(raw.select(*RAW_COLUMNS)))
    total = raw.agg(F.count("*").alias("input_rows"))
    kept = firsts.agg(
        F.count("*").alias("first_rows"),
        F.count_if(~missing_critical() & ~not_positive() & ~out_of_range()).alias("rows_kept"))
    row_total = total.first()["input_rows"]
    return kept.select(
        F.lit(row_total).cast("long").alias("input_rows"),
        (F.lit(row_total) - F.col("first_rows")).cast("long").alias("duplicates_removed"),
        F.col("rows_kept").cast("long").alias("rows_kept"),
        (F.lit(row_total) - F.col("rows_kept")).cast("long").alias("rows_removed"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the cleaning queries return,
# over a view ``order_extract``; the tests compare the Spark results with it.

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NAN_FREE = ",\n    ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLUMNS else c
    for c in RAW_COLUMNS)

_WS = _sql_text(UNICODE_WHITESPACE)

# CTEs ``ranked`` (every raw row with its place in file order per order id),
# ``firsts`` (first row per order id, NaN as null) and ``clean`` (cleaned rows).
CLEAN_ORDERS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY _extracted_at, _source_file, _line_no) AS file_rank
  FROM order_extract
),
firsts AS (
  SELECT {_NAN_FREE}
  FROM ranked WHERE file_rank = 1
),
clean AS (
  SELECT order_id, order_date, product_id,
         trim(product_category, {_WS}) AS product_category,
         price, discount_percent, quantity_sold,
         trim(customer_region, {_WS}) AS customer_region,
         trim(payment_method, {_WS}) AS payment_method,
         rating, review_count, discounted_price, total_revenue,
         _extracted_at, _source_file, _line_no
  FROM firsts
  WHERE order_date IS NOT NULL AND product_category IS NOT NULL AND price IS NOT NULL
    AND total_revenue IS NOT NULL AND quantity_sold IS NOT NULL
    AND price > 0 AND total_revenue > 0 AND quantity_sold > 0
    AND coalesce(discount_percent BETWEEN 0 AND 100 AND rating BETWEEN 0 AND 5, false)
)"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT {", ".join(RAW_COLUMNS)} FROM ranked WHERE file_rank = 1
"""

CLEAN_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT * FROM clean
"""

CLEAN_AUDIT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT (SELECT count(*) FROM order_extract)::BIGINT AS input_rows,
       ((SELECT count(*) FROM order_extract) - (SELECT count(*) FROM firsts))::BIGINT
         AS duplicates_removed,
       (SELECT count(*) FROM clean)::BIGINT AS rows_kept,
       ((SELECT count(*) FROM order_extract) - (SELECT count(*) FROM clean))::BIGINT
         AS rows_removed
"""

_NN = {c: f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLE_COLUMNS else c
       for c in RAW_COLUMNS}

CLEAN_REJECTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
tagged AS (
  SELECT {", ".join(RAW_COLUMNS)},
    CASE
      WHEN file_rank > 1 THEN 'duplicate'
      WHEN {_NN['order_date']} IS NULL OR {_NN['product_category']} IS NULL
        OR {_NN['price']} IS NULL OR {_NN['total_revenue']} IS NULL
        OR {_NN['quantity_sold']} IS NULL THEN 'missing_critical'
      WHEN NOT ({_NN['price']} > 0 AND {_NN['total_revenue']} > 0
                AND {_NN['quantity_sold']} > 0) THEN 'not_positive'
      WHEN NOT coalesce({_NN['discount_percent']} BETWEEN 0 AND 100
                        AND {_NN['rating']} BETWEEN 0 AND 5, false) THEN 'out_of_range'
    END AS reason
  FROM ranked
)
SELECT * FROM tagged WHERE reason IS NOT NULL
"""
