"""Column lists and schemas of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of an order extract line, in file order.
SOURCE_COLUMNS = [
    "order_id",
    "order_date",
    "product_id",
    "product_category",
    "price",
    "discount_percent",
    "quantity_sold",
    "customer_region",
    "payment_method",
    "rating",
    "review_count",
    "discounted_price",
    "total_revenue",
]

# Lineage columns stamped on every raw row.
LINEAGE_COLUMNS = ["_extracted_at", "_source_file", "_line_no"]

RAW_COLUMNS = SOURCE_COLUMNS + LINEAGE_COLUMNS

# File order: the order in which extract lines were delivered.  Rows tied on
# all three are copies of the same line.
FILE_ORDER = ["_extracted_at", "_source_file", "_line_no"]

SOURCE_TYPES = {
    "order_id": T.LongType(),
    "order_date": T.StringType(),
    "product_id": T.LongType(),
    "product_category": T.StringType(),
    "price": T.DoubleType(),
    "discount_percent": T.DoubleType(),
    "quantity_sold": T.LongType(),
    "customer_region": T.StringType(),
    "payment_method": T.StringType(),
    "rating": T.DoubleType(),
    "review_count": T.LongType(),
    "discounted_price": T.DoubleType(),
    "total_revenue": T.DoubleType(),
}

SOURCE_SCHEMA = T.StructType([T.StructField(c, SOURCE_TYPES[c], True) for c in SOURCE_COLUMNS])

DOUBLE_COLUMNS = [c for c in SOURCE_COLUMNS if isinstance(SOURCE_TYPES[c], T.DoubleType)]
TEXT_DIMENSIONS = ["product_category", "customer_region", "payment_method"]

# Rows missing any of these cannot be reported on and are dropped by cleaning.
CRITICAL_COLUMNS = ["order_date", "product_category", "price", "total_revenue", "quantity_sold"]

# Columns added by enrichment, in output order.
DERIVED_COLUMNS = [
    "year",
    "month",
    "month_name",
    "quarter",
    "week",
    "day_of_week",
    "is_weekend",
    "revenue_per_unit",
    "discount_amount",
    "has_discount",
    "effective_margin",
    "price_coherent",
    "price_segment",
    "discount_segment",
    "rating_segment",
    "volume_segment",
    "is_top_revenue",
    "is_high_rating",
]

PROCESSED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# The reporting projection of processed orders, in its fixed order.
STAGING_COLUMNS = [
    "order_id",
    "order_date",
    "year",
    "month",
    "month_name",
    "quarter",
    "week",
    "day_of_week",
    "is_weekend",
    "product_id",
    "product_category",
    "price",
    "discount_percent",
    "discount_amount",
    "has_discount",
    "discounted_price",
    "effective_margin",
    "quantity_sold",
    "total_revenue",
    "revenue_per_unit",
    "customer_region",
    "payment_method",
    "rating",
    "review_count",
    "price_segment",
    "discount_segment",
    "rating_segment",
    "volume_segment",
    "is_top_revenue",
    "is_high_rating",
]
