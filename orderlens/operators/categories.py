"""Normalising product categories to their accepted names.

Extracts spell one category in several ways: other letter case, outer blanks, or
a breadcrumb such as ``Electronics > Phones``.  The part before the first ``>``
decides which accepted name an order belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import UNICODE_WHITESPACE, strip_unicode
from orderlens.operators.cleaning import CLEAN_ORDERS_CTE

BREADCRUMB = ">"


def normalize_categories(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Cleaned orders with ``product_category`` replaced by the accepted name it stands for.

    Adds ``source_category`` (the value before) and ``is_accepted`` (whether a name
    matched); a category that matches none stays as it is.  Rows are neither added nor lost.
    """
    # Of names that differ only in case, the smallest counts, so a key has one name.
    names = (accepted.groupBy(F.lower("category_name").alias("_lowered"))
             .agg(F.min("category_name").alias("_name")))
    first_part = strip_unicode(F.substring_index("product_category", BREADCRUMB, 1))
    return (clean.withColumn("_lowered", F.lower(first_part))
            .join(names, "_lowered", "left")
            .withColumn("source_category", F.col("product_category"))
            .withColumn("product_category", F.coalesce("_name", "product_category"))
            .withColumn("is_accepted", F.col("_name").isNotNull())
            .select(*clean.columns, "source_category", "is_accepted"))


def category_mapping(normalized: DataFrame) -> DataFrame:
    """Each category that was changed or matched no accepted name, with its result and order count."""
    return (normalized.where((F.col("source_category") != F.col("product_category")) | ~F.col("is_accepted"))
            .groupBy("source_category", "product_category", "is_accepted")
            .agg(F.count("*").alias("nb_orders")))


# Reference SQL (DuckDB dialect) over the views ``order_extract`` and ``accepted_categories``.
CATEGORY_NAME_NORMALIZATION_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
names AS (
  SELECT lower(category_name) AS lowered, min(category_name) AS category_name
  FROM accepted_categories GROUP BY 1
)
SELECT order_id, product_category AS source_category,
       coalesce(category_name, product_category) AS product_category,
       category_name IS NOT NULL AS is_accepted, total_revenue
FROM clean LEFT JOIN names
  ON lowered = lower(trim(split_part(product_category, '{BREADCRUMB}', 1), '{UNICODE_WHITESPACE}'))
"""
