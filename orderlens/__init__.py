"""orderlens: Spark-native batch analytics for e-commerce order extracts.

The package turns raw daily order extracts into a cleaned and enriched
order table, then into staging, intermediate and mart tables, data-quality
reports, exploratory aggregates and dashboard measures.  Every step is a
DataFrame function that Catalyst plans and Spark runs in parallel.

Sub-packages:

* ``functions`` - column expressions: exact sums and rounding, Unicode
  stripping, calendar columns, bins and distributed exact quantiles.
* ``sources`` - reading the order tables, parsing raw CSV feed lines,
  storing tables and exporting CSV.
* ``operators`` - dedup, cleaning, enrichment, marts, quality, EDA, BI.
* ``plans`` - the layered refresh (raw, processed, marts), its restartable
  form and the incremental upsert.
* ``streaming`` - Structured Streaming ingestion and continuous marts.
"""

__version__ = "0.1.0"
