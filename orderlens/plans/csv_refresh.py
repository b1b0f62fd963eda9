"""Full refresh that starts from a folder of CSV order files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum
from orderlens.plans import elt
from orderlens.schema import RAW_COLUMNS
from orderlens.sources import feed
from orderlens.sources.csv_files import read_lines
from orderlens.sources.tables import read_table, write_table

# Files of one run share their extraction time, so their paths decide which row came first.
PATH_COLUMN = "_source_path"
CSV_FILE_ORDER = [PATH_COLUMN, "_line_no"]


def typed_rows_of_files(spark: SparkSession, folder: str, layout: elt.Layout,
                        extracted_at: dt.datetime | None = None) -> DataFrame:
    """Typed rows of all CSV files with their lineage; bad lines go to ``feed_quarantine``."""
    at = extracted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    write_table(feed.parse_lines(read_lines(spark, folder)), layout.table("feed_parsed"))
    parsed = read_table(spark, layout.table("feed_parsed"))
    write_table(feed.quarantined(parsed), layout.table("feed_quarantine"))
    return (feed.typed_rows(parsed)
            .withColumn("_extracted_at", F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
            .withColumn("_source_file", F.substring_index("file_name", "/", -1))
            .withColumnRenamed("line_no", "_line_no").withColumnRenamed("file_name", PATH_COLUMN)
            .select(*RAW_COLUMNS, PATH_COLUMN))


def refresh_from_csv(spark: SparkSession, folder: str, layout: elt.Layout) -> DataFrame:
    """Store all 17 tables from the CSV files below ``folder``; any failing stage stops the run.

    Returns (table_name, row_count, revenue) as stored.  Order dates that are not real
    dates count as missing, as the files are typed by hand in part.
    """
    elt.run_extract(spark, typed_rows_of_files(spark, folder, layout), layout, [PATH_COLUMN])
    elt.run_transform(spark, layout, file_order=CSV_FILE_ORDER, bad_dates_missing=True)
    elt.run_load(spark, layout)
    figures = [read_table(spark, layout.table(name))
               .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                    F.coalesce(exact_sum("total_revenue").cast("double"), F.lit(0.0)).alias("revenue"))
               for name in elt.ALL_TABLES]
    result = figures[0]
    for more in figures[1:]:
        result = result.union(more)
    return result
