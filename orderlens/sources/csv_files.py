"""Reading a folder of CSV files line by line, with each line's place in its file.

Spark cuts large text files into blocks that are read side by side, so no task
knows how many lines came before its own.  The lines are stored once with their
block, and a line's number is its place in the block plus the lines of all
earlier blocks of the file; a file of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every ``.csv`` file below ``folder``; ``file_name`` is its path."""
    # Paths come percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = materialize(
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n")
        .text(folder)
        .select(path.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_place"), F.regexp_replace("value", "\r$", "").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return (lines.join(blocks, ["file_name", "_block"])
            .select("file_name", (F.col("_place") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"))
