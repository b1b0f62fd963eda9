"""Reading the input tables and storing layer tables.

Input tables are Parquet datasets named ``<data_dir>/<name>.parquet``.  Layer
tables are Parquet folders replaced as a whole: Spark's commit protocol
writes task output to a staging area and publishes it with ``_SUCCESS`` only
when the job commits, so readers that check the marker never see a
half-written table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import RAW_COLUMNS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order extract rows: 13 source columns and 3 lineage columns."""
    return read_input(spark, data_dir, "order_extract").select(*RAW_COLUMNS)


# Partition folders for which a write task keeps a file open at the same time.
OPEN_PARTITIONS = 32
# Stored bytes that a task reads where it has to sort the rows; in memory they take many times that.
SORTED_SPLIT_BYTES = 16 * 1024 * 1024
# Bytes of one row group in a stored file.  Only one task can read a row group, so a file of a
# single long one would go to one task however short the splits are.
ROW_GROUP_BYTES = 8 * 1024 * 1024


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_partitions(spark: SparkSession):
    """Let tasks that write partition folders keep a file open for each.

    By default a task sorts all its rows by folder first, which takes memory for every
    row; with more folders than ``OPEN_PARTITIONS`` only the remaining rows are sorted.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))


def short_splits(spark: SparkSession):
    """Let tasks read at most ``SORTED_SPLIT_BYTES`` each, so that they sort their rows in memory.

    Stored orders are packed tightly: a split of Spark's default size unpacks to gigabytes of
    rows, which a sort then spills to disk.
    """
    name = "spark.sql.files.maxPartitionBytes"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    return _setting(spark, name, f"{min(now, SORTED_SPLIT_BYTES)}b")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    writer = (df.write.mode("overwrite").option("compression", "zstd")
              .option("parquet.block.size", ROW_GROUP_BYTES))
    if not partition_by:
        writer.parquet(path)
        return
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table, refusing one whose write never committed.

    With ``schema`` the files are read with it instead of inferring one.
    """
    if not is_committed(spark, path):
        raise FileNotFoundError(f"table at {path} is missing or was not completely written")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when the table's write job committed (its ``_SUCCESS`` marker exists)."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record finished stages)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    return "".join(r.value for r in spark.read.text(path).collect())


def table_row_count(spark: SparkSession, path: str) -> int:
    """Stored row count of a committed table."""
    return read_table(spark, path).count()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for tools that want a plain path."""
    return path[len("file:"):] if path.startswith("file:") else path
