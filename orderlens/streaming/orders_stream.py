"""Continuous ingestion of extract files with Structured Streaming.

Extract files land in a folder as they arrive.  Two streaming queries read
that folder, each with its own checkpoint so a restart resumes where it
stopped:

* :func:`ingest_raw` appends every arriving row, unchanged, to the raw
  table through Spark's file sink; the sink's log and the source's offsets
  in the checkpoint make each file land exactly once across restarts.
* :func:`process_arrivals` runs a ``foreachBatch`` step per micro-batch that
  (1) keeps each order id's first arrival, suppressing ids seen in any
  earlier batch; (2) adds the cleaned first arrivals to per-day partial
  revenue, so late rows revise their day whenever they come; (3) profiles
  how many days after its order date each row arrived.

Every output of a micro-batch is written to a ``_batch=<id>`` partition with
dynamic partition overwrite.  A batch that is replayed after a failure reads
the seen ids of earlier batches only and overwrites its own partition, so
the outputs are the same as if it had run once.  Seen ids never expire.

The seen-id lookup never moves the stored first rows.  For a batch much smaller
than the history their ids are scanned map-side against a broadcast of the
batch's ids, so it costs one columnar scan and no shuffle of the history; for a
larger batch the stored ids, and nothing else, are shuffled to its rows.  A state-store
dedup would cost per batch only, but Spark's ``dropDuplicates`` keeps an
arbitrary row when an id repeats inside one micro-batch, and a Python grouped
state function (which can pick the first row in file order) costs about a
millisecond per id, far more than the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.calendar import parse_date_strict, utc_date
from orderlens.functions.numeric import exact_value, rounded_ratio
from orderlens.operators.cleaning import nan_to_null, strip_dimensions, valid_rows
from orderlens.operators.dedup import drop_seen, keep_first
from orderlens.operators.marts import TOP_PRODUCTS
from orderlens.schema import RAW_COLUMNS
from orderlens.sources.tables import exists, short_splits

BATCH_COLUMN = "_batch"


def extract_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Arriving extract files as a stream, oldest file first.

    ``None`` takes all files that have landed since the last run as one micro-batch.  That
    suits deliveries of many files written side by side, whose rows are in no order of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader
            .option("recursiveFileLookup", "true")
            .parquet(landing)
            .select(*RAW_COLUMNS))


def ingest_raw(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append arriving rows to the raw table until the landed files are processed."""
    q = (stream.writeStream.format("parquet")
         .option("path", table)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q


class ArrivalOutputs:
    """Folders of the per-batch outputs under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.first_rows = f"{self.root}/first_arrivals"
        self.daily_parts = f"{self.root}/daily_parts"
        self.lag_parts = f"{self.root}/lag_parts"
        self.product_totals = f"{self.root}/product_totals"
        self.top_products = f"{self.root}/top_products"
        self.checkpoint = f"{self.root}/_checkpoint"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # The batch's own partition folder, so that a batch without rows leaves a readable table too.
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH_COLUMN) < batch_id)


def new_valid_orders(rows: DataFrame, outputs: ArrivalOutputs, batch_id: int) -> DataFrame:
    """Store the first rows of orders not seen in earlier batches; returns the valid ones, cleaned."""
    spark = rows.sparkSession
    firsts = keep_first(rows, "order_id")
    earlier = _earlier(spark, outputs.first_rows, batch_id)
    if earlier is not None:
        firsts = drop_seen(firsts, earlier, "order_id", keys=rows)
    _write_batch(firsts, outputs.first_rows, batch_id)
    new_firsts = spark.read.parquet(outputs.first_rows).where(F.col(BATCH_COLUMN) == batch_id)
    return strip_dimensions(valid_rows(nan_to_null(new_firsts.select(*RAW_COLUMNS))))


def arrival_step(outputs: ArrivalOutputs):
    """The ``foreachBatch`` function of :func:`process_arrivals`."""

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*RAW_COLUMNS)
        kept = new_valid_orders(rows, outputs, batch_id)
        daily = (kept.groupBy(parse_date_strict("order_date").alias("order_date"))
                 .agg(F.count("order_id").alias("nb_orders"),
                      F.sum(exact_value("total_revenue")).alias("revenue")))
        _write_batch(daily, outputs.daily_parts, batch_id)

        lag = (rows.where(F.col("order_date").isNotNull())
               .select(F.datediff(utc_date(F.col("_extracted_at")),
                                  F.to_date("order_date", "yyyy-MM-dd")).alias("lag_days"),
                       "_source_file")
               .groupBy("lag_days", "_source_file").agg(F.count("*").alias("nb_rows")))
        _write_batch(lag, outputs.lag_parts, batch_id)

    return step


PRODUCT_KEYS = ["product_id", "product_category"]


def top_products_step(outputs: ArrivalOutputs, k: int = TOP_PRODUCTS):
    """A ``foreachBatch`` function that publishes the current top ``k`` products after every batch.

    Each batch adds its new orders to the running totals of the batch before it, so its
    cost follows the batch and the catalogue, not the history of orders.  Totals keep
    every product, so one outside the ranking can still enter it.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = new_valid_orders(batch.select(*RAW_COLUMNS), outputs, batch_id)
        kept = kept.where(F.col("product_id").isNotNull())
        totals = kept.groupBy(*PRODUCT_KEYS).agg(
            F.sum(exact_value("total_revenue")).alias("revenue"), F.count("order_id").alias("nb_orders"),
            *[f.alias(f"{c}_{n}") for c in ("rating", "discount_percent")
              for n, f in (("sum", F.sum(exact_value(c))), ("count", F.count(c)))])
        if batch_id > 0:
            before = spark.read.parquet(f"{outputs.product_totals}/{BATCH_COLUMN}={batch_id - 1}")
            figures = [c for c in totals.columns if c not in PRODUCT_KEYS]
            totals = (before.unionByName(totals).groupBy(*PRODUCT_KEYS)
                      .agg(*[F.sum(c).cast(before.schema[c].dataType).alias(c) for c in figures]))
        _write_batch(totals, outputs.product_totals, batch_id)
        stored = spark.read.parquet(f"{outputs.product_totals}/{BATCH_COLUMN}={batch_id}")
        _write_batch(_ranked(stored, k), outputs.top_products, batch_id)

    return step


def _ranked(totals: DataFrame, k: int) -> DataFrame:
    def mean(c: str):
        return rounded_ratio(F.col(f"{c}_sum"), F.col(f"{c}_count"), 2)

    order = [F.desc("total_revenue"), F.asc("product_id"), F.asc("product_category")]
    top = (totals.select(*PRODUCT_KEYS, F.bround("revenue", 2).cast("double").alias("total_revenue"), "nb_orders",
                         mean("rating").alias("avg_rating"), mean("discount_percent").alias("avg_discount"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *top.columns)


def top_products(spark: SparkSession, outputs: ArrivalOutputs) -> DataFrame:
    """The ranking published by the latest batch."""
    published = spark.read.parquet(outputs.top_products)
    latest = published.agg(F.max(BATCH_COLUMN)).first()[0]
    return published.where(F.col(BATCH_COLUMN) == latest).drop(BATCH_COLUMN).orderBy("rank")


def process_arrivals(stream: DataFrame, outputs: ArrivalOutputs, step=arrival_step) -> StreamingQuery:
    """Run ``step`` (by default: dedup, daily revenue and lag) over every landed file, then stop."""
    with short_splits(stream.sparkSession):  # each batch is sorted to find first rows
        q = (stream.writeStream.foreachBatch(step(outputs))
             .option("checkpointLocation", outputs.checkpoint)
             .trigger(availableNow=True)
             .start())
        q.awaitTermination()
    return q


def first_arrivals(spark: SparkSession, outputs: ArrivalOutputs) -> DataFrame:
    """Each order id's first arriving row, over everything processed so far."""
    return spark.read.parquet(outputs.first_rows).select(*RAW_COLUMNS)


def daily_revenue(spark: SparkSession, outputs: ArrivalOutputs) -> DataFrame:
    """Orders and revenue per order date, summed over all batches' partials."""
    return (spark.read.parquet(outputs.daily_parts)
            .groupBy("order_date")
            .agg(F.sum("nb_orders").cast("long").alias("nb_orders"),
                 F.bround(F.sum("revenue"), 2).cast("double").alias("total_revenue"))
            .orderBy("order_date"))


def arrival_lag(spark: SparkSession, outputs: ArrivalOutputs) -> DataFrame:
    """Rows and distinct files per arrival lag in days."""
    return (spark.read.parquet(outputs.lag_parts)
            .groupBy("lag_days")
            .agg(F.sum("nb_rows").cast("long").alias("nb_rows"),
                 F.countDistinct("_source_file").alias("files"))
            .select(F.col("lag_days").cast("int"), "nb_rows", "files")
            .orderBy("lag_days"))


# Reference SQL (DuckDB dialect): after every file has arrived, the raw table is
# the extract unchanged and the daily figures equal those of the batch marts.
STREAM_RAW_INGEST_SQL = "SELECT * FROM order_extract"


def _daily_sql() -> str:
    from orderlens.operators.enrich import with_processed

    return with_processed("""
SELECT order_date, count(order_id) AS nb_orders,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue
FROM processed GROUP BY order_date
""")


STREAM_DAILY_REVENUE_SQL = _daily_sql()

# After every file has arrived, the lag profile covers every extract row with an
# order date: days from the order date to the (UTC) arrival date.
STREAM_ARRIVAL_LAG_SQL = """
SELECT CAST(date_diff('day', CAST(order_date AS DATE), CAST(_extracted_at AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS nb_rows, count(DISTINCT _source_file) AS files
FROM order_extract WHERE order_date IS NOT NULL
GROUP BY 1
"""
