"""Corpus pipeline: from raw documents to packed training rows.

Each stage takes all documents that the one before kept and returns the documents it
keeps, with their columns; the last returns packed token rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored
from orderlens.llm.cotraining import MIN_SCORE, fit_quality, score_quality
from orderlens.llm.decontamination import leaks_benchmark
from orderlens.llm.mixing import mix_sources, size_in_words
from orderlens.llm.packing import pack_documents
from orderlens.llm.simhash import simhash_groups


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.where(F.col("_quality.score") >= MIN_SCORE).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: a row with the smallest id, null ids last."""
    # Rows get a number of their own, as ids may be null or repeated; it must be stored to stay.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id")
            .join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row")))
    # The kept rows grow with the corpus, so the join never counts on broadcasting them.
    return rows.join(stored(kept, "kept").hint("merge"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return docs.where(~leaks_benchmark(F.col("text"), read_table(spark, data_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its share of all words."""
    mixed = mix_sources(docs, size_in_words(F.col("text")))
    return (mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def pack_rows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training rows."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_targets),
    ("token-ID / binary output", pack_rows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
