"""Mixing sources to target weights by entropy balancing.

Among all ways to repeat or thin out documents so that every source reaches its
token target, entropy balancing picks the one closest to the corpus as it is
(least relative entropy of the token mass).  The solution tilts each document's
prior rate exponentially, ``rate = min(cap, prior * exp(multiplier))``, and the
multipliers solve a convex dual problem by Newton's method.  Each Newton step is
a grouped aggregate in which all sources advance at once.  The rates are then
rounded into whole copies.  Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, read_table, stored

MAX_COPIES = 3
"""A document is taken at most this often, so a target is at most this many times its source's size."""

NEWTON_STEPS = 40
TOLERANCE = 1e-9
ROUNDING_BUCKETS = 16

UNIT = ["_size_class", "_rate_class", "_bucket"]
ADDED = ["_size", "_source_size", "_target", "_copies"]


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights 1, 2, 3, 1, 2, ..."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def capped_targets(sources: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """Share all tokens by ``weight``; what exceeds ``cap`` times a source's size is reshared.

    ``sources`` has one row per source: ``source``, ``source_size`` and ``weight``.  Sources
    fill up in the order of size per weight, so running sums give the final share.
    """
    before = (Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    room = F.lit(float(cap)) * F.col("source_size")
    return (sources
            .withColumn("_full", F.coalesce(F.sum(room).over(before), F.lit(0.0)))
            .withColumn("_gone", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            # the share of one unit of weight if exactly the sources before this one are full
            .withColumn("_share", (F.sum("source_size").over(everything) - F.col("_full"))
                        / (F.sum("weight").over(everything) - F.col("_gone")))
            .withColumn("_first", F.min(F.when(room >= F.col("_share") * F.col("weight"),
                                               F.struct("_gone", "_share"))).over(everything))
            .withColumn("target", F.least(room, F.col("_first._share") * F.col("weight")))
            .select("source", "source_size", "target"))


def balance(masses: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """Newton's method on the dual: (source, multiplier) at which each source meets its target.

    ``masses`` has the tokens (``size``) of each ``source`` and ``prior`` rate.
    """
    duals = targets.where("target > 0").select("source", "target", F.lit(0.0).alias("multiplier"))
    tilted = F.col("prior") * F.exp("multiplier")
    for _ in range(NEWTON_STEPS):
        reached = (masses.alias("m").join(duals.alias("t"), F.expr("m.source <=> t.source"))
                   .groupBy("t.source", "target", "multiplier")
                   .agg(F.sum(F.col("size") * F.least(tilted, F.lit(float(cap)))).alias("mass"),
                        F.sum(F.when(tilted < cap, F.col("size") * tilted).otherwise(0.0)).alias("slope")))
        gap = F.col("target") - F.col("mass")
        # Steps of at most 1 keep the exponential in range; a source with every document at
        # the cap has no slope and takes no step.
        step = F.when(F.col("slope") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gap / F.col("slope"))))
        step = F.when(F.abs(gap) > TOLERANCE * F.col("target"), step)
        duals = stored(reached.select("source", "target", (F.col("multiplier") + F.coalesce(step, F.lit(0.0)))
                                      .alias("multiplier"), F.coalesce(step, F.lit(0.0)).alias("step")), "duals")
        if duals.where("step <> 0").isEmpty():
            break
        duals = duals.drop("step")
    return duals.select("source", "multiplier")


def _copies_of_units(units: DataFrame, cap: int) -> DataFrame:
    """Whole copies for each rounding unit of a source, largest first, each making up for
    what rounding has left over so far; the units of one source are few at any input size."""
    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("tokens", *UNIT, "wanted"))))
    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies"))

    def step(state, unit):
        due = state["carry"] + unit["wanted"]
        copies = F.when(unit["tokens"] == 0, F.lit(1)).otherwise(
            F.greatest(F.lit(0), F.least(F.lit(cap), F.round(due / unit["tokens"]).cast("int"))))
        return F.struct((due - copies * unit["tokens"]).alias("carry"),
                        F.concat(state["copies"], F.array(copies)).alias("copies"))

    return (units.groupBy("source").agg(ordered.alias("units"))
            .withColumn("copies", F.aggregate("units", start, step, lambda s: s["copies"]))
            .select("source", F.inline(F.arrays_zip("units", "copies")))
            .select("source", *[F.col(f"units.{c}").alias(c) for c in UNIT], "copies"))


def mix_sources(docs: DataFrame, size: Column, prior: Column | None = None,
                weigh=cyclic_weights, cap: int = MAX_COPIES) -> DataFrame:
    """Add ``_size``, ``_source_size``, ``_target`` and ``_copies`` to every document.

    ``size`` gives a document's tokens; ``weigh`` adds ``weight`` (above 0) to the table of
    sources; ``prior`` is the rate to stay close to (above 0; 1 by default).  A null source
    is a source of its own.  Documents without tokens are taken once, as they change no
    total.  Equal rows with equal ids get equal copies, and reruns agree.  An empty table
    gives an empty one.  ``docs`` needs ``doc_id`` and ``source``; other columns stay, but for
    those named like an added one.
    """
    # The columns of a document travel as one, so that none of their names meets one used here.
    own = F.struct(*[f"`{c}`" for c in docs.columns if c not in ADDED])
    sized = docs.select("doc_id", "source", own.alias("_document"), size.alias("_size"),
                        (F.lit(1.0) if prior is None else prior).alias("_prior"))
    masses = stored(sized.groupBy("source", F.col("_prior").alias("prior"))
                    .agg(F.sum("_size").alias("size")), "masses")
    targets = stored(capped_targets(weigh(masses.groupBy("source").agg(F.sum("size").alias("source_size"))), cap),
                     "targets")
    rates = (targets.alias("t").join(balance(masses, targets, cap).alias("b"), F.expr("t.source <=> b.source"), "left")
             .select(F.col("t.source").alias("_of"), F.col("source_size").alias("_source_size"),
                     F.col("target").alias("_target"), "multiplier"))
    rates = stored(rates, "rates")
    tilted = (sized.join(rates, F.expr("source <=> _of"))
              .withColumn("_rate", F.coalesce(F.least(F.col("_prior") * F.exp("multiplier"), F.lit(float(cap))), F.lit(0.0)))
              .withColumns({"_size_class": F.floor(F.log2(F.col("_size") + 1.0)).cast("int"),
                            "_rate_class": F.floor(F.col("_rate") * 8).cast("int"),
                            "_bucket": F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDING_BUCKETS)).cast("int")}))
    units = (tilted.groupBy("source", *UNIT)
             .agg(F.sum(F.col("_size").cast("double")).alias("tokens"),
                  F.sum(F.col("_size") * F.round("_rate", 9)).alias("wanted")))
    copies = stored(_copies_of_units(units, cap).withColumnRenamed("source", "_of"), "copies")
    copies = copies.select("_of", *[F.col(c).alias(f"{c}_of") for c in UNIT], F.col("copies").alias("_copies"))
    same = F.expr("source <=> _of")
    for c in UNIT:
        same = same & (F.col(c) == F.col(f"{c}_of"))
    return tilted.drop("_of").join(copies, same).select("_document.*", *ADDED)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    sizes = stored(read_table(spark, data_dir, "documents")
                   .select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    return mix_sources(sizes, F.col("size")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))
