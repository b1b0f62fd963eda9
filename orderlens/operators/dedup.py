"""Keep the first row in file order for each key.

Rows of an order can be re-sent in later files, so the row that counts is the
first one delivered.  File order is ``(_extracted_at, _source_file,
_line_no)``; rows tied on all three are copies of one line, so any of them
may stand for it.  Null keys form one group.

``keep_first`` ranks rows inside each key with ``row_number() == 1``.  Catalyst
turns that filter into a ``WindowGroupLimit`` on both sides of the shuffle, so
each map task sends at most one row per key: a key holding a third of all
rows costs one row per map task, not a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schema import FILE_ORDER


def keep_first(df: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` (nulls as one value): the first in ``order``."""
    order = FILE_ORDER if order is None else order
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1)
            .drop("_first_rank"))


def first_position(df: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """Per key, the file position of its first row, as columns ``_first_<col>``,
    and the key's number of rows as ``_key_rows``.

    A plain grouped ``min`` of a struct: partial aggregation collapses hot keys
    before the shuffle.
    """
    order = FILE_ORDER if order is None else order
    pos = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return (df.groupBy(key).agg(pos, F.count("*").alias("_key_rows"))
            .select(F.col(key).alias("_first_key"),
                    *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in order], "_key_rows"))


def flag_first(df: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """Every row with ``_at_first``: true when it sits at its key's first file position,
    and ``_key_rows``, the number of rows of its key.

    Copies of the first line are all flagged; callers that need exactly one
    first row count the copies, which only keys with several rows can have.

    The first position per key is a grouped aggregate, which partial
    aggregation collapses before the shuffle however many rows a key has; the
    rows then meet it in a join on the key.  A hot key (the null id, or any id
    holding a large share of rows) makes one skewed partition on the row side
    only, which adaptive execution splits while replicating the single
    matching position row, so no task receives the whole key.
    """
    order = FILE_ORDER if order is None else order
    firsts = first_position(df, key, order)
    joined = df.join(firsts, df[key].eqNullSafe(firsts["_first_key"]), "inner")
    same: Column = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"_first_{c}"))
    return joined.withColumn("_at_first", same).drop("_first_key", *[f"_first_{c}" for c in order])


# Largest number of new rows whose keys are broadcast to probe the stored keys.
MAX_PROBE_KEYS = 2_000_000
# The stored keys are probed, not moved, when they are this many times the new rows.
MOVED_HISTORY = 8


def drop_seen(new: DataFrame, seen: DataFrame, key: str = "order_id",
              max_probe_keys: int = MAX_PROBE_KEYS, keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``new`` whose key (nulls as one value) does not occur in ``seen``.

    ``seen`` grows with history while ``new`` is one batch.  For a small batch the
    stored keys are scanned map-side against a broadcast of the batch's keys: that
    finds the few batch keys already seen without moving the history, and a small
    anti join removes them.  A batch that is too large for a broadcast, or not much
    smaller than the history, meets the stored keys in a shuffled anti join.  It
    joins on plain equality, so rows that :func:`keep_first` has already dealt out
    and sorted by the key stay where they are, and only the stored keys move.

    Where ``new`` is itself the result of a shuffle, ``keys`` can name the rows it was
    made from: their count is taken instead, and the probe reads their key column alone.
    """
    probe = (new if keys is None else keys).select(F.col(key).alias("_probe"))
    stored = seen.select(F.col(key).alias("_seen"))
    n = probe.count()
    if n <= max_probe_keys and stored.count() > MOVED_HISTORY * n:
        probe = probe.distinct()
        hits = stored.join(F.broadcast(probe), stored["_seen"].eqNullSafe(probe["_probe"]), "left_semi")
        return new.join(hits, new[key].eqNullSafe(hits["_seen"]), "left_anti")
    unseen = new.join(stored, new[key] == stored["_seen"], "left_anti")
    # A null key equals nothing, so the join keeps it.
    return unseen if stored.where(F.col("_seen").isNull()).isEmpty() else unseen.where(F.col(key).isNotNull())
