"""Where jobs keep their intermediate and stored tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another wrote, and so that lineage can
be cut with a reliable ``checkpoint()``.  Only a local session with no such
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session, creating one locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
                "checkpoints and stored tables"
            )
        configured = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_dir(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Used before a result is scanned several times (quantile passes, marts): the
    dedup shuffle above it runs once, each scan reads only the columns it uses,
    and a lost executor re-reads the table instead of recomputing the plan.
    """
    path = fresh_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
