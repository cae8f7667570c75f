"""Helpers shared by the operators: size-checked broadcast and shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (county aliases, term lists, zone cells) are broadcast only
# when a count proves them at most this many rows; larger ones take the
# shuffle path of the same join.
MAX_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit+1 rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast for a lookup side only after checking its row count
    (at most ``limit`` rows, MAX_BROADCAST_ROWS by default)."""
    return F.broadcast(df) if row_count_at_most(df, MAX_BROADCAST_ROWS if limit is None else limit) else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer
    partitions than the cluster has cores (e.g. one large row group), so
    CPU-heavy row-local work such as text parsing runs in parallel.  A large
    input already has many partitions and is returned unchanged, unshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read and write it, so tables written there survive
    the loss of any one machine.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's table."""
    return f"{shared_dir(spark)}/placestats/{name}-{uuid.uuid4().hex[:12]}"
