"""Sizing: broadcast a join side only when its size is checked, and deal large
tables out to more tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension (rows) that is shipped to every task.  Stations and
#: parameter/unit pairs are a few thousand rows in practice; above the bound
#: the join falls back to a shuffle join, which adaptive execution can still
#: split when keys are skewed.
BROADCAST_MAX_ROWS = 500_000
#: Rows that a task gets on average at most where it may have to hold them all.
TASK_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, cutting lineage
    so later actions and retries do not recompute its inputs."""
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    ``df`` should already be materialised: the check is a count over it.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def dealt_out(df: DataFrame, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows with equal ``keys`` in the same partition, in so many partitions that
    each has about ``task_rows`` rows at most.

    ``df`` should be a stored table: its rows are counted first, which reads only
    the footers of Parquet files.  Up to the session's number of shuffle
    partitions, adaptive execution joins small ones.
    """
    needed = -(-df.count() // task_rows)
    if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(needed, *keys)
    return df.repartition(*keys)
