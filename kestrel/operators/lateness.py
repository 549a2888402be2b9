"""Late arrivals: messages whose time stamp lags the running maximum of earlier arrivals.

Arrival order is ``msg_id`` order.  A message is late when its ``ts`` is more
than ``threshold`` seconds below the largest ``ts`` of all messages with a
smaller id.  The running maximum is an exclusive prefix maximum computed block
by block (see ``kestrel.operators.prefix``), so no step pulls the feed into one
task.  Copies of a message (same id and time stamp) are collapsed by a map-side
distinct before the blocks are cut, so a hugely re-sent id cannot crowd a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.prefix import exclusive_prefix, quantile_blocks


def id_blocks(df: DataFrame, id_col: str, blocks: int) -> DataFrame:
    """Add ``block``: the ordered block of ``id_col`` among ``blocks`` quantile ranges."""
    return quantile_blocks(df, id_col, blocks)


def prior_max(df: DataFrame, id_col: str, value_col: str, blocks: int, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``prior``: the maximum of ``value_col`` over rows with a strictly smaller ``id_col``."""
    return exclusive_prefix(df, id_col, value_col, "max", "prior", blocks, bounds)


def late_messages(
    posts: DataFrame, threshold_seconds: float = 10.0, blocks: int | None = None, earlier: int | None = None
) -> DataFrame:
    """Late messages: ``msg_id, ts, lag`` with lag in seconds behind the earlier maximum.

    ``earlier`` is the latest time stamp (microseconds) that arrived before ``posts``, if they continue a feed.
    """
    spark = posts.sparkSession
    n_blocks = blocks or max(8, 4 * spark.sparkContext.defaultParallelism)
    # Copies collapse map-side first, so a message re-sent a huge number of times
    # cannot crowd one block (equal ids always share a block).
    ids = posts.select("msg_id", "ts").distinct()
    with_prior = prior_max(ids, "msg_id", "ts", n_blocks)
    lag_us = F.greatest(F.unix_micros("prior"), F.lit(earlier).cast("long")) - F.unix_micros("ts")
    return (
        with_prior.where(lag_us > F.lit(int(threshold_seconds * 1_000_000)))
        .select("msg_id", "ts", (lag_us / F.lit(1_000_000.0)).alias("lag"))
        .dropDuplicates(["msg_id"])
    )
