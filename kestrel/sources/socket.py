"""Message lines from a network text stream, stamped with their arrival time.

Spark's socket source reads lines from ``host:port`` (a line ends at ``\\n``,
``\\r\\n`` or ``\\r``) and, with ``includeTimestamp``, stamps each with the time
it was received.  It keeps no replayable offsets, so it suits live feeds and
demos; for exactly-once processing land the feed as files (or a log such as
Kafka) and read that with ``kestrel.streaming.feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming DataFrame ``value, received_at`` of the lines sent to ``host:port``."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("value"), F.col("timestamp").alias("received_at"))


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Socket lines shaped like the feed: ``ts`` is the arrival time, ``value`` the line."""
    return read_socket_lines(spark, host, port).select(F.col("received_at").alias("ts"), "value")
