"""Influence of handles: a handle ranks high when highly ranked senders mention it.

The links are counted per pair of handles first, so a busy sender or a famous handle
is a number and not many rows.  Each step is a join and a sum over the pairs.  After
a few steps the weights are written to a table that the next ones read, which keeps
plans short and lets lost executors recover; only their sum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_mention, tokens
from kestrel.operators.trends import tag_counts
from kestrel.sinks.files import write_table

#: Steps between two written tables.
STEPS = 8


def mention_links(messages: DataFrame) -> DataFrame:
    """``sender, handle, n``: how often a sender's messages mention a handle.

    The sender is a message's first non-empty token, if that is a mention; every later mention is a link.
    """
    words = messages.select(F.filter(tokens("value"), lambda t: t != "").alias("words"))
    sender = F.get("words", F.lit(0))
    later = F.filter(F.slice("words", 2, F.size("words")), is_mention)
    links = words.where(is_mention(sender)).select(sender.alias("sender"), F.explode(later).alias("handle"))
    return links.groupBy("sender", "handle").agg(F.count(F.lit(1)).alias("n"))


def influence(messages: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``handle, mentioned, mentioned_by, rank`` for every mention; the ranks sum to one.

    A sender passes its rank on in equal parts along its links; handles without links pass theirs to all.
    Weights start at one and only grow: each becomes one plus ``damping`` times what its links bring.
    Once a round adds less than ``tolerance`` of their sum, the ranks are the weights' shares of it, as
    what is passed to all raises every rank by the same factor.
    """
    counted = write_table(mention_links(messages), f"{work_dir}/counts")
    sent = counted.groupBy("sender").agg(F.sum("n").alias("sent"))
    parts = counted.join(sent, "sender").select("sender", "handle", (F.col("n") / F.col("sent")).alias("part"))
    links = write_table(parts, f"{work_dir}/links")
    weights = links.select("handle", F.lit(1.0).alias("weight")).distinct()
    before, total, rounds = -1.0, 0.0, 0
    while total - before > tolerance * total:
        for _ in range(STEPS):
            senders = weights.withColumnRenamed("handle", "sender")
            passed = F.sum(F.col("part") * F.coalesce("weight", F.lit(1.0)))
            weights = links.join(senders, "sender", "left").groupBy("handle").agg((1 + damping * passed).alias("weight"))
        rounds += 1
        weights = write_table(weights, f"{work_dir}/weights-{rounds}")
        before, total = total, weights.agg(F.sum("weight")).first()[0] or 0.0
    received = counted.groupBy("handle").agg(F.sum("n").alias("mentioned"), F.count(F.lit(1)).alias("mentioned_by"))
    everyone = tag_counts(messages, "mention").select(F.col("token").alias("handle"))
    weighed = everyone.join(received, "handle", "left").join(weights, "handle", "left").fillna(0, ["mentioned", "mentioned_by"])
    weighed = write_table(weighed.fillna(1.0, ["weight"]), f"{work_dir}/weighed")
    whole = weighed.agg(F.sum("weight")).first()[0]
    return weighed.select("handle", "mentioned", "mentioned_by", (F.col("weight") / F.lit(whole)).alias("rank"))
