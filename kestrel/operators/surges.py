"""Hashtags that surge: far more frequent in a window than in the minute before it.

Hashtags are counted in slots as long as the windows' slide.  A window's count is the
sum of its slots, and the minute before it is a sum of slots too, so the messages are
read once and each count is a number per hashtag and slot, however hot the hashtag is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_hashtag, tokens

#: Seconds of a slot, a window and the time before it.
SLOT, LENGTH, BEFORE = 2, 6, 60


def slot_counts(messages: DataFrame) -> DataFrame:
    """``window_start, token, n``: how often each hashtag occurs in each slot that has it."""
    words = messages.select("ts", F.explode(tokens("value")).alias("token")).where(is_hashtag("token"))
    slot = F.window("ts", f"{SLOT} seconds").alias("slot")
    return words.groupBy(slot, "token").agg(F.count(F.lit(1)).alias("n")).select(F.col("slot.start").alias("window_start"), "token", "n")


def hashtag_surges(slots: DataFrame, at_least: int = 5, factor: int = 3) -> DataFrame:
    """Windows with ``at_least`` occurrences of a hashtag, more than ``factor`` times its average before.

    That average is the number of occurrences in the minute before the window, for as long as a window lasts.
    Returns ``window_start, window_end, token, n, before``.
    """
    counted = slots.select(F.unix_seconds("window_start").alias("slot"), "token", "n")
    starts = F.explode(F.sequence(F.col("slot") - (LENGTH - SLOT), F.col("slot"), F.lit(SLOT)))
    frequent = (
        counted.select(starts.alias("start"), "token", "n").groupBy("start", "token").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    )
    # The time before a window lies in two minutes at most, which makes the join one of equal keys.
    minutes = F.explode(F.sequence(F.floor((F.col("start") - BEFORE) / BEFORE), F.floor((F.col("start") - 1) / BEFORE)))
    earlier = counted.select("slot", "token", F.col("n").alias("earlier"), F.floor(F.col("slot") / BEFORE).alias("minute"))
    near = frequent.select("*", minutes.alias("minute")).join(earlier, ["token", "minute"], "left")
    inside = (F.col("slot") >= F.col("start") - BEFORE) & (F.col("slot") < F.col("start"))
    summed = near.groupBy("start", "token", "n").agg(F.coalesce(F.sum(F.when(inside, F.col("earlier"))), F.lit(0)).alias("before"))
    surging = summed.where(F.col("n") * (BEFORE // LENGTH) > F.col("before") * factor)
    start, end = (F.timestamp_seconds(F.col("start") + k) for k in (0, LENGTH))
    return surging.select(start.alias("window_start"), end.alias("window_end"), "token", "n", "before")
