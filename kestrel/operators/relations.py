"""Relations between handles and between hashtags, from the messages that hold both.

* ``mention_replies``: how often and how quickly a handle answers those who mention it;
* ``related_hashtags``: the hashtags most often used together with each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import is_hashtag, is_mention, tokens


def calls(messages: DataFrame) -> DataFrame:
    """``caller, called, at``: each message once for every other handle that it mentions after its sender.

    The sender is the first non-empty token, if that is a mention; ``at`` is in microseconds.
    """
    words = messages.select(F.unix_micros("ts").alias("at"), F.filter(tokens("value"), lambda t: t != "").alias("words"))
    caller = F.get("words", F.lit(0))
    mentioned = F.array_distinct(F.filter(F.slice("words", 2, F.size("words")), is_mention))
    sent = words.where(is_mention(caller)).select(caller.alias("caller"), F.explode(mentioned).alias("called"), "at")
    return sent.where("caller != called")


def mention_replies(messages: DataFrame, limit_seconds: int = 60) -> DataFrame:
    """``handle, calls, answered, mean_wait`` for every handle that a message calls.

    The answer to a call is the called handle's first later message that calls the caller, within the limit.
    Calls and answers of two handles lie in one sorted list for each stretch of time as long as the limit;
    an answer is also listed in the stretch before its own.  So no call is paired with more than one answer.
    """
    limit = limit_seconds * 1_000_000
    stretch = F.floor(F.col("at") / limit)
    sent = calls(messages)
    asked = sent.select("caller", "called", "at", stretch.alias("stretch"), F.lit(False).alias("answer"))
    answers = sent.select(
        F.col("called").alias("caller"), F.col("caller").alias("called"), "at", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), F.lit(True).alias("answer")
    )
    later = Window.partitionBy("caller", "called", "stretch").orderBy("at").rangeBetween(1, limit)
    wait = (F.min(F.when(F.col("answer"), F.col("at"))).over(later) - F.col("at")) / 1e6
    waits = asked.unionAll(answers).select("called", "answer", wait.alias("wait")).where("not answer")
    return waits.groupBy(F.col("called").alias("handle")).agg(
        F.count(F.lit(1)).alias("calls"), F.count("wait").alias("answered"), F.avg("wait").alias("mean_wait")
    )


def related_hashtags(messages: DataFrame, k: int = 10) -> DataFrame:
    """The hashtags used together with each one, down to rank ``k``: ``token, related, together, similarity, rank``.

    Similarity is the share of the messages with either hashtag that have both.  Equal ones share a rank.
    """
    tags = messages.select(F.array_sort(F.array_distinct(F.filter(tokens("value"), is_hashtag))).alias("tags"))
    used = tags.select(F.explode("tags").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("messages"))

    def others(tag: Column, place: Column) -> Column:
        return F.transform(F.slice("tags", place + 2, F.size("tags")), lambda other: F.struct(tag.alias("a"), other.alias("b")))

    pairs = tags.where(F.size("tags") > 1).select(F.explode(F.flatten(F.transform("tags", others))).alias("pair"))
    counted = pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("together"))
    for name in ("a", "b"):
        counted = counted.join(used.select(F.col("token").alias(name), F.col("messages").alias(f"with_{name}")), name)
    either = F.col("with_a") + F.col("with_b") - F.col("together")
    scored = counted.select("a", "b", "together", (F.col("together") / either).alias("similarity"))
    directions = F.explode(F.array(F.struct(F.col("a").alias("token"), F.col("b").alias("related")), F.struct(F.col("b").alias("token"), F.col("a").alias("related"))))
    both = scored.select(directions.alias("pair"), "together", "similarity").select("pair.token", "pair.related", "together", "similarity")
    rank = F.rank().over(Window.partitionBy("token").orderBy(F.desc("similarity")))
    return both.withColumn("rank", rank).where(F.col("rank") <= k)
