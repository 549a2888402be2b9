"""Mention and hashtag trends over the message feed, overall and per sliding window.

A message is the set of rows sharing one ``msg_id`` (re-sends are exact copies
and count once).  Windows are ``length`` long and start at every multiple of
``slide`` since the epoch; with the defaults (6 s, 2 s) each message lies in
three windows.  All functions accept batch DataFrames; the per-window ones are
also used on each micro-batch of the streaming pipeline.

Plan shape: the de-duplication is one hash shuffle after a map-side partial
de-duplication, and every count is a partial plus final hash aggregate, so a
hot tag, a hot sender or a much re-sent message is combined inside each task
before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import is_hashtag, is_mention, tokens

WINDOW_LENGTH = "6 seconds"
WINDOW_SLIDE = "2 seconds"


def distinct_messages(posts: DataFrame) -> DataFrame:
    """One row per message.

    The feed's re-sends are exact copies (same id, time stamp and text), so a
    hash ``distinct`` over the three columns removes them.  Unlike a
    ``dropDuplicates`` on the id alone, whose "keep any row" buffer holds a
    string and forces a sort-based aggregate, this stays a partial + final
    hash aggregate.  ``resent_messages`` reports ids whose copies disagree.
    """
    return posts.select("msg_id", "ts", "value").distinct()


def message_tokens(messages: DataFrame) -> DataFrame:
    """One row per message and token: ``msg_id, pos, token`` (0-based positions)."""
    return messages.select("msg_id", F.posexplode(tokens("value")).alias("pos", "token")).select(
        "msg_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def _tag_filter(kind: str) -> Column:
    if kind == "mention":
        return is_mention("token")
    if kind == "hashtag":
        return is_hashtag("token")
    if kind == "tag":
        return is_mention("token") | is_hashtag("token")
    raise ValueError(f"unknown tag kind {kind!r}")


def tag_counts(messages: DataFrame, kind: str) -> DataFrame:
    """Occurrences of every mention or hashtag over all messages: ``token, n``."""
    return (
        messages.select(F.explode(tokens("value")).alias("token"))
        .where(_tag_filter(kind))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_by_distinct_count(counts: DataFrame, k: int = 10) -> DataFrame:
    """Rows whose count is among the ``k`` highest distinct counts, with a dense rank.

    Only the ``k`` largest distinct counts are ranked (a distributed top-k), so
    no step gathers all tags into one task; the ``k`` values are then broadcast.
    """
    top_values = counts.select("n").distinct().orderBy(F.desc("n")).limit(k)
    ranked = top_values.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"))).cast("int")
    )
    return counts.join(F.broadcast(ranked), "n").select("rank", "token", "n")


def with_windows(df: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Add one row per sliding window holding ``ts``: ``window_start, window_end``."""
    return df.withColumn("_w", F.window("ts", length, slide)).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "*"
    ).drop("_w")


def window_messages(messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    return with_windows(messages.select("msg_id", "ts", "value"), length, slide)


def window_tag_counts(
    messages: DataFrame, kind: str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Occurrences of each mention or hashtag per window: ``window_start, window_end, token, n``."""
    exploded = messages.select("ts", F.explode(tokens("value")).alias("token")).where(_tag_filter(kind))
    return (
        with_windows(exploded, length, slide)
        .groupBy("window_start", "window_end", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def window_totals(messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Messages and tokens per window that holds a message (idle windows are absent here)."""
    sized = messages.select("ts", F.size(tokens("value")).alias("_n"))
    return (
        with_windows(sized, length, slide)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("long").alias("total_tokens"))
    )


def window_start_bounds(df: DataFrame, slide_seconds: int = 2, length_seconds: int = 6) -> tuple[int, int] | None:
    """Epoch seconds of the first and last window start holding any ``ts`` of ``df``.

    A column-pruned min/max of ``ts``: copies share time stamps, so the raw
    table gives the same bounds as its de-duplicated messages.
    """
    row = df.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    slide_us = slide_seconds * 1_000_000
    first = (row["lo"] // slide_us) * slide_seconds - (length_seconds - slide_seconds)
    last = (row["hi"] // slide_us) * slide_seconds
    return int(first), int(last)


def fill_idle_windows(
    busy: DataFrame,
    zero_cols: list[str],
    keep_cols: list[str] | None = None,
    slide_seconds: int = 2,
    length_seconds: int = 6,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a row for every idle window between the first and the last busy one.

    ``zero_cols`` become 0 in idle windows, ``keep_cols`` stay null.  Only the
    two bounds reach the driver (pass them in when they are known more cheaply
    than from ``busy``); the window grid itself is a distributed ``range``
    joined back on its start.
    """
    spark = busy.sparkSession
    keep_cols = keep_cols or []
    if bounds is None:
        row = busy.agg(
            F.min(F.unix_seconds("window_start")).alias("lo"), F.max(F.unix_seconds("window_start")).alias("hi")
        ).first()
        bounds = None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))
    if bounds is None:
        return busy.select("window_start", "window_end", *zero_cols, *keep_cols)
    lo, hi = bounds
    grid = spark.range(lo // slide_seconds, hi // slide_seconds + 1).select(
        F.timestamp_seconds(F.col("id") * slide_seconds).alias("window_start")
    )
    filled = grid.join(busy.drop("window_end"), "window_start", "left")
    return filled.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_cols],
        *keep_cols,
    )


def window_top_tag(window_counts: DataFrame) -> DataFrame:
    """Per window: the highest count of one tag, how many tags share it and one of them.

    Tags are first grouped by their count, then the largest count of each
    window is taken, both with partial aggregates, so the counts are read once
    and a burst window is combined inside each task first.
    """
    tied = window_counts.groupBy("window_start", "window_end", "n").agg(
        F.count(F.lit(1)).alias("tied"), F.min("token").alias("top_hashtag")
    )
    top = tied.groupBy("window_start", "window_end").agg(F.max(F.struct("n", "tied", "top_hashtag")).alias("top"))
    return top.select("window_start", "window_end", "top.top_hashtag", F.col("top.n").cast("long").alias("top_count"), "top.tied")


def window_preview(messages: DataFrame, rows: int = 10, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The first ``rows`` messages of every window by arrival (``msg_id``) order.

    The rank filter lets Spark insert a group limit before the shuffle, so a
    crowded window is cut to ``rows`` rows inside each task first.
    """
    order = Window.partitionBy("window_start").orderBy("msg_id")
    return (
        with_windows(messages.select("msg_id", "ts", "value"), length, slide)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= rows)
        .select("window_start", "window_end", F.col("rank").cast("int"), "msg_id", "value")
    )


def window_entries(messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window and token: tag occurrences, plus a null-token row holding the window's token total.

    ``entries`` of the null-token row is the number of the window's messages.
    """
    toks = tokens("value")
    entry = "struct<token:string,n:bigint>"
    total = F.array(F.struct(F.lit(None).cast("string").alias("token"), F.size(toks).cast("long").alias("n"))).cast(f"array<{entry}>")
    tags = F.transform(
        F.filter(toks, lambda t: is_mention(t) | is_hashtag(t)),
        lambda t: F.struct(t.alias("token"), F.lit(1).cast("long").alias("n")),
    ).cast(f"array<{entry}>")
    rows = messages.select("ts", F.explode(F.concat(total, tags)).alias("_e")).select("ts", "_e.token", "_e.n")
    return with_windows(rows, length, slide).groupBy("window_start", "window_end", "token").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("entries")
    )


def entries_of_slots(slots: DataFrame, slide_seconds: int = 2, length_seconds: int = 6) -> DataFrame:
    """``window_entries`` from those of windows as long as the slide, which a window has several of.

    A count is passed on to its windows after it was added up, so messages are not repeated for each of them.
    """
    last = F.unix_seconds("window_start")
    starts = F.explode(F.sequence(last - (length_seconds - slide_seconds), last, F.lit(slide_seconds).cast("long")))
    summed = slots.select(starts.alias("start"), "token", "n", "entries").groupBy("start", "token").agg(
        F.sum("n").alias("n"), F.sum("entries").alias("entries")
    )
    start, end = (F.timestamp_seconds(F.col("start") + k) for k in (0, length_seconds))
    return summed.select(start.alias("window_start"), end.alias("window_end"), "token", "n", "entries")


def window_tag_shares(messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Each tag's count and share of all tokens per window, from a single pass over the messages.

    Every message contributes one entry per tag it holds and one entry with a
    null token carrying its total token count; one aggregate adds them up per
    window and token, and a window function over these sums attaches each
    window's total.  The feed is scanned and de-duplicated once.
    """
    return entry_shares(window_entries(messages, length, slide))


def entry_shares(summed: DataFrame) -> DataFrame:
    """``window_tag_shares`` from the sums that ``window_entries`` gives."""
    total = F.max(F.when(F.col("token").isNull(), F.col("n"))).over(Window.partitionBy("window_start"))
    return (
        summed.withColumn("total_tokens", total)
        .where(F.col("token").isNotNull())
        .select(
            "window_start",
            "window_end",
            "token",
            F.col("n").cast("long").alias("n"),
            F.col("total_tokens").cast("long").alias("total_tokens"),
            (F.col("n") / F.col("total_tokens")).alias("share"),
        )
    )


def resent_messages(posts: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with the copy count and whether all copies agree.

    Two hash aggregates: rows are first counted per distinct ``(msg_id, ts,
    value)`` variant (null values group together, so null agrees with null),
    then per id the variants and copies are added up; an id agrees when it has
    a single variant.
    """
    # The first aggregate combines identical copies inside each task before any
    # shuffle, so an id re-sent a huge number of times costs one row per task.
    variants = posts.groupBy("msg_id", "ts", "value").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("msg_id")
        .agg(F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") >= 2)
        .select("msg_id", "copies", (F.col("_variants") == 1).alias("same"))
    )


def window_trends(
    messages: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Per window, idle ones included: all tokens, distinct mentions and hashtags, the top hashtag.

    One pass over the feed: per window and token the same entries as
    ``window_tag_shares`` (tags, plus a null-token entry carrying each
    message's token count) are summed; per-window aggregates then give the
    totals and the top hashtag.  Ties for the top hashtag go to the smallest
    token.
    """
    return entry_trends(window_entries(messages, length, slide), bounds)


def entry_trends(summed: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """``window_trends`` from the sums that ``window_entries`` gives."""
    token = F.col("token")
    # Tokens of a window with the same count and kind become one row, of which the largest hashtag row is the top.
    kind = F.when(token.isNull(), "total").when(is_hashtag(token), "hashtag").otherwise("mention")
    tied = summed.groupBy("window_start", "window_end", kind.alias("kind"), "n").agg(
        F.count(F.lit(1)).alias("tags"), F.min("token").alias("first")
    )
    top = F.max(F.when(F.col("kind") == "hashtag", F.struct("n", "first")))
    joined = (
        tied.groupBy("window_start", "window_end")
        .agg(
            F.max(F.when(F.col("kind") == "total", F.col("n"))).alias("total_tokens"),
            F.sum(F.when(F.col("kind") == "mention", F.col("tags")).otherwise(0)).alias("mentions"),
            F.sum(F.when(F.col("kind") == "hashtag", F.col("tags")).otherwise(0)).alias("hashtags"),
            top.alias("top"),
        )
        .select("*", F.col("top.first").alias("top_hashtag"), F.col("top.n").alias("top_count"))
        .drop("top")
    )
    return fill_idle_windows(joined, ["total_tokens", "mentions", "hashtags"], ["top_hashtag", "top_count"], bounds=bounds)
