"""Jobs over the message feed (``posts``): tokens, tag counts, sliding windows, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import lateness, relations, surges, trends
from kestrel.operators.influence import influence
from kestrel.session import work_path
from kestrel.sources.tables import read_table


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with re-sent copies removed: one row per ``msg_id``."""
    return trends.distinct_messages(read_table(spark, tables_dir, "posts"))


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and token: ``msg_id, pos, token`` (Java-style split at single spaces)."""
    return trends.message_tokens(load_messages(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every mention (token starting with "@") over all messages: ``token, n``."""
    return trends.tag_counts(load_messages(spark, tables_dir), "mention")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every hashtag (token starting with "#") over all messages: ``token, n``."""
    return trends.tag_counts(load_messages(spark, tables_dir), "hashtag")


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Hashtags whose count is among the ``k`` highest distinct counts, with a shared dense rank."""
    return trends.top_by_distinct_count(hashtag_counts(spark, tables_dir), k)


def window_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once per 6-second window (sliding every 2 seconds) that holds its time."""
    return trends.window_messages(load_messages(spark, tables_dir))


def window_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` messages (by arrival, i.e. ``msg_id``) of every busy window."""
    return trends.window_preview(load_messages(spark, tables_dir), rows)


def window_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each mention per sliding window."""
    return trends.window_tag_counts(load_messages(spark, tables_dir), "mention")


def window_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each hashtag per sliding window."""
    return trends.window_tag_counts(load_messages(spark, tables_dir), "hashtag")


def window_top_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window with a hashtag: the top count, how many hashtags share it and one of them."""
    return trends.window_top_tag(window_hashtag_counts(spark, tables_dir))


def window_token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and tokens per window, from the first to the last busy window, idle ones as zero."""
    posts = read_table(spark, tables_dir, "posts")
    totals = trends.window_totals(load_messages(spark, tables_dir))
    return trends.fill_idle_windows(totals, ["messages", "total_tokens"], bounds=trends.window_start_bounds(posts))


def window_relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mention's and hashtag's share of all tokens of its window."""
    return trends.window_tag_shares(load_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: float = 10.0) -> DataFrame:
    """Messages more than ``threshold_seconds`` behind the latest time stamp of earlier arrivals."""
    return lateness.late_messages(read_table(spark, tables_dir, "posts"), threshold_seconds)


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that arrived more than once, with the copy count and whether the copies agree."""
    return trends.resent_messages(read_table(spark, tables_dir, "posts"))


def hashtag_surges(spark: SparkSession, tables_dir: str, at_least: int = 5, factor: int = 3) -> DataFrame:
    """Hashtags far more frequent in a window than in the minute before: ``window_start, window_end, token, n, before``."""
    return surges.hashtag_surges(surges.slot_counts(load_messages(spark, tables_dir)), at_least, factor)


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mentioned handle with its links, their distinct senders and its rank by influence."""
    return influence(load_messages(spark, tables_dir), work_path(spark, "mention-influence"))


def mention_replies(spark: SparkSession, tables_dir: str, limit_seconds: int = 60) -> DataFrame:
    """How many messages call each handle, how many it answers within the limit, and after how many seconds."""
    return relations.mention_replies(load_messages(spark, tables_dir), limit_seconds)


def related_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every hashtag the ones most closely related to it, by the messages that use both."""
    return relations.related_hashtags(load_messages(spark, tables_dir), k)


def message_window_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window from the first to the last busy one: totals, distinct tags, top hashtag."""
    posts = read_table(spark, tables_dir, "posts")
    return trends.window_trends(load_messages(spark, tables_dir), bounds=trends.window_start_bounds(posts))


# ----------------------------------------------------------------------------- equivalent SQL
# Token rule in SQL: Java-style split at single spaces (trailing empty tokens dropped).
_TOKENS = """CASE WHEN value IS NULL THEN []::VARCHAR[]
            WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END"""

_MESSAGES = "msgs AS (SELECT msg_id, any_value(ts) AS ts, any_value(value) AS value FROM posts GROUP BY msg_id)"

_WINDOWED = """win AS (
  SELECT m.*, to_timestamp(((epoch_us(ts) // 2000000) - k) * 2) AS window_start,
         to_timestamp(((epoch_us(ts) // 2000000) - k) * 2 + 6) AS window_end
  FROM msgs m, (VALUES (0), (1), (2)) AS ks(k))"""

MESSAGE_TOKENS_SQL = f"""
WITH {_MESSAGES}
SELECT msg_id, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT msg_id, {_TOKENS} AS toks FROM msgs) t,
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""

MENTION_COUNTS_SQL = f"""
WITH {_MESSAGES}, tok AS (SELECT unnest({_TOKENS}) AS token FROM msgs)
SELECT token, count(*)::BIGINT AS n FROM tok WHERE starts_with(token, '@') GROUP BY token
"""

HASHTAG_COUNTS_SQL = MENTION_COUNTS_SQL.replace("'@'", "'#'")

TOP_HASHTAGS_SQL = f"""
WITH counts AS ({HASHTAG_COUNTS_SQL}),
ranked AS (SELECT token, n, dense_rank() OVER (ORDER BY n DESC) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, token, n FROM ranked WHERE rank <= 10
"""

WINDOW_MESSAGES_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED}
SELECT window_start, window_end, msg_id, ts, value FROM win
"""

WINDOW_PREVIEW_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY msg_id) AS rank FROM win)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, msg_id, value FROM ranked WHERE rank <= 10
"""

WINDOW_MENTION_COUNTS_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED},
tok AS (SELECT window_start, window_end, unnest({_TOKENS}) AS token FROM win)
SELECT window_start, window_end, token, count(*)::BIGINT AS n
FROM tok WHERE starts_with(token, '@') GROUP BY ALL
"""

WINDOW_HASHTAG_COUNTS_SQL = WINDOW_MENTION_COUNTS_SQL.replace("'@'", "'#'")

WINDOW_TOP_HASHTAG_SQL = f"""
WITH counts AS ({WINDOW_HASHTAG_COUNTS_SQL}),
top AS (SELECT window_start, max(n) AS top_count FROM counts GROUP BY window_start)
SELECT c.window_start, any_value(c.window_end) AS window_end, min(c.token) AS top_hashtag,
       any_value(t.top_count)::BIGINT AS top_count, count(*)::BIGINT AS tied
FROM counts c JOIN top t ON c.window_start = t.window_start AND c.n = t.top_count
GROUP BY c.window_start
"""

WINDOW_TOKEN_TOTAL_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED},
busy AS (SELECT window_start, count(*) AS messages, sum(len({_TOKENS})) AS total_tokens FROM win GROUP BY window_start),
bounds AS (SELECT min(epoch(window_start))::BIGINT AS lo, max(epoch(window_start))::BIGINT AS hi FROM busy),
grid AS (SELECT to_timestamp(s) AS window_start FROM bounds, LATERAL (SELECT unnest(range(lo, hi + 1, 2)) AS s))
SELECT g.window_start, g.window_start + INTERVAL 6 SECOND AS window_end,
       coalesce(b.messages, 0)::BIGINT AS messages, coalesce(b.total_tokens, 0)::BIGINT AS total_tokens
FROM grid g LEFT JOIN busy b USING (window_start)
"""

WINDOW_RELATIVE_FREQUENCY_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED},
tok AS (SELECT window_start, window_end, unnest({_TOKENS}) AS token FROM win),
counts AS (SELECT window_start, window_end, token, count(*)::BIGINT AS n FROM tok
           WHERE starts_with(token, '@') OR starts_with(token, '#') GROUP BY ALL),
totals AS (SELECT window_start, sum(len({_TOKENS}))::BIGINT AS total_tokens FROM win GROUP BY window_start)
SELECT c.window_start, c.window_end, c.token, c.n, t.total_tokens, c.n / t.total_tokens AS share
FROM counts c JOIN totals t USING (window_start)
"""

LATE_MESSAGES_SQL = f"""
WITH {_MESSAGES},
prior AS (SELECT msg_id, ts, max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM msgs)
SELECT msg_id, ts, (epoch_us(p) - epoch_us(ts)) / 1000000.0 AS lag
FROM prior WHERE epoch_us(p) - epoch_us(ts) > 10000000
"""

RESENT_MESSAGES_SQL = """
SELECT msg_id, count(*)::BIGINT AS copies, count(DISTINCT (ts, value)) = 1 AS same
FROM posts GROUP BY msg_id HAVING count(*) >= 2
"""

MENTION_REPLIES_SQL = f"""
WITH {_MESSAGES},
words AS (SELECT msg_id, ts, list_filter({_TOKENS}, lambda t: t <> '') AS w FROM msgs),
calls AS (SELECT DISTINCT msg_id, ts, w[1] AS caller, unnest(list_filter(w[2:], lambda t: starts_with(t, '@'))) AS called
          FROM words WHERE starts_with(w[1], '@')),
others AS (SELECT * FROM calls WHERE caller <> called),
waits AS (SELECT c.msg_id, c.called, (min(epoch_us(a.ts)) - any_value(epoch_us(c.ts))) / 1000000.0 AS wait
          FROM others c LEFT JOIN others a ON a.caller = c.called AND a.called = c.caller
               AND a.ts > c.ts AND a.ts <= c.ts + INTERVAL 60 SECOND
          GROUP BY c.msg_id, c.called)
SELECT called AS handle, count(*)::BIGINT AS calls, count(wait)::BIGINT AS answered, avg(wait) AS mean_wait FROM waits GROUP BY called
"""

RELATED_HASHTAGS_SQL = f"""
WITH {_MESSAGES},
tags AS (SELECT DISTINCT msg_id, token FROM (SELECT msg_id, unnest({_TOKENS}) AS token FROM msgs) WHERE starts_with(token, '#')),
used AS (SELECT token, count(*) AS n FROM tags GROUP BY token),
pairs AS (SELECT a.token, b.token AS related, count(*)::BIGINT AS together
          FROM tags a JOIN tags b ON a.msg_id = b.msg_id AND a.token <> b.token GROUP BY ALL),
scored AS (SELECT p.*, together / (a.n + b.n - together) AS similarity
           FROM pairs p JOIN used a ON a.token = p.token JOIN used b ON b.token = p.related)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY token ORDER BY similarity DESC)::INTEGER AS rank FROM scored) WHERE rank <= 10
"""

HASHTAG_SURGES_SQL = f"""
WITH counts AS ({WINDOW_HASHTAG_COUNTS_SQL}),
tok AS (SELECT ts, unnest({_TOKENS}) AS token FROM (SELECT msg_id, any_value(ts) AS ts, any_value(value) AS value FROM posts GROUP BY msg_id)),
earlier AS (SELECT c.window_start, c.token, count(t.ts)::BIGINT AS before FROM counts c LEFT JOIN tok t
            ON t.token = c.token AND t.ts < c.window_start AND t.ts >= c.window_start - INTERVAL 60 SECOND
            WHERE c.n >= 5 GROUP BY ALL)
SELECT c.window_start, c.window_end, c.token, c.n, e.before
FROM counts c JOIN earlier e USING (window_start, token) WHERE c.n >= 5 AND c.n * 10 > e.before * 3
"""

MESSAGE_WINDOW_TRENDS_SQL = f"""
WITH {_MESSAGES}, {_WINDOWED},
tok AS (SELECT window_start, unnest({_TOKENS}) AS token FROM win),
counts AS (SELECT window_start, token, count(*) AS n FROM tok
           WHERE starts_with(token, '@') OR starts_with(token, '#') GROUP BY ALL),
kinds AS (SELECT window_start, count(*) FILTER (WHERE starts_with(token, '@')) AS mentions,
                 count(*) FILTER (WHERE starts_with(token, '#')) AS hashtags FROM counts GROUP BY window_start),
top AS (SELECT window_start, max(n) AS top_count, min(token) FILTER (WHERE TRUE) AS any_tag FROM counts
        WHERE starts_with(token, '#') GROUP BY window_start),
top_tag AS (SELECT c.window_start, min(c.token) AS top_hashtag, any_value(t.top_count) AS top_count
            FROM counts c JOIN top t ON c.window_start = t.window_start AND c.n = t.top_count
            WHERE starts_with(c.token, '#') GROUP BY c.window_start),
busy AS (SELECT window_start, sum(len({_TOKENS})) AS total_tokens FROM win GROUP BY window_start),
bounds AS (SELECT min(epoch(window_start))::BIGINT AS lo, max(epoch(window_start))::BIGINT AS hi FROM busy),
grid AS (SELECT to_timestamp(s) AS window_start FROM bounds, LATERAL (SELECT unnest(range(lo, hi + 1, 2)) AS s))
SELECT g.window_start, g.window_start + INTERVAL 6 SECOND AS window_end,
       coalesce(b.total_tokens, 0)::BIGINT AS total_tokens, coalesce(k.mentions, 0)::BIGINT AS mentions,
       coalesce(k.hashtags, 0)::BIGINT AS hashtags, tt.top_hashtag, tt.top_count::BIGINT AS top_count
FROM grid g LEFT JOIN busy b USING (window_start) LEFT JOIN kinds k USING (window_start)
     LEFT JOIN top_tag tt USING (window_start)
"""
