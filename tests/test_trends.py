"""Message trends over sliding windows, on a small hand-built feed."""

import datetime

from pyspark.sql import functions as F

from kestrel.operators import lateness, trends

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

# A made-up five-message feed, seconds after 2024-01-01 00:00 UTC.
FEED = [(1, 0, "@ana likes #red"), (2, 1, "@bo buys #red"), (3, 2, "@ana sells #blue"), (4, 5, "@bo hates @ana"), (5, 6, "@ana buys #green")]


def feed(spark, rows=FEED):
    data = [(i, T0 + datetime.timedelta(seconds=s), v) for i, s, v in rows]
    return spark.createDataFrame(data, "msg_id long, ts timestamp, value string")


def secs(ts):
    return int((ts - T0.replace(tzinfo=None)).total_seconds()) if ts.tzinfo is None else int((ts - T0).total_seconds())


def test_window_totals_and_tags(spark):
    msgs = feed(spark)
    totals = {secs(r.window_start): r.total_tokens for r in trends.window_totals(msgs).collect()}
    assert totals == {-4: 6, -2: 9, 0: 12, 2: 9, 4: 6, 6: 3}
    mentions = {(secs(r.window_start), r.token): r.n for r in trends.window_tag_counts(msgs, "mention").collect()}
    assert mentions[(0, "@ana")] == 3 and mentions[(0, "@bo")] == 2 and mentions[(2, "@bo")] == 1
    tops = {secs(r.window_start): (r.top_hashtag, r.top_count, r.tied) for r in trends.window_top_tag(trends.window_tag_counts(msgs, "hashtag")).collect()}
    assert tops == {-4: ("#red", 2, 1), -2: ("#red", 2, 1), 0: ("#red", 2, 1), 2: ("#blue", 1, 2), 4: ("#green", 1, 1), 6: ("#green", 1, 1)}


def test_idle_windows_are_filled_with_zero(spark):
    rows = [(1, 0, "a"), (2, 20, "b c")]
    filled = trends.fill_idle_windows(trends.window_totals(feed(spark, rows)), ["messages", "total_tokens"]).collect()
    by_start = {secs(r.window_start): (r.messages, r.total_tokens) for r in filled}
    assert sorted(by_start) == list(range(-4, 21, 2))
    assert by_start[6] == (0, 0) and by_start[20] == (1, 2) and by_start[0] == (1, 1)


def test_resends_count_once(spark):
    rows = FEED + [(3, 2, "@ana sells #blue")]
    msgs = trends.distinct_messages(feed(spark, rows))
    counts = {r.token: r.n for r in trends.tag_counts(msgs, "hashtag").collect()}
    assert counts == {"#red": 2, "#blue": 1, "#green": 1}
    resent = trends.resent_messages(feed(spark, rows)).collect()
    assert [(r.msg_id, r.copies, r.same) for r in resent] == [(3, 2, True)]


def test_resent_with_differing_copies_and_nulls(spark):
    rows = [(1, 0, None), (1, 0, None), (2, 1, "x"), (2, 1, "y"), (3, 2, "z")]
    got = {r.msg_id: (r.copies, r.same) for r in trends.resent_messages(feed(spark, rows)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_late_messages_against_brute_force(spark):
    import random

    rng = random.Random(7)
    rows, t = [], 0.0
    for i in range(400):
        t += rng.uniform(0, 2)
        lag = rng.choice([0, 0, 0, 0, 30, 12, 5])
        rows.append((i * 3 + 1, t - lag, "m"))
    data = [(i, T0 + datetime.timedelta(seconds=s), v) for i, s, v in rows]
    df = spark.createDataFrame(data, "msg_id long, ts timestamp, value string")
    got = {r.msg_id: round(r.lag, 6) for r in lateness.late_messages(df, 10.0, blocks=7).collect()}
    expected, best = {}, None
    for i, s, _ in sorted(rows):
        if best is not None and best - s > 10.0:
            expected[i] = round(best - s, 6)
        best = s if best is None else max(best, s)
    assert got.keys() == expected.keys()
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-5


def test_preview_ranks_by_arrival(spark):
    rows = [(i, 0, f"m{i}") for i in range(15, 0, -1)]
    got = trends.window_preview(feed(spark, rows), 10).where(F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
    assert [r.msg_id for r in got] == list(range(1, 11))


def test_late_messages_of_tiny_and_empty_inputs(spark):
    assert lateness.late_messages(feed(spark, []), 10.0).count() == 0
    one = feed(spark, [(1, 100, "a"), (2, 50, "b")])
    assert [(r.msg_id, r.lag) for r in lateness.late_messages(one, 10.0).collect()] == [(2, 50.0)]


def test_a_message_resent_thousands_of_times_counts_once(spark):
    # Made-up feed: message 2 arrives 3,000 times among ordinary ones.
    rows = [(1, 0, "@a #x"), *[(2, 1, "@b #x #y")] * 3000, (3, 30, "@c #y"), (4, 5, "@d")]
    df = feed(spark, rows).repartition(4)
    msgs = trends.distinct_messages(df)
    assert {r.token: r.n for r in trends.tag_counts(msgs, "hashtag").collect()} == {"#x": 2, "#y": 2}
    assert [(r.msg_id, r.copies, r.same) for r in trends.resent_messages(df).collect()] == [(2, 3000, True)]
    assert [(r.msg_id, r.lag) for r in lateness.late_messages(df, 10.0, blocks=3).collect()] == [(4, 25.0)]


def test_windows_add_up_their_slots(spark):
    msgs = feed(spark, [*FEED, (6, -3, None), (7, 90, "@ana #red #red")])
    slots = trends.window_entries(msgs, length=trends.WINDOW_SLIDE)
    assert sorted(map(str, trends.entries_of_slots(slots).collect())) == sorted(map(str, trends.window_entries(msgs).collect()))
