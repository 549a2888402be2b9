"""Influence of handles and sentiment of hashtags, against plain versions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import term_bucket
from kestrel.plans import messages, reviews


def feed_tokens(spark, tables_dir):
    """Tokens of every message, in order."""
    by_id = defaultdict(list)
    for r in messages.message_tokens(spark, tables_dir).orderBy("msg_id", "pos").collect():
        by_id[r.msg_id].append(r.token)
    return by_id


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_influence_solves_its_equation(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    links, handles = Counter(), set()
    for words in feed_tokens(spark, tables_dir).values():
        handles |= {w for w in words if w.startswith("@")}
        words = [w for w in words if w]
        if words and words[0].startswith("@"):
            links.update((words[0], w) for w in words[1:] if w.startswith("@"))
    got = {r.handle: r for r in messages.mention_influence(spark, tables_dir).collect()}
    assert set(got) == handles
    assert sum(r.rank for r in got.values()) == pytest.approx(1)
    sent, mentioned, senders, gained = Counter(), Counter(), Counter(), Counter()
    for (sender, _), n in links.items():
        sent[sender] += n
    for (sender, handle), n in links.items():
        mentioned[handle] += n
        senders[handle] += 1
        gained[handle] += got[sender].rank * n / sent[sender]
    idle = sum(r.rank for h, r in got.items() if not sent[h])
    for h, r in got.items():
        assert (r.mentioned, r.mentioned_by) == (mentioned[h], senders[h])
        assert r.rank == pytest.approx(0.15 / len(got) + 0.85 * (gained[h] + idle / len(got)), abs=1e-9)


def test_hashtag_sentiment_is_the_mean_over_its_messages(spark, small_dir, monkeypatch):
    # Any weights will do here; training has tests of its own.
    weights = [((b * 7919) % 101 - 50) / 50 for b in range(reviews.BUCKETS)]
    monkeypatch.setattr(reviews, "trained_weights", lambda features: np.array(weights))
    by_id = feed_tokens(spark, small_dir)
    words = sorted({w for ws in by_id.values() for w in ws})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    bucket = {r.word: r.bucket for r in frame.select("word", term_bucket(F.col("word"), reviews.BUCKETS).alias("bucket")).collect()}
    margins = defaultdict(list)
    for ws in by_id.values():
        margin = sum(weights[bucket[w]] for w in ws)
        for tag in {w for w in ws if w.startswith("#")}:
            margins[tag].append(margin)
    got = {r.token: (r.messages, r.mean_margin) for r in reviews.hashtag_sentiment(spark, small_dir).collect()}
    assert got == {t: (len(m), pytest.approx(sum(m) / len(m), abs=1e-9)) for t, m in margins.items()}
