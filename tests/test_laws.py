"""Laws that tie the jobs together, checked on the small and odd tables."""

import os

import pytest
from pyspark.sql import functions as F
from kestrel.plans import messages, reviews, stations, swatches, vectors
from kestrel.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_window_counts_are_three_times_overall_counts(spark, tables):
    for windowed, overall in ((messages.window_mention_counts, messages.mention_counts), (messages.window_hashtag_counts, messages.hashtag_counts)):
        per_window = {r.token: r.n for r in windowed(spark, tables).groupBy("token").agg(F.sum("n").alias("n")).collect()}
        plain = {r.token: 3 * r.n for r in overall(spark, tables).collect()}
        assert per_window == plain


def test_token_rows_rebuild_each_message(spark, tables):
    msgs = {r.msg_id: r.value for r in messages.load_messages(spark, tables).collect()}
    rebuilt: dict[int, list[tuple[int, str]]] = {}
    for r in messages.message_tokens(spark, tables).collect():
        rebuilt.setdefault(r.msg_id, []).append((r.pos, r.token))
    for msg_id, value in msgs.items():
        toks = [t for _, t in sorted(rebuilt.get(msg_id, []))]
        assert " ".join(toks) == (value or "").rstrip(" ") or (value is not None and value.strip(" ") == "" and toks == [])


def test_band_jobs_agree(spark, tables):
    report = stations.station_band_report(spark, tables).first().matched
    assert stations.band_readings(spark, tables).count() == report
    assert sum(len(r.matches) for r in stations.band_values_by_station(spark, tables).collect()) == report
    assert stations.band_counts_by_city(spark, tables).agg(F.sum("matched")).first()[0] == report
    sweep = {r.target: r.matched for r in stations.band_counts_by_target(spark, tables).collect()}
    assert sweep[15.0] == report
    flat = stations.station_readings_flat(spark, tables).count()
    sizes = stations.station_reading_counts(spark, tables).agg(F.sum("readings")).first()[0] or 0
    assert flat == sizes


def test_term_counts_sum_to_token_counts(spark, tables):
    tf = {r.line_id: r.tf for r in reviews.hashed_term_counts(spark, tables).groupBy("line_id").agg(F.sum("tf").alias("tf")).collect()}
    for r in reviews.review_tokens(spark, tables).collect():
        assert tf.get(r.line_id, 0.0) == len(r.tokens)


def test_sorts_are_ordered_permutations(spark, tables):
    n = read_table(spark, tables, "swatches").count()
    for job in (swatches.sort_names, swatches.sort_prices, swatches.sort_by_keys, swatches.sort_names_utf16):
        rows = job(spark, tables).collect()
        assert sorted(r.pos for r in rows) == list(range(1, n + 1))
        assert len({r.swatch_id for r in rows}) == n
    prices = [r.price for r in sorted(swatches.sort_prices(spark, tables).collect(), key=lambda r: r.pos) if r.price is not None]
    finite = [p for p in prices if p == p]
    assert finite == sorted(finite) and all(p != p for p in prices[len(finite):])
    palettes = {r.swatch_id: r.palette for r in read_table(spark, tables, "swatches").collect()}
    for r in swatches.sort_palettes(spark, tables).collect():
        original = palettes[r.swatch_id]
        if original is None:
            assert r.sorted is None
        else:
            assert sorted(r.sorted, key=lambda x: (x is None, x or "")) == r.sorted
            assert sorted(original, key=lambda x: (x is None, x or "")) == r.sorted
