"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import (
    benchmark_leaks,
    components,
    fingerprints,
    katz,
    language,
    mixing,
    near_duplicates,
    quality,
    token_files,
    toxicity,
)
from kestrel.llm.text_arrays import shingles_of, words_of

ROWS = "doc_id long, text string, lang string, source string, score int, n int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: missing, empty, without letters, repeated, very long, one long line."""
    base = "the old mill stands by the river and grinds corn for the whole valley every autumn"
    texts = [None, "", " \t\n", "42 !!", base, base, base + " again", base.upper(), "a", "a b", "É à ß", "x" * 70_000,
             " ".join(f"w{k}" for k in range(30_000)), base + "\n" + "line two is here\n" * 3]
    rows = [(k, t, ["en", "de", None][k % 3], [None, "a", "b"][k % 3], 1, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, ROWS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], ROWS)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aAb \n\té.", max_size=12) | st.none(), max_size=6), st.integers(1, 4))
def test_words_and_shingles_match_plain_python(texts, size):
    found = words_of(pa.array(texts, pa.string()))
    hashes, rows = shingles_of(found, size)
    names, shingle_names = {}, {}
    for k, text in enumerate(texts):
        plain = words(text)
        assert found.rows[k + 1] - found.rows[k] == len(plain)
        for word, value in zip(plain, found.hashes[found.rows[k] :]):
            assert names.setdefault(word, value) == value
        runs = [tuple(plain[i : i + size]) for i in range(len(plain) - size + 1)] or ([tuple(plain)] if plain else [])
        assert rows[k + 1] - rows[k] == len(runs)
        for run, value in zip(runs, hashes[rows[k] :]):
            assert shingle_names.setdefault(run, value) == value
    assert len(set(names.values())) == len(names) and len(set(shingle_names.values())) == len(shingle_names)


def test_every_context_spreads_a_probability_of_one(spark):
    texts = [("abracadabra", "x"), ("banana bandana", "x"), ("zzz", "y"), (None, "y"), ("q", None)]
    trees = language.ContextTrees(language.train_context_counts(spark.createDataFrame(texts, "text string, lang string")))
    assert trees.languages == ["x", "y"]
    unseen = 256 - (trees.size - 1)
    for _, bits in trees.trees:
        p = np.exp2(-bits.reshape(-1, trees.size).astype(float))
        assert np.allclose(p[:, :-1].sum(1) + unseen * p[:, -1], 1, atol=1e-5)


def test_language_of_held_out_and_odd_texts(spark, small_dir, odd, none):
    rows = language.predict_languages(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held = rows.where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    for counts in (language.train_context_counts(odd), language.train_context_counts(none)):
        found = {r.doc_id: r.x for r in odd.select("doc_id", language.language_udf(spark, counts)("text").alias("x")).collect()}
        assert len(found) == 14 and all(0 <= x.score <= 1 for x in found.values())
        assert {found[k].lang_pred for k in range(4)} == {"und"}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**20), max_size=1500))
def test_any_token_is_read_without_its_neighbours(ids):
    ids = np.array(ids, np.int64)
    levels = token_files.pack(ids)
    at = np.random.default_rng(1).permutation(len(ids))
    assert (token_files.unpack(levels, at) == ids[at]).all()


def test_token_files_hold_the_tokenizers_ids(spark, odd, none):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    found = {r.doc_id: r for r in token_files.encode_documents(odd).collect()}
    for row in sorted(odd.collect(), key=lambda r: r.doc_id):
        ids = np.array(plain.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_documents(none).count() == 0


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicate_groups_match_all_pairs(spark, data_root, odd, none, size, threshold):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.unionAll(odd.selectExpr("doc_id + 1000", "text"))
    sets, group = {}, {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        w = words(row.text)
        own = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        group[row.doc_id] = row.doc_id
        for other, theirs in sets.items():
            if own and theirs and len(own & theirs) >= threshold * len(own | theirs) - 1e-9:
                low, high = sorted((group[other], group[row.doc_id]))
                group = {k: low if v == high else v for k, v in group.items()}
        sets[row.doc_id] = own
    found = near_duplicates.near_duplicate_groups(docs, size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_blocks_of_a_large_neighbourhood_find_the_same_groups(spark, monkeypatch):
    base = [f"word{k}" for k in range(60)]
    texts = [(k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(near_duplicates.near_duplicate_groups(docs, 3, 0.85).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    assert sorted(near_duplicates.near_duplicate_groups(docs, 3, 0.85).collect()) == whole


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(5, 5), (1, 0), (200, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 120)}


def test_fingerprints_of_texts_and_their_edits(odd, none):
    rows = sorted(odd.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(odd).collect()}
    for k, row in enumerate(rows):
        text, after = row.text or "", rows[(k + 1) % len(rows)].text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        got = found[row.doc_id]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got.near_edited <= 1 and 0 <= got.near_next <= 1
        assert (got.fingerprint == got.edited_fingerprint) == (text == edited)
    assert found[4].fingerprint == found[5].fingerprint != found[6].fingerprint
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_fingerprints_add_up_in_any_order(spark):
    texts = [(0, "one fish\ntwo birds"), (1, "two birds\none fish"), (2, "one fish"), (3, "two birds"), (4, "one fish\none fish\ntwo birds")]
    rows = fingerprints.fingerprint_vectors(spark.createDataFrame(texts, "k int, text string"), ["k"]).collect()
    v = {r.k: np.array(r.vector, object) for r in rows}
    equal = np.array([2**32] * 8 + [2**60] * (len(v[0]) - 8), object)
    assert (v[0] == v[1]).all() and (v[0] == (v[2] + v[3]) % equal).all() and ((v[4] - v[2]) % equal == v[0]).all()


def test_a_long_paragraph_is_fingerprinted_in_linear_time(spark):
    """Made up: a paragraph of a megabyte with some 40,000 phrases."""
    docs = spark.createDataFrame([(1, "the kind word. " * 70_000), (2, "short")], "doc_id long, text string")
    start = time.monotonic()
    assert fingerprints.fingerprint_edits(docs).count() == 2
    assert fingerprints.fingerprint_edits(docs).where("doc_id = 1").first().n_chars == 1_050_000
    assert time.monotonic() - start < 60


def test_katz_counts_base_scores_and_probabilities(spark, odd, none):
    train = odd.where("doc_id != 12")
    counts = Counter(w for r in train.collect() for w in [*words(r.text), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in katz.score_texts(odd, train).join(odd.select("doc_id", "text"), "doc_id").collect():
        tokens = [*words(r.text), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert katz.score_texts(none, train).count() == 0
    assert katz.score_texts(odd, none).count() == 14


def test_katz_probabilities_of_all_short_texts_sum_to_almost_one(spark):
    train = spark.createDataFrame([("a",), ("a b",), ("b",), ("b b a",), ("a b",), ("",), ("a",), ("a a",)] * 2, "text string")
    texts = [" ".join(x) for n in range(7) for x in product(["a", "b", "unseen"], repeat=n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = sum(10**r.score for r in katz.score_texts(docs, train).collect())
    assert 0.95 < total <= 1 + 1e-9


@pytest.mark.parametrize("words_limit, pairs_limit", [(katz.WORDS, katz.PAIRS), (katz.WORDS, 0), (20, 50), (0, katz.PAIRS), (0, 0)])
def test_katz_uses_every_pair_however_rare_its_words(spark, words_limit, pairs_limit):
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{int(x)}" for x in draw.pareto(0.7, 12) if x < 500) for _ in range(300)]
    train, singles, pairs = texts[:200], Counter(), Counter()
    for text in train:
        tokens = [*text.split(), None]
        singles.update(tokens)
        pairs.update(zip(["start", *tokens], tokens))
    contexts = Counter()
    for (v, _), n in pairs.items():
        contexts[v] += n

    def worth(counts):
        factors = katz.discounts(Counter(counts.values()))
        return {x: n * (factors[n] if n <= 5 else 1) for x, n in counts.items()}

    total, single, pair = singles.total(), worth(singles), worth(pairs)
    scale = min(1, total / (total + 1) / (sum(single.values()) / total))
    single = {w: x * scale / total for w, x in single.items()}
    unseen, left, open_ = 1 - sum(single.values()), Counter(), Counter()
    for (v, w), x in pair.items():
        left[v] += x / (contexts[v] + 1)
        open_[v] += single[w]

    def score(text):
        tokens, out = [*text.split(), None], 0
        for v, w in zip(["start", *tokens], tokens):
            backed_off = (1 - left[v]) / (1 - open_[v]) * single.get(w, unseen)
            out += math.log10(pair[v, w] / (contexts[v] + 1) if (v, w) in pair else backed_off)
        return out

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in katz.score_texts(docs, docs.where("doc_id < 200"), words_limit, pairs_limit).collect()}
    assert found == pytest.approx({k: score(x) for k, x in enumerate(texts)})


def test_discounts_lie_between_zero_and_one():
    for kinds in ({}, {1: 10, 2: 5, 3: 3, 4: 2, 5: 2, 6: 1}, {2: 7}, {1: 1, 6: 50}):
        assert all(0 < d <= 1 for d in katz.discounts(kinds))


def test_quality_ranking_orders_pairs_and_handles_odd_input(spark, odd, none):
    good, bad = np.random.default_rng(0).normal(1, 1, (500, 3)), np.random.default_rng(1).normal(0, 1, (500, 3))
    weights = quality.fit_pairs(good, bad)
    assert ((good @ weights)[:, None] > (bad @ weights)[None]).mean() > 0.85
    labels = spark.createDataFrame([(k, k % 2 if k < 12 else None) for k in range(14)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        scores = odd.select(quality.quality_udf(spark, quality.learn_ranking(odd, known))("text")).collect()
        assert len(scores) == 14 and all(0 <= r[0] <= 1 for r in scores)
    assert none.select(quality.quality_udf(spark, quality.Ranking(np.zeros(40), 0.0))("text")).count() == 0


def test_quality_weights_equal_a_fit_of_every_pair():
    draw = np.random.default_rng(5)
    good, bad = draw.normal(0.4, 1, (90, 3)), draw.normal(0, 1, (70, 3))
    gaps, weights = (good[:, None] - bad).reshape(-1, 3), np.zeros(3)
    for _ in range(20):
        p = 1 / (1 + np.exp(gaps @ weights))
        bend = (gaps * (p * (1 - p))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(3)
        weights += np.linalg.solve(bend, gaps.T @ p / len(gaps) - 1e-3 * weights)
    assert np.allclose(quality.fit_pairs(good, bad), weights, atol=2e-3)


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up texts: the poor ones of the second kind are few among many, and each of them counts for the limit."""
    kinds = "case when id % 2 = 0 then 'the old mill stands by the river' when id % 1000 = 1 then 'a|b|c {} <> [] ==' else '$$ %% 12 ## && 99' end"
    docs = spark.range(16_000).selectExpr("id doc_id", f"concat({kinds}, ' ', id % 7) text")
    seen = spark.sparkContext.accumulator(0)
    part = quality._total

    def counted(rows, *how):
        seen.add(rows.count())
        return part(rows, *how)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_total", counted)
        ranking = quality.learn_ranking(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) quality"))
    assert seen.value and seen.value % 16_000 == 0
    scores = ranking.score(quality.measure(pa.array(["the old mill stands by the river 3", "a|b|c {} <> [] == 3", "$$ %% 12 ## && 99 3"])))
    assert scores[0] > quality.GOOD > scores[1:].max()


def test_quality_and_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.score_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    rows = toxicity.score_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.96 * len(rows)
    assert sum(r.predicted for r in rows if r.toxic) >= 0.75 * sum(r.toxic for r in rows)


def test_nearest_examples_match_cosines_of_whole_texts():
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in draw.zipf(1.3, draw.integers(0, 60)) % 500) for _ in range(400)]
    toxic = (draw.random(300) < 0.2).astype(float)
    lists = toxicity._word_lists(pa.array(texts[:300])).to_pylist()
    assert [sorted(x["n"] for x in row) for row in lists] == [sorted(Counter(t.split()).values()) for t in texts[:300]]
    owner = np.repeat(np.arange(300), [len(x) for x in lists])
    hashes, counts = (np.array([x[name] for row in lists for x in row]) for name in ("word", "n"))
    index = toxicity.ExampleIndex(np.arange(300), toxic, np.ones(300), owner, hashes.view(np.uint64), counts)

    words_seen = sorted({w for t in texts[:300] for w in t.split()})
    idf = {}
    for word in words_seen:
        bad, fine = (sum(word in t.split() for t, x in zip(texts, toxic) if x == kind) + 0.5 for kind in (1, 0))
        all_bad, all_fine = toxic.sum() + 1, 301 - toxic.sum()
        odds = np.log(bad / (all_bad - bad)) - np.log(fine / (all_fine - fine))
        evidence = max(0, odds - toxicity.ERRORS * np.sqrt(1 / bad + 1 / fine))
        idf[word] = (np.log(301 / (bad + fine)) + 1) * (toxicity.BASE_WEIGHT + evidence)
    counted = np.array([[t.split().count(w) for w in words_seen] for t in texts])
    vectors = np.where(counted > 0, 1 + np.log(np.maximum(counted, 1)), 0) * [idf[w] for w in words_seen]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    compared = set()
    for row, found, weights in index.vectors(pa.array(texts)):
        where, near = index.nearest(found, weights, 5)
        cosines = vectors[:300] @ vectors[row]
        assert np.allclose(near, np.sort(cosines[cosines > 0])[::-1][:5], atol=1e-5)
        assert np.allclose(cosines[index.ids[where]], near, atol=1e-5)
        compared.add(row)
    assert compared == {k for k, v in enumerate(vectors) if v.any()}


def test_many_texts_are_searched_at_once(monkeypatch):
    """With a small table most words are in the lists; of equally near examples the first are found."""
    monkeypatch.setattr(toxicity, "_COMMON", 8)
    draw = np.random.default_rng(4)
    has = draw.random((2000, 40)) < 0.2
    has[1000:] = has[:1000]
    owner, word = np.nonzero(has)
    index = toxicity.ExampleIndex(np.arange(2000), np.zeros(2000), np.ones(2000), owner, word.astype(np.uint64), np.ones(len(word)))
    table = np.zeros((2000, 40))
    weight = index.idf[np.searchsorted(index.words, word)]
    table[np.argsort(index.ids)[owner], word] = weight / np.sqrt(np.bincount(owner, weight**2, 2000))[owner]
    texts = [(np.flatnonzero(row), draw.random(row.sum())) for row in has[:100] if row.any()]
    for (words, weights), (where, near) in zip(texts, index.search(texts, 15), strict=True):
        cosines = table[:, words] @ weights
        assert np.allclose(near, np.sort(cosines)[::-1][:15], atol=1e-5) and np.allclose(cosines[where], near, atol=1e-5)


def test_examples_end_at_their_limit(spark, odd):
    labels = spark.range(14).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    every, few = (toxicity.build_index(odd, labels, max_characters=n) for n in (10**7, 1000))
    assert 0 < len(few.ids) < len(every.ids) == 13 and set(few.ids) < set(every.ids)
    assert len(toxicity.build_index(odd, labels, max_characters=-1).ids) == 0


def test_toxicity_of_odd_input(spark, odd):
    labels = spark.createDataFrame([(k, [0, 1, None][k % 3]) for k in range(14)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = odd.select(toxicity.toxicity_udf(spark, toxicity.build_index(odd, known))("text").alias("x")).collect()
        assert len(scores) == 14 and all(0 <= r.x.score <= 1 for r in scores)


def test_mix_comes_near_its_targets(spark, odd, none):
    docs = spark.range(4000).selectExpr("id doc_id", "substr('abcd', 1 + int(id % 7 / 2), 1) source", "1 + id % 50 words")
    rows = mixing.copies_to_take(docs, docs["words"]).collect()
    assert len(rows) == 4000 and sorted(rows) == sorted(mixing.copies_to_take(docs.repartition(5), docs["words"]).collect())
    total = sum(r["size"] for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.doc.source, [r.source_size, r.target, 0])[2] += r.copies * r["size"]
    assert sum(x[1] for x in by.values()) == pytest.approx(total)
    assert all(abs(x[2] - x[1]) < 0.03 * x[1] and x[1] <= 3 * x[0] for x in by.values())
    assert max(r.copies for r in rows) <= 3
    assert mixing.copies_to_take(odd, mixing.word_count("text")).count() == 14
    assert mixing.copies_to_take(none, mixing.word_count("text")).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # In order a, b, c, d, null the weights are 5, 2, 1, 5, 2; a, b and the null source stop at three times their size.
    assert found == pytest.approx({"a": 30, "b": 300, "c": 600, None: 270, "d": 0})


def test_test_items_are_found_inside_long_texts(spark, odd, none):
    item = [f"word{k}" for k in range(40)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b"), (5, "not in any text at all")], "item_id long, text string")
    noise = " ".join(f"n{k}" for k in range(5000))
    texts = [(1, f"{noise} {', '.join(item).upper()}! {noise}"), (2, " ".join(item[:37])), (3, " ".join(item[:25])), (4, noise), (5, None), (6, "A b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for block in (50_000, 2):
        found = docs.select("doc_id", benchmark_leaks.items_in(docs["text"], items, block=block).alias("x")).collect()
        assert {r.doc_id: [i.item_id for i in r.x] for r in found} == {1: [1], 2: [1], 3: [], 4: [], 5: [], 6: [4]}
    short = spark.createDataFrame([(k, " ".join(item[:k])) for k in range(1, 7)] + [(7, "word3 word2"), (8, "n")], "item_id long, text string")
    found = docs.select("doc_id", benchmark_leaks.items_in(docs["text"], short).alias("x")).collect()
    assert {r.doc_id: sorted(i.item_id for i in r.x) for r in found} == {k: [*range(1, 7)] if k < 4 else [] for k in range(1, 7)}
    empty = items.limit(0)
    assert odd.select(benchmark_leaks.items_in(odd["text"], empty).alias("x")).where("size(x) > 0").count() == 0
    assert none.select(benchmark_leaks.items_in(none["text"], items)).count() == 0
