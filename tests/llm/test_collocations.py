"""Phrase mining against a plain version, on the small tables and on made-up odd rows."""

import re
from collections import Counter, defaultdict

import pytest

from kestrel.llm import collocations as mining

LOWER = {k: k + 32 for k in range(65, 91)}


def plain_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k : k + size])] += 1
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * frequent[q]}
        scored = []
        for p in frequent.keys() - covered:
            score, k = min((10**6 * seen[p] ** 2 // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -seen[p], " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def found(docs, **how):
    return sorted(tuple(r) for r in mining.collocations(docs, **how).collect())


def test_phrases_of_the_small_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert found(docs) == plain_collocations(rows, 10, 2000)


@pytest.fixture(scope="module")
def odd_rows():
    """Made up: missing and empty texts, no language, repeats, phrases across punctuation, one very long text."""
    base = "New York is big, new york is old.\nnew\tyork; York new! a a a a"
    texts = [None, "", " \t ", "...", base, base, base.upper(), "é ß é ß é ß", "x" * 70_000, "left right " * 20_000]
    return [(t, ["en", None, "de"][k % 3]) for k, t in enumerate(texts * 2)]


def test_phrases_of_odd_rows(spark, odd_rows):
    rows = [(None, t, lang, "n") for t, lang in odd_rows]
    docs = spark.createDataFrame(rows, "n int, text string, lang string, phrase string").repartition(3)
    assert found(docs, min_count=2, top=5) == plain_collocations(odd_rows, 2, 5)
    assert found(docs.limit(0)) == []


def test_what_the_sample_misses_is_found_by_a_further_pass(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(mining, "SAMPLE", 0.0)
    docs = spark.createDataFrame(odd_rows, "text string, lang string")
    assert found(docs, min_count=2) == plain_collocations(odd_rows, 2, 2000)


def test_bonds_of_frequent_phrases_are_exact(spark):
    big = 10**13 + 7
    counts = spark.createDataFrame([(big, big + 2, big + 4)], "a long, l long, r long")
    assert counts.select(mining._score("l", "r")).first()[0] == 10**6 * big * big // ((big + 2) * (big + 4))
