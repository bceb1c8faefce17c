"""Importance resampling against a plain sort of all scores."""

import math
import re
from hashlib import sha256
from zlib import crc32

import pytest

from punctual.llm import resampling


def buckets(text, most=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, percent, most=1):
    own, aim = [buckets(t, most) for t in texts], [buckets(t, most)[1] for t in target]
    count = lambda lists: {b: sum(x.count(b) for x in lists) for b in {b for x in lists for b in x}}
    corpus, wanted = count([b for _, b in own]), count(aim)
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for i, (n, found) in enumerate(own):
        weight = sum(math.floor(1000 * math.log((wanted.get(b, 0) + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in found)
        drawn = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
    order = sorted((-s, i) for i, (n, _, _, s) in rows.items() if n >= 20)
    ranks = {i: k for k, (_, i) in enumerate(order[: percent * len(order) // 100], 1)}
    return {i: (*r, ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("run_words, sorted_rows", [(1, 20_000), (2, 3)])
def test_draw_equals_a_full_sort(monkeypatch, spark, texts, run_words, sorted_rows):
    monkeypatch.setattr(resampling, "SORTED_ROWS", sorted_rows)
    short = [f"{t[k:k + 200]} x{k}" for t in texts[:12] for k in range(0, 200, 40)]
    every = [*texts, *short]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string")
    target = spark.createDataFrame([(t,) for t in (texts[3], None, "other words")], "text string")
    found = resampling.resample(docs, target, 40, run_words=run_words)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == expected(every, [texts[3], None, "other words"], 40, run_words)


@pytest.mark.parametrize("scores", [[5] * 90, [5] * 40 + [7] * 50, list(range(90)), [0] * 89 + [10**12]])
def test_last_drawn_row_with_ties(monkeypatch, spark, scores):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 4)
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id bigint, score bigint")
    order = sorted((-s, i) for i, s in enumerate(scores))
    for place in (1, 41, 50, 90):
        assert resampling.last_drawn(rows, place, 90) == (-order[place - 1][0], order[place - 1][1])


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = resampling.resample(odd_docs, odd_docs.limit(3), 50)
    rows = found.collect()
    assert len(rows) == odd_docs.count() and all(r.score is None and r["rank"] is None for r in rows if r.doc_id is None)
    for docs, target in ((no_docs, odd_docs), (odd_docs, no_docs)):
        assert resampling.resample(docs, target).count() == docs.count()
