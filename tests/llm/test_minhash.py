"""Circulant MinHash groups against a comparison of all pairs."""

import re

import numpy as np
import pytest

from punctual.llm import minhash


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def groups(texts, likeness=80):
    """The smallest place that each text's links lead to, from all pairs."""
    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= likeness * len(one | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return sets, group


def check(rows, texts):
    sets, group = groups(texts)
    assert [(rows[i].n_shingles, rows[i].component_id, rows[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    return group


def test_groups_equal_all_pairs(docs, texts):
    check({r.doc_id: r for r in minhash.near_duplicates(docs).collect()}, texts)


@pytest.mark.parametrize("part_runs", [1_000_000, 300])
def test_chains_and_copies_with_far_ends(monkeypatch, spark, part_runs):
    monkeypatch.setattr(minhash, "PART_RUNS", part_runs)
    # Each text of a chain differs a little from the one before, so that the ends are linked only through the middle.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    texts = []
    for _ in range(4):
        base = [word() for _ in range(60)]
        for _ in range(25):
            base[rng.integers(60)] = word()
            texts.append(" ".join(base))
    texts += [texts[0]] * 5 + ["one two", "ONE  two", "one two three", "one", "two one", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    group = check({r.doc_id: r for r in minhash.near_duplicates(frame).collect()}, texts)
    assert 6 < len(set(group)) < 60


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    one, other = minhash.signature(values[:200]), minhash.signature(values[100:])
    assert abs((one == other).mean() - 1 / 3) < 0.12 and (one == minhash.signature(values[:200][::-1])).all()
    scattered = minhash.permute(np.arange(2**16, dtype=np.uint32), 5)
    assert len(np.unique(scattered)) == 2**16


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    found = minhash.near_duplicates(odd_docs)
    rows = found.collect()
    assert len(rows) == odd_docs.count() and minhash.near_duplicates(no_docs).count() == 0
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    # Two texts under one id join their groups.
    pair = spark.createDataFrame([(1, "a b c d"), (2, "e f g h"), (3, "a b c d"), (3, "e f g h")], "doc_id bigint, text string")
    assert {r.component_id for r in minhash.near_duplicates(pair).collect()} == {1}
