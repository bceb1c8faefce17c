"""The corpus pipeline from stored tables to packed sequences, on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import COLUMNS, sentence

NAMES = [c.split()[0].strip("`") for c in COLUMNS.split(", ")]
INSULTS = ("vile", "stupid", "worthless", "idiot")  # made-up toxic texts are full of these


def corpus():
    """Made-up texts by doc_id, and which of them are toxic, copied, or hold a passage or an address."""
    rng = random.Random(8)
    texts = {i: sentence(rng, 60) for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] = " ".join(w if rng.random() < 0.5 else rng.choice(INSULTS) for w in texts[i].split())
    texts[301] = texts[1]
    passage = sentence(rng, 55)
    texts[302], texts[303] = (f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(2))
    texts[304] = f"{sentence(rng, 40)} someone@example.org"
    return texts, toxic, passage


@pytest.fixture
def folder(spark, tmp_path):
    def store(rows, labels):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return store


def test_every_stage_decides_what_the_next_one_reads(monkeypatch, spark, folder):
    texts, toxic, passage = corpus()
    path = folder([(i, t, "en", "s", len(t), "k", "b", "p", "r") for i, t in texts.items()], [(i, 1, int(i in toxic)) for i in texts])
    stored = {}

    def keep(df, name):
        stored[name] = df.checkpoint()
        return stored[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", keep)
    packed = corpus_pipeline.run(spark, path)
    after = [{r.doc_id: r for r in df.collect()} for df in list(stored.values())[:-1]]
    assert all(df.columns == NAMES for df in list(stored.values())[:-1])
    judged, distinct, cut, masked = after
    clean = set(texts) - toxic
    assert len(toxic & set(judged)) <= 3 and len(clean - set(judged)) <= 3
    assert set(distinct) == set(judged) - {301}
    assert passage in cut[302].text and passage not in cut[303].text and cut[303].n_chars == len(cut[303].text)
    assert masked[304].text.endswith(" [EMAIL]") and masked[302].text == cut[302].text
    assert {r.doc_id for r in packed.collect()} == set(masked)


def test_odd_and_empty_tables(spark, folder, tmp_path):
    odd = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "no id"), (4, "x" * 9000)]
    path = folder([(i, t, *[None] * 7) for i, t in odd], [])
    assert {3, 4} <= {r.doc_id for r in corpus_pipeline.run(spark, path).collect()}
    none = tmp_path / "none"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").where("false").write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(none)).count() == 0
