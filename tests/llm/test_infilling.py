"""Fill-in-the-middle outputs against plain slicing of the whole text."""

import random

from punctual.llm import infilling


def expected(doc_id, text):
    text = text or ""
    n = len(text)
    one, two, drawn, order = infilling.draws(doc_id)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or drawn % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_and_restored_texts(docs, texts, spark):
    more = ["a <P> b", "x" * 8191 + "<M>" + "y" * 40, "<S", "<<P", "é🙂" * 5000, "🙂", ">", "<P", "\x00a\n"] * 3
    every = [*texts, *more]
    frame = spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string")
    found = infilling.fill_in_middle(frame).withColumn("restored", infilling.restore("output", "form")).collect()
    assert len(found) == len(every)
    for r in found:
        assert tuple(r)[1:6] == expected(r.doc_id, every[r.doc_id]) and r.restored == (every[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_chunks_follow_content_and_markers_cross_them(monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefé ", k=6000)).encode()

    def chunks(data):
        ends = infilling.chunk_ends(data)
        return {data[a:b] for a, b in zip([0, *ends], ends, strict=False)}

    shared = chunks(b"some other start " + passage) & chunks(passage)
    assert len(shared) > 4 and sum(map(len, shared)) > 4000
    # With chunks of one, two or three bytes every marker crosses an edge.
    for longest in (1, 2, 3):
        monkeypatch.setattr(infilling, "LONGEST", longest)
        counter = infilling.ChunkCounter()
        assert all(counter.measure(b"a" * k + b"<S>b")[2] for k in range(6)) and not counter.measure(b"<S >")[2]


def test_odd_and_empty_tables(odd_docs, no_docs):
    rows = infilling.fill_in_middle(odd_docs).collect()
    assert len(rows) == odd_docs.count() and infilling.fill_in_middle(no_docs).count() == 0
    assert {r.form for r in rows if r.doc_id is None} == {"plain"}
