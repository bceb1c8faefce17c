"""Each corpus operator against a plain version of what it computes."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from punctual.llm import byte_bpe, packing, passage_sketch, personal_data, quality, simhash, substrings, topk, toxicity, trie_counts
from punctual.llm.components import connected_components
from punctual.llm.ngrams import buckets


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_trie_finds_the_best_split_of_every_word(vocabulary):
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "ab": -2.2, "b": -2.0, "▁ab": -5.0, "abb": -3.4}
    trie = trie_counts.WordTrie(pieces)

    def best(text):
        if not text:
            return 0.0, 0
        ways = [(s + pieces[text[:n]], c + 1) for n in range(1, len(text) + 1) if text[:n] in pieces for s, c in [best(text[n:])]]
        score, count = best(text[1:])
        return max([*ways, (score + min(pieces.values()) - 10, count + len(text[0].encode()))])

    for word in ("ab", "abb", "abab", "b", "aéb", "ba", "bab"):
        assert trie.insert(word) == best("▁" + word)[1], word
    assert trie.count(["ab", "ab", "b"]) == 2 * trie.insert("ab") + trie.insert("b")


def test_token_counts_cover_every_row(odd_docs, vocabulary):
    rows = trie_counts.count_tokens(odd_docs, vocabulary("piece_bpe_32k.model")).collect()
    assert len(rows) == odd_docs.count() and all((r.n_tokens > 0) == (r.n_words > 0) for r in rows)


def test_passage_sketch_tells_a_guess_from_a_likeness(spark):
    # One table each, far too full to be peeled: 300 digests, of which both hold the first ``shared``.
    rows = spark.createDataFrame([(0,), (150,), (270,), (300,)], "shared int")
    numbered = lambda first: F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.xxhash64(F.when(i <= F.col("shared"), i).otherwise(i + first)))
    table = lambda first: F.array(passage_sketch.table(numbered(first)))
    found = {r.shared: r.like for r in rows.select("shared", passage_sketch.likeness(table(1000), table(5000)).alias("like")).collect()}
    assert [found[n].told for n in (0, 150, 270, 300)] == [0, 0, 0, 1]
    assert found[300].near == 1 and all(abs(found[n].near - n / 300) < 0.3 for n in (0, 150, 270))
    assert found[150].near > 0


def test_passage_sketch_recovers_the_true_likeness(docs, texts):
    rows = by_id(passage_sketch.compare_versions(docs))
    passages = lambda t: {p for p in re.split(r"\n|(?<=[.!?]) ", t) if p}
    like = lambda a, b: 1.0 if not a and not b else 1 - len(a ^ b) / (len(a) + len(b))
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_edited == pytest.approx(like(passages(text), passages(edited)))
        assert rows[i].near_next == pytest.approx(like(passages(text), passages(following)))
    assert len({r.fingerprint for r in rows.values()}) == len({t or "" for t in texts})


def expected_kept(texts, window):
    first, kept = {}, []
    for text in texts:
        w = words(text)
        gone = [False] * len(w)
        own = [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for i, run in enumerate(own):
            if run in first:
                gone[i : i + window] = [True] * window
        first.update(dict.fromkeys(own))
        kept.append(([x for x, g in zip(w, gone, strict=True) if not g], sum(gone)))
    return kept


def test_repeated_runs_are_removed_exactly(docs, texts):
    rows = by_id(substrings.without_repeats(docs))
    for i, (kept, removed) in enumerate(expected_kept(texts, 50)):
        assert (rows[i].n_words, rows[i].n_removed) == (len(words(texts[i])), removed)
        assert rows[i].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert sum(r.n_removed > 0 for r in rows.values()) >= 7


def test_removing_repeats_keeps_other_columns_and_rows(odd_docs, texts):
    cut = substrings.remove_repeats(odd_docs)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    assert {r.text for r in cut.where("doc_id is null").collect()} == {"no id", None}


def simhash_of(text):
    from xxhash import xxh64_intdigest

    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_pairwise_comparison(docs, texts):
    rows = by_id(simhash.near_duplicates(docs))
    prints = [simhash_of(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    assert [(rows[i].bits % 2**64, rows[i].component_id) for i in range(len(texts))] == list(zip(prints, group, strict=True))


def test_near_duplicates_reduce_to_one_row_a_group(odd_docs):
    kept = simhash.keep_first(odd_docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == odd_docs.columns and ids.pop(None) == 2 and set(ids.values()) == {1} and 0 in ids and 20 not in ids


def test_bit_sliced_distances_and_large_buckets(monkeypatch, spark):
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for k in range(40, 300):
        bits[k] = bits[k % 40] ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, k % 8))))
    found = {(int(i), int(j)) for a, b in simhash.within_radius(bits, np.full(300, 300), 4) for i, j in zip(a, b, strict=True)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, 300) if int(bits[i] ^ bits[j]).bit_count() <= 4}
    nodes = spark.createDataFrame([(i, int(b.astype(np.int64))) for i, b in enumerate(bits)], "node bigint, bits bigint")
    whole = by_component(simhash.fingerprint_links(nodes))
    monkeypatch.setattr(simhash, "BUCKET", 2)
    assert by_component(simhash.fingerprint_links(nodes)) == whole and whole


def by_component(links):
    return {r.node: r.component for r in connected_components(links).collect()}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    expected = {i: 0 for i in range(1, 41)} | {51: 50}
    assert by_component(spark.createDataFrame(chain, "a bigint, b bigint")) == expected


def test_top_k_is_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(150)]
    rows += [(i, rows[i - 200][1]) for i in range(200, 230)]
    odd = [(300, None), (301, []), (302, [1.0, float("nan"), 0.0]), (303, [None, 1.0]), (304, [1.0, 2.0]), (None, rows[0][1])]
    vectors = topk.quantise(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"))
    values = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    expected = []
    for q in (i for i in values if i % 50 == 0):
        ranked = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect())) == sorted(expected)


def test_top_k_deals_blocks_to_tasks_and_leaves_the_session_alone(monkeypatch, spark):
    monkeypatch.setattr(topk, "QUERY_BLOCKS", 1)
    monkeypatch.setattr(topk, "QUERIES", 4)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(setting), [(i, [float(i % 7), 1.0]) for i in range(400)]
    vectors = topk.quantise(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).repartition(3)
    monkeypatch.setattr(topk, "search_block", lambda block, queries, k: [(TaskContext.get().partitionId(), 0, 0)])
    tasks = {r.query_id for r in topk.top_k(vectors, vectors.where("vec_id % 10 = 0")).collect()}
    assert len(tasks) > 3 and spark.conf.get(setting) == before


def test_packing_places_every_token_once(odd_docs, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs, path, keep_ids=True).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in odd_docs.collect())
    joined, pieces = [], sorted((r for r in rows), key=lambda r: (r.doc_id is None, r.doc_id, r.piece))
    assert sorted(i for r in pieces for i in r.ids) == sorted(i for ids in expected for i in ids)
    joined += [r.ids for r in pieces if r.piece == 0 and r.length < 4096]
    assert all(ids in expected for ids in joined)
    assert len(sequences) <= -(-sum(map(len, expected)) // 4096) + 1


def test_word_encoder_equals_the_tokenizer_on_special_tokens(vocabulary):
    from tokenizers import Tokenizer

    for name, texts in (("word_bpe_49k.json", ["a <|endoftext|> b", "A<|ENDOFTEXT|>b", "<|StartOfText|>", "x <| y", "Plain, words."]), ("byte_bpe_50k.json", ["Two  Words\n"])):
        with open(vocabulary(name), encoding="utf-8") as file:
            content = file.read()
        own, tokenizer = packing.WordEncoder(content), Tokenizer.from_str(content)
        for text in texts:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_fullest_combination_leaves_least_slack():
    assert packing.fullest({7: 2, 5: 1, 3: 4}, 13) in ({7: 1, 3: 2}, {5: 1, 3: 2, 2: 1}, {7: 1, 5: 1})
    assert sum(n * c for n, c in packing.fullest({6: 5, 4: 1}, 16).items()) == 16


def test_personal_data_patterns(docs, spark):
    # Made-up addresses and numbers.
    text = "a@b@c.de, x@y.com_z@w.org 1.2.3.4.5.6.7.8 300.1.1.1, 4539 1488 0343 6467 +1 (017) 555-7713 +1-2"
    found = [(k, text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert found == [("email", "b@c.de"), ("email", "x@y.com"), ("email", "_z@w.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")]
    # A run that never becomes an address must not take quadratic time.
    assert personal_data.strict_spans("a" * 300_000 + "@") == []


def test_loose_spans_are_judged_by_agreeing_labelers(spark):
    # Made-up numbers: the first kind is announced and well formed, the second neither.
    good = [(i, f"please call (030) {i + 1000} 5678 now") for i in range(60)]
    bad = [(100 + i, f"id #900{i + 1000}{i + 100000}0") for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    rows = by_id(personal_data.find_personal_data(docs, personal_data.train(docs)))
    assert all(rows[i].spans.startswith("phone:12:") and rows[i].n_phone == 0 for i, _ in good)
    assert all(not rows[i].spans for i, _ in bad)
    masked = personal_data.mask_personal_data(docs, personal_data.train(docs))
    assert masked.where("doc_id = 0").first().text == "please call [PHONE] now"


def test_planted_spans_are_found_with_high_precision_and_recall(spark):
    rng = np.random.default_rng(5)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    mixed = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    plain = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(12))
    # All made up: personal data in its looser forms, and strings that only look like it.
    private = {"phone": lambda: (" call ", f"(0{digits(2)}) {1 + rng.integers(9)}{digits(2)} {digits(4)}"), "secret": lambda: (' token = "', mixed(40)), "email": lambda: (" mail ", f"jo{mixed(3)} [at] host{digits(1)} [dot] org")}
    harmless = [lambda: (" see /", f"release-notes-for-version-{digits(4)}"), lambda: (" number ", "9" + digits(15)), lambda: (" id=", "000-" + digits(4) + digits(4))]
    rows, planted = [], set()
    for i in range(400):
        text = plain()
        if i % 2:
            kind = list(private)[i // 2 % 3]
            before, value = private[kind]()
            planted.add((i, f"{kind}:{len(text + before)}:{len(text + before + value)}"))
        else:
            before, value = harmless[i // 2 % 3]()
        rows.append((i, f'{text}{before}{value} {plain()}'))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    strict = {(i, s) for i, t in rows for s in personal_data.written(personal_data.strict_spans(t)).split(",") if s}
    found = {(r.doc_id, s) for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect() for s in r.spans.split(",") if s} - strict
    recall, precision = len(found & planted) / len(planted), len(found & planted) / len(found)
    assert recall > 0.95 and precision > 0.95, (recall, precision, sorted(found - planted)[:5], sorted(planted - found)[:5])


def test_classifiers_on_held_out_rows(spark):
    rng = np.random.default_rng(0)
    # Made-up texts: bad ones are table rows, toxic ones hold a made-up insult.
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    rows = []
    for i in range(600):
        poor, toxic = i % 5 == 0, i % 4 == 0
        parts = [word() for _ in range(30)]
        if toxic:
            parts[rng.integers(30)] = rng.choice(["grumblefoot", "snailbrain"])
        rows.append((i, (" | " if poor else " ").join(parts), int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    labels, truth = docs.select("doc_id", "quality", "toxic"), {r[0]: r for r in rows}
    for found, column in ((quality.score_quality(docs, quality.train(docs, labels)), 2), (toxicity.score_toxicity(docs, toxicity.train(docs, labels)), 3)):
        held = [r for r in found.collect() if r.held_out]
        assert len(held) > 80 and np.mean([r.predicted == truth[r.doc_id][column] for r in held]) > 0.95


def test_byte_bpe_equals_the_other_library_and_round_trips(docs, texts, vocabulary):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    rows = by_id(encoded)
    assert all(rows[i].ids == other.encode_ordinary(t or "") for i, t in enumerate(texts))
    assert {i: r.text for i, r in by_id(byte_bpe.decode_documents(encoded, path)).items()} == {i: t or "" for i, t in enumerate(texts)}
    codec = byte_bpe.ByteCodec(other._mergeable_ranks)
    for text in ("naïve 🙂🙂 ok", "  a\n\n b c", "\x1c'll"):
        ids = codec.encode(text)
        assert ids.tolist() == other.encode_ordinary(text) and codec.decode(ids) == text.encode()
        assert codec.char_starts(ids).tolist() == other.decode_with_offsets(ids.tolist())[1]


def test_odd_and_empty_tables(odd_docs, no_docs, labels, vocabulary):
    ranks, pieces, tokenizer = map(vocabulary, ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "word_bpe_49k.json"))
    operators = {
        "counts": lambda d: trie_counts.count_tokens(d, pieces),
        "versions": passage_sketch.compare_versions,
        "repeats": substrings.without_repeats,
        "quality": lambda d: quality.score_quality(d, quality.train(d, labels)),
        "groups": simhash.near_duplicates,
        "spans": lambda d: personal_data.find_personal_data(d, personal_data.train(d)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train(d, labels)),
        "bytes": lambda d: byte_bpe.encoding_digests(d, ranks),
    }
    for name, operator in operators.items():
        assert operator(odd_docs).count() == odd_docs.count(), name
        assert operator(no_docs).count() == 0, name
    assert packing.pack_documents(no_docs, tokenizer).count() == 0
    assert toxicity.without_toxic(odd_docs, toxicity.train(odd_docs, labels)).columns == odd_docs.columns
    vectors = odd_docs.selectExpr("doc_id as vec_id", "array(cast(n_chars as double)) as embedding").where("false")
    assert topk.top_k(topk.quantise(vectors), topk.quantise(vectors)).count() == 0


def test_toxic_examples_without_telling_features_leave_the_prior(spark):
    examples = spark.createDataFrame([(1, "same words", True), (2, "other words", False), (3, None, False)], "doc_id bigint, text string, toxic boolean")
    model = toxicity.fit(examples, 0.2)
    assert not model.weights.any() and 0 < model.score("same words") < 0.5


def test_training_texts_are_counted_as_they_would_be_on_one_machine(spark, texts):
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts)]
    examples = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").repartition(5)
    held = [set(buckets(t, toxicity.SIZES, toxicity.BITS)) for t in texts]
    counts = toxicity.documents_with(examples)
    some = sorted(held[0] | held[1])[::50]
    for bucket in some:
        assert list(counts[:, bucket]) == [sum(bucket in h for h, r in zip(held, rows, strict=True) if r[2] == toxic) for toxic in (False, True)]
    toxic, unlabelled = toxicity.presence(examples, np.array(some))
    assert [list(row) for row in toxic] == [[b in held[i] for b in some] for i in range(0, len(texts), 3)]
    assert len(unlabelled) == len(texts) - len(toxic)
