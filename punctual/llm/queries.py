"""The operators applied to a folder of tables: each function takes the session and the folder.

Tables are ``<folder>/<name>.parquet``.  Vocabulary files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import byte_bpe, infilling, minhash, packing, passage_sketch, personal_data, quality, resampling, simhash, substrings, topk, toxicity, trie_counts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return trie_counts.count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version of it, with their likeness."""
    return passage_sketch.compare_versions(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one holds in runs of 50, and a digest of the rest."""
    return substrings.without_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train(docs, table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    vectors = topk.quantise(table(spark, folder, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, folder, "labels")))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again, as digests."""
    return byte_bpe.encoding_digests(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share four fifths of their word pairs, and whether it stands for the group."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was turned into an infilling example, with digests of the result and of the text restored from it."""
    found = infilling.fill_in_middle(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    restored = digest(infilling.restore("output", "form")).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), restored)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark texts."""
    found = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
