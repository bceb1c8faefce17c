"""Byte-level BPE: texts to token ids and back, from a file of ranks.

The vocabulary is a rank file (``base64 rank`` per line).  Each byte stands as
one printable character, as the tokenizers library expects; its BPE model then
merges a pre-token's characters.  Distinct words are encoded once and kept, as
most of a corpus repeats them.

An id may hold part of a character, so decoding joins the bytes of all ids
before reading them as UTF-8; ``char_starts`` gives each id the character that
its first byte belongs to.  Null texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import base64
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches

# Pre-tokens of the vocabulary: contractions, then letters, digits or signs with one space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space; Python's own \s also takes the separators 0x1C to 0x1F.
BLANK = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
WORD = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# Words kept by one worker, and the longest kept.
KEPT_WORDS, KEPT_LENGTH = 700_000, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that merge into ``token``: what remains after all earlier merges inside it."""
    parts, own = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= own:
            raise ValueError(f"the ranks hold no merge that makes {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class ByteCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        from tokenizers.models import BPE

        shown = byte_characters()
        self.characters = {b: c for b, c in enumerate(shown)}
        text = lambda token: "".join(map(shown.__getitem__, token))
        merges = [tuple(map(text, merge_of(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        self.model = BPE(vocab={text(t): i for t, i in ranks.items()}, merges=merges, ignore_merges=True)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.kept: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """The ids of a word with the space before it, as unsigned 32-bit integers."""
        ids: list[int] = []
        for piece in self.pieces(word):
            ids += [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))]
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            self.kept[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        get = self.kept.get
        return np.frombuffer(b"".join([get(w) or self.encode_word(w) for w in WORD.findall(text or "")]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a text from its ids."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def char_starts(self, ids: np.ndarray) -> np.ndarray:
        """For each id the index of the character that its first byte belongs to."""
        raw = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]] if len(ids) else np.empty(0, int)


_codecs: dict[int, ByteCodec] = {}


def codec(shared) -> ByteCodec:
    """The codec for broadcast ranks, built once in each worker."""
    ranks = shared.value
    key = hash(tuple(ranks.items()))
    if key not in _codecs:
        _codecs[key] = ByteCodec(ranks)
    return _codecs[key]


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Each ``doc_id`` with the ``ids`` of its text and their ``char_starts``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(rows: dict[str, list]) -> dict:
        own = codec(shared)
        ids = [own.encode(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "ids": [i.astype("i4") for i in ids], "char_starts": [own.char_starts(i).astype("i4") for i in ids]}

    return map_batches(docs.select("doc_id", F.col(text).alias("text")), "doc_id bigint, ids array<int>, char_starts array<int>", encode)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Each ``doc_id`` with the ``text`` its ``ids`` stand for (null ids: empty text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(rows: dict[str, list]) -> dict:
        own = codec(shared)
        return {"doc_id": rows["doc_id"], "text": [own.decode(np.array(i or [], int)).decode("utf-8", "replace") for i in rows["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), "doc_id bigint, text string", decode)


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; keep the number of ids and digests of the ids and of the decoded bytes."""
    from hashlib import sha256

    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digest(rows: dict[str, list]) -> dict:
        own = codec(shared)
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in rows["text"]:
            ids = own.encode(text)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest())
            out["decoded_sha256"].append(sha256(own.decode(ids)).hexdigest())
        return out

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)
