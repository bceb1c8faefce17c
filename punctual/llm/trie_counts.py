"""Counting unigram tokens with a trie of distinct words.

The vocabulary's pieces carry ranks rather than probabilities; by Zipf's law
the piece of rank r gets the log-probability -log(r + 1) - log(H).  A word
(with its leading space mark) splits into the pieces of the highest total.
Words go into a trie: each node holds the best score and the number of pieces
of its prefix, computed once from its ancestors, so words with a common start
share that work, and a word's last node gives its count.

A character outside the vocabulary counts one token for each UTF-8 byte and
scores below every piece.  White space only separates words.  Null and empty
texts have no tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from punctual.llm.batches import map_batches

SPACE_MARK = "▁"
# Nodes of one worker's trie before it starts afresh, and the longest word put into it.
MOST_NODES, LONGEST_IN_TRIE = 1_000_000, 64


def read_pieces(model_path: str) -> dict[str, float]:
    """The text pieces of a sentencepiece model with their log-probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(usable, 1)}


class WordTrie:
    """A trie whose nodes hold the best split of the prefix they stand for."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces))
        self.unknown = min(pieces.values()) - 10
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.children: dict[int, int] = {}  # by parent and character in one integer
        self.scores, self.counts = [0.0], [0]
        self.terminal: dict[str, int] = {}

    def extend(self, marked: str, depth: int, path: list[int]) -> tuple[float, int]:
        """Score and piece count of ``marked[:depth]`` from the nodes of its shorter prefixes."""
        last = path[-1]
        best, count = self.scores[last] + self.unknown, self.counts[last] + len(marked[depth - 1].encode("utf-8", "replace"))
        for start in range(max(0, depth - self.longest), depth):
            score = self.pieces.get(marked[start:depth])
            if score is not None and self.scores[path[start]] + score > best:
                best, count = self.scores[path[start]] + score, self.counts[path[start]] + 1
        return best, count

    def insert(self, word: str) -> int:
        """Add a word and return its number of tokens."""
        keep = len(word) <= LONGEST_IN_TRIE
        if keep and len(self.scores) > MOST_NODES:
            self.clear()
        size = len(self.scores)
        marked, path = SPACE_MARK + word, [0]
        for depth in range(1, len(marked) + 1):
            edge = path[-1] << 21 | ord(marked[depth - 1])
            node = self.children.get(edge)
            if node is None:
                score, count = self.extend(marked, depth, path)
                node = len(self.scores)
                self.scores.append(score)
                self.counts.append(count)
                if keep:
                    self.children[edge] = node
            path.append(node)
        found = self.counts[path[-1]]
        if keep:
            self.terminal[word] = found
        else:
            del self.scores[size:], self.counts[size:]
        return found

    def count(self, words: list[str]) -> int:
        """The number of tokens of a list of words."""
        get = self.terminal.get
        return sum([get(w) or self.insert(w) for w in words])


_tries: dict[int, WordTrie] = {}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's number of words and of unigram tokens (``doc_id, n_words, n_tokens``)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def count(rows: dict[str, list]) -> dict:
        pieces = shared.value
        key = hash(frozenset(pieces.items()))
        if key not in _tries:
            _tries[key] = WordTrie(pieces)
        trie = _tries[key]
        words = [(t or "").split() for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "n_words": [len(w) for w in words], "n_tokens": [trie.count(w) for w in words]}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_words bigint, n_tokens bigint", count)
