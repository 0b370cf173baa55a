"""Token counts by greedy longest match, in linear time.

The vocabulary is a trie of byte strings. Where a word leaves the trie, a
failure link names the node of what is left after the longest pieces have
been taken, and how many pieces that were, so a word is read once from left
to right and no piece is ever built (Song et al., 2021).

Words are what blanks separate; a word starts with the blank before it, as in
vocabularies that mark word starts. A null text has no words and no tokens."""

from __future__ import annotations

import json
import os
from collections import deque
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelgraph.llm.bpe import byte_letters, read_tokenizer
from reelgraph.llm.rows import Remembered, add_columns, table, texts


class PieceCounter:
    """Longest-match automaton over ``pieces``, which must hold every single byte."""

    def __init__(self, pieces: list[bytes]):
        self.steps: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.steps[node].setdefault(byte, len(self.steps))
                if node == len(self.steps):
                    self.steps.append({})
            whole[node] = True
        if len(self.steps[0]) < 256 or not all(whole.get(x) for x in self.steps[0].values()):
            raise ValueError("the vocabulary lacks single bytes, so some words have no pieces")
        self.fail, self.popped = [0] * len(self.steps), [0] * len(self.steps)
        #: Pieces of what is still held when the word ends at a node.
        self.rest = [0] * len(self.steps)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.steps[parent].items():
                if whole.get(node):
                    self.popped[node] = 1
                else:
                    at, taken = self.fail[parent], self.popped[parent]
                    while byte not in self.steps[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.steps[at][byte], taken
                self.rest[node] = self.popped[node] + self.rest[self.fail[node]]
                queue.append(node)
        self.words = Remembered(lambda word: self.count(b" " + word))

    def count(self, word: bytes) -> int:
        """Number of pieces of a word."""
        steps, at, taken = self.steps, 0, 0
        for byte in word:
            while (then := steps[at].get(byte)) is None:
                taken += self.popped[at]
                at = self.fail[at]
            at = then
        return taken + self.rest[at]

    def count_all(self, words: list[bytes]) -> int:
        return sum(map(self.words.__getitem__, words))


@cache
def counter(content: str) -> PieceCounter:
    bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    return PieceCounter([bytes(bytes_of[x] for x in piece) for piece in json.loads(content)["model"]["vocab"] if set(piece) <= bytes_of.keys()])


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def compute(batch: pa.RecordBatch) -> list:
        own = counter(content.value)
        words = [text.split() for text in texts(batch.column(text_col))]
        return [[len(x) for x in words], [own.count_all(x) for x in words]]

    return add_columns(docs, "n_words long, n_tokens long", compute)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document under the byte-level vocabulary in TOKENIZER_DIR."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")
