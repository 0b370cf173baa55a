"""Byte-pair encoding with a tokenizer's vocabulary file, and decoding.

Reads the JSON file of a BPE tokenizer whose words end in a marker and whose
text is composed (NFC), lower-cased and split into contractions, runs of
letters, single digits and runs of signs. A word's symbols form a doubly
linked list; possible merges wait in a priority queue by rank and are skipped
when one of their symbols has changed since.

Null texts count as empty and have no tokens. Special tokens' strings inside a
text become their tokens, as the tokenizers library does by default."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.rows import Remembered, add_columns, table

#: Contractions, letters, a digit, or other signs.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Blanks to Python's split() that are signs to the tokenizer.
NO_BLANKS = regex.compile("[\x1c-\x1f]")


@cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 characters stand for themselves, the rest follow from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """The vocabulary and merge ranks of one tokenizer file."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model, added = parts["model"], {x["content"]: x["id"] for x in parts["added_tokens"]}
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.last = [ids[x] for x in byte_letters()], [ids[x + end] for x in byte_letters()]
        self.strings = [""] * (1 + max(*ids.values(), *added.values()))
        for string, number in [*ids.items(), *added.items()]:
            self.strings[number] = string
        self.vocabulary = pa.array(self.strings)
        #: Rank and merged symbol in one number, by the pair of symbols in one number.
        self.size = len(self.strings)
        self.merges = {ids[a] * self.size + ids[b]: rank * self.size + ids[a + b] for rank, (a, b) in enumerate(model["merges"])}
        self.special = {k: array("i", [v]).tobytes() for k, v in added.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.pattern = regex.compile(PIECES)
        self.words, self.stretches = Remembered(self.encode_word), Remembered(self.encode_stretch)

    def encode_word(self, word: str) -> bytes:
        content = word.encode("utf-8", "replace")
        symbols = [self.inner[b] for b in content]
        symbols[-1] = self.last[content[-1]]
        size, count, merge = self.size, len(symbols), self.merges.get
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        queue = [found << 32 | i for i in range(count - 1) if (found := merge(symbols[i] * size + symbols[i + 1])) is not None]
        heapq.heapify(queue)  # by rank, then from the left
        while queue:
            entry = heapq.heappop(queue)
            at, merged = entry & 0xFFFFFFFF, entry >> 32
            then = after[at]
            if then >= count or merge(symbols[at] * size + symbols[then]) != merged:
                continue  # stale: one of the two was merged since
            symbols[at], symbols[then] = merged % size, -1
            after[at] = following = after[then]
            if following < count:
                before[following] = at
                if (found := merge(symbols[at] * size + symbols[following])) is not None:
                    heapq.heappush(queue, found << 32 | at)
            if (previous := before[at]) >= 0 and (found := merge(symbols[previous] * size + symbols[at])) is not None:
                heapq.heappush(queue, found << 32 | previous)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode_stretch(self, stretch: str) -> bytes:
        """Tokens of a text without blanks."""
        if stretch.isalpha():
            return self.words[stretch]
        return b"".join(map(self.words.__getitem__, self.pattern.findall(stretch)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit numbers."""
        out = []
        for i, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
            if i % 2:
                out.append(self.special[part])
                continue
            # Letter by letter, a capital sigma always becomes the inner form of the small one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            stretches = self.pattern.findall(part) if NO_BLANKS.search(part) else part.split()
            out += map(self.stretches.__getitem__, stretches)
        return b"".join(out)


@cache
def encoder(content: str) -> Encoder:
    """One encoder for each worker and file."""
    return Encoder(content)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of each whole text. ``tokenizer`` is the file's path on the driver."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def compute(batch: pa.RecordBatch) -> list:
        ids = [encoder(content.value).encode(text or "") for text in batch.column(text_col).to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return add_columns(docs, "token_ids array<int>", compute)


def decode(encoded: DataFrame, tokenizer: str, separator: str = " ") -> DataFrame:
    """Encoded rows with ``decoded``, the vocabulary strings of ``token_ids`` put
    together; a file without a decoder of its own joins them with blanks."""
    content = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def compute(batch: pa.RecordBatch) -> list:
        ids = batch.column("token_ids")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)], dtype=np.int32)
        strings = encoder(content.value).vocabulary.take(ids.flatten())
        return [pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), strings), separator)]

    return add_columns(encoded, "decoded string", compute)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of every text with SHA-256 digests of its ids and of the decoded text."""
    ids = encode(docs.select("doc_id", "text"), tokenizer).drop("text")
    return decode(ids, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the word-level tokenizer in TOKENIZER_DIR."""
    return token_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
