"""Encoding against the tokenizers library, and piece counts against a plain longest match."""

import json
import os
import random

import numpy as np
from tokenizers import Tokenizer

from reelgraph.llm import bpe, wordpiece

ODD = ["", "Σ ΑΣ", "İstanbul", "a\x1cb\x1d", "don't WE'LL '", "<|endoftext|> x <|startoftext|>", "１２３ 45", "日本語 テスト", "x" * 3000]


def test_encoding_and_decoding_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library, draw = bpe.Encoder(bpe.read_tokenizer(path)), Tokenizer.from_file(path), random.Random(5)
    letters = [chr(c) for c in (*range(0x250), *range(0x370, 0x400), *range(0x2000, 0x2070), 0x1F600, 0x3042, 0x1E9E)]
    for text in ODD + ["".join(draw.choices(letters, k=60)) for _ in range(1000)]:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert " ".join(own.strings[i] for i in ids) == library.decode(ids, skip_special_tokens=False)


def test_piece_counts_equal_a_plain_longest_match():
    content = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_of = {letter: byte for byte, letter in enumerate(bpe.byte_letters())}
    pieces = {bytes(byte_of[x] for x in p) for p in json.loads(content)["model"]["vocab"] if set(p) <= byte_of.keys()}
    own, draw = wordpiece.counter(content), random.Random(3)
    words = [bytes(draw.choices(b"aeinorst", k=draw.randint(1, 14))) for _ in range(3000)]
    for word in words + [bytes(draw.choices(range(33, 256), k=9)) for _ in range(500)]:
        left, n = b" " + word, 0
        while left:
            left, n = left[next(k for k in range(len(left), 0, -1) if left[:k] in pieces):], n + 1
        assert own.count(b" " + word) == n
