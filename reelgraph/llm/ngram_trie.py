"""A compact n-gram trie of Elias-Fano sequences, searched by numpy arrays of queries.

Each level holds its n-grams in the order of their contexts. The successors of
a context are numbered relative to it: to each word number the context's place
times the vocabulary size is added, which makes a whole level one rising
sequence. A second rising sequence points from each context to its first
successor. Probabilities and back-off weights are quantised to 8 bits."""

from __future__ import annotations

import tempfile

import numpy as np

WORD = 64
#: Quantisation steps per decade of a probability.
STEPS = 32


def quantised(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-log10 * STEPS), 0, 255).astype(np.uint8)


class Rising:
    """Elias-Fano code of a non-decreasing sequence below ``limit``: low bits
    packed, high bits in unary with a directory for selection."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.size, self.low_bits = (int(x) for x in arrays[f"{name}.shape"])
        self.lows, self.highs = arrays[f"{name}.lows"], arrays[f"{name}.highs"]
        self.ones = np.r_[0, np.cumsum(np.bitwise_count(self.highs), dtype=np.int64)]
        self.zeros = np.arange(len(self.ones)) * WORD - self.ones

    @staticmethod
    def code(values: np.ndarray, limit: int, name: str) -> dict[str, np.ndarray]:
        values = values.astype(np.uint64)
        low_bits = max(0, int(limit // max(1, len(values))).bit_length() - 1)
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(-(-(len(values) + (limit >> low_bits) + 2) // WORD) * WORD, np.uint8)
        unary[positions] = 1
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        packed = np.zeros(-(-(len(values) * low_bits) // WORD) * WORD + WORD, np.uint8)
        packed[:bits.size] = bits.reshape(-1)
        words = [np.packbits(x, bitorder="little").view("<u8") for x in (packed, unary)]
        return {f"{name}.shape": np.array([len(values), low_bits]), f"{name}.lows": words[0], f"{name}.highs": words[1]}

    def low(self, at: np.ndarray) -> np.ndarray:
        start = at * self.low_bits
        word, shift = start // WORD, (start % WORD).astype(np.uint64)
        over = np.where(shift > 0, self.lows[np.minimum(word + 1, len(self.lows) - 1)] << (np.uint64(WORD) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return ((self.lows[word] >> shift) | over) & np.uint64((1 << self.low_bits) - 1)

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the k-th one or zero of the high bits."""
        counts = self.ones if bit else self.zeros
        word = np.searchsorted(counts, k, "right") - 1
        left, place = k - counts[word], word * WORD
        bits = self.highs[word] if bit else ~self.highs[word]
        for width in (32, 16, 8, 4, 2, 1):  # keep the half that holds it
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            above = left >= lower
            left -= lower * above
            place += above * width
            bits = bits >> above * np.uint64(width)
        return place

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.select(at, 1) - at) << self.low_bits) | self.low(at).astype(np.int64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not below each value."""
        high, low = values >> self.low_bits, (values & ((1 << self.low_bits) - 1)).astype(np.uint64)
        start = np.where(high > 0, self.select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self.select(high, 0) - high
        while len(open_ := np.flatnonzero(start < end)):  # halve the places with the same high bits
            middle = (start[open_] + end[open_]) // 2
            below = self.low(middle) < low[open_]
            start[open_[below]], end[open_[~below]] = middle[below] + 1, middle[~below]
        return start


def build(vocabulary: int, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> bytes:
    """The trie as bytes. For each order from 2 on: contexts (their place in the
    level below, ascending), words, and log10 probabilities and back-off weights."""
    arrays, below = {"levels": np.array([vocabulary, len(levels)])}, vocabulary
    for k, (context, word, chance, back_off) in enumerate(levels):
        arrays |= Rising.code(context.astype(np.int64) * vocabulary + word, below * vocabulary, f"{k}.words")
        arrays |= Rising.code(np.searchsorted(context, np.arange(below + 1)), len(context) + 1, f"{k}.starts")
        arrays |= {f"{k}.chance": quantised(chance), f"{k}.back_off": quantised(back_off)}
        below = len(context)
    parts, at = [], 0
    for name, array in arrays.items():
        content = array.tobytes()
        parts.append((name, array.dtype.str, at, len(array), content + bytes(-len(content) % 8)))
        at += len(parts[-1][-1])
    head = repr([p[:4] for p in parts]).encode()
    return len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8) + b"".join(p[4] for p in parts)


class Trie:
    """A built trie, mapped into memory from a file without a name that vanishes with the process."""

    def __init__(self, content: bytes):
        from ast import literal_eval

        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        size = int.from_bytes(content[:8], "little")
        base = 8 + size + -size % 8
        arrays = {name: np.asarray(mapped[base + at: base + at + n * np.dtype(kind).itemsize]).view(kind)
                  for name, kind, at, n in literal_eval(content[8: 8 + size].decode())}
        self.vocabulary, orders = (int(x) for x in arrays["levels"])
        self.words = [Rising(arrays, f"{k}.words") for k in range(orders)]
        self.starts = [Rising(arrays, f"{k}.starts") for k in range(orders)]
        self.chance = [arrays[f"{k}.chance"] for k in range(orders)]
        self.back_off = [arrays[f"{k}.back_off"] for k in range(orders)]

    def find(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place of each context's successor ``word``; -1 where the context or the word is missing (negative)."""
        out = np.full(len(word), -1)
        asked = np.flatnonzero((context >= 0) & (word >= 0))
        sequence = self.words[level]
        if not len(asked) or not sequence.size:
            return out
        context, word = context[asked].astype(np.int64), word[asked]
        wanted = context * self.vocabulary + word
        at = sequence.successor(wanted)
        inside = at < self.starts[level].get(context + 1)
        asked, at, wanted = asked[inside], at[inside], wanted[inside]
        same = sequence.get(at) == wanted
        out[asked[same]] = at[same]
        return out
