"""Language-model scores of whole texts, from every pair and triple of words in the training texts.

Texts are read once and kept as batches of word numbers. Each token opens a
window of three words. The distinct windows of a batch go to the shard of their
first word, packed into one row a shard, together with how often training texts
hold them. A shard builds its trie and answers the same windows. A token's
probability is put together from the answers to the three windows it is in, so
a shard needs nothing of any other, and nothing that grows with the corpus is
broadcast or kept by one task.

A word that opens too many windows is split by its second word, and such a pair
by its third. Counts of what is split are broadcast: shares of all tokens sum to
one, so these are at most 2**19 whatever the corpus.

The model interpolates: a word's share after its context, with ``PRIOR``
imagined occurrences dealt out by the next shorter context. Below all contexts
are single words with one added to each count.

Texts are read in lower case (A-Z); each ends with an end token. A null or empty
text has only that; a long one is read whole. A word that no training text holds
counts as the unknown word. Rows count and are scored one by one, also repeated
ones. Columns of the input with the name of a new one are replaced. An empty
table gives an empty one; without training texts all words are unknown."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgraph.llm.decontaminate import LOWER
from reelgraph.llm.ngram_trie import STEPS, Trie, build
from reelgraph.llm.rows import fold, give_back_memory, saved, slices, table, texts, unused

#: Tokens of a batch (a longer text is a batch of its own) and, on average, of a shard.
BATCH_TOKENS, SHARD_TOKENS = 3 << 19, 1 << 21
LEAST_SHARDS = 64
#: Words and pairs are split beyond so many windows, and beyond one in 2**SPLIT_SHARE of all.
SPLIT_WINDOWS, SPLIT_SHARE = 1 << 16, 17
#: Imagined occurrences after one word and after two.
PRIOR = (30.0, 10.0)
END = b"\n"  # no word has a line break
ASKED, LEARNED = 1, 2
ABSENT = 255
#: What the trie's 8-bit codes stand for.
VALUES = np.r_[10.0 ** (-np.arange(ABSENT) / STEPS), 0.0]
MIX = np.uint64(0x9E3779B97F4A7C15)
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Numbers(dict):
    """Numbers of the words of a batch in order of appearance; 0 is what follows the end."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: the lowest bytes of all, then the next ones."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def unpacked(content: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(places.T).reshape(-1).view(kind)


def mixed(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    out = (keys ^ (more >> np.uint64(29))) * MIX + more
    return out ^ out >> np.uint64(32)


def read_texts(docs: DataFrame, text_col: str, mark: str) -> DataFrame:
    """Batches of texts as word numbers. The other columns travel with them as an Arrow message."""

    def batch_row(held: list[pa.RecordBatch], tokens: list[np.ndarray], numbers: Numbers) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        marks, sizes = rows[mark].to_numpy().astype(np.int8), np.array([len(t) for t in tokens], np.int64)
        keys = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        row = {"rows": sink.getvalue().to_pybytes(), "marks": marks.tobytes(), "sizes": sizes.tobytes(), "keys": keys.tobytes(),
               "tokens": packed(np.concatenate(tokens)), "n": int(sizes.sum()), "learned": int(sizes[marks & LEARNED > 0].sum())}
        return pa.RecordBatch.from_pylist([row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, numbers, size = [], [], Numbers(), 0
        for batch in slices(batches):
            start = 0
            for at, text in enumerate(texts(batch.column(text_col)), 1):
                tokens.append(np.array([*map(numbers.__getitem__, text.translate(LOWER).split()), numbers[END]], np.uint32))
                size += len(tokens[-1])
                if size >= BATCH_TOKENS:
                    yield batch_row([*held, batch.slice(start, at - start).drop_columns([text_col])], tokens, numbers)
                    held, tokens, numbers, size, start = [], [], Numbers(), 0, at
            if start < batch.num_rows:
                held.append(batch.slice(start).drop_columns([text_col]))
        if tokens:
            yield batch_row(held, tokens, numbers)

    return docs.mapInArrow(run, "rows binary, marks binary, sizes binary, keys binary, tokens binary, n long, learned long") \
        .withColumn("batch", F.monotonically_increasing_id())


def single_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each is large; memory of the one before goes back to the system."""
    for part in parts:
        for at in range(part.num_rows):
            yield part.slice(at, 1).to_pylist()[0]
            give_back_memory()


class Batch:
    """A batch of texts; ``words`` has two places more than there are tokens."""

    def __init__(self, row: dict):
        self.keys = np.r_[np.uint64(0), np.frombuffer(row["keys"], np.uint64)]
        self.sizes, self.marks = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["marks"], np.int8)
        self.words = np.concatenate([unpacked(row["tokens"], np.uint32).view(np.int32), np.zeros(2, np.int32)])
        self.ends = np.cumsum(self.sizes)
        self.learned = np.repeat(self.marks & LEARNED > 0, self.sizes)

    def followers(self) -> tuple[np.ndarray, np.ndarray]:
        """The second and third word of each token's window; 0 beyond the text's end."""
        second, third = self.words[1:-1].copy(), self.words[2:].copy()
        second[self.ends - 1] = third[self.ends - 1] = 0
        third[self.ends[self.sizes > 1] - 2] = 0
        return second, third


def distinct(first: np.ndarray, second: np.ndarray, third: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct window occurs first, in order of its words, and the number of every window."""
    bits = int(words).bit_length()
    pairs = first.astype(np.int64) << bits | second
    if 3 * bits > 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return np.unique(pairs << bits | third, return_index=True, return_inverse=True)[1:]


class Split:
    """Words and pairs whose windows are dealt to many shards, with their counts in training texts."""

    def __init__(self, found: DataFrame):
        rows = found.orderBy("key").toPandas()
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], rows["learned"].to_numpy(np.int64)[order]
        self.known_words = int(((rows["size"] == 1) & (rows["learned"] > 0)).sum())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; -1 if it is not split."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def shards(self, keys: np.ndarray, windows: np.ndarray, shards: int) -> np.ndarray:
        """Shard of each window of words with these keys."""
        out = mixed(keys, keys)
        wide = (self.find(out) >= 0)[windows[0]]
        out = out[windows[0]]
        for more in windows[1:]:
            out[wide] = mixed(out[wide], keys[more[wide]])
            wide[wide] = self.find(out[wide]) >= 0
        return (out % np.uint64(shards)).astype(np.int64)


def prefix_counts(batches: DataFrame, wanted: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> DataFrame:
    """(key, size, n, learned): windows that begin with a word or a pair, where ``wanted``
    (keys, windows, tokens of the batch) says so. A pair is only asked about if its first word is wanted."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(parts):
            own = Batch(row)
            first, second = own.words[:-2], own.followers()[0]
            keys, size = mixed(own.keys, own.keys), len(own.keys)
            n = np.bincount(first, minlength=size)
            often = wanted(keys, n, len(first)) & (n > 0)
            found = [(keys[often], np.full(often.sum(), 1), n[often], np.bincount(first[own.learned], minlength=size)[often])]
            inside = often[first]
            pairs, place, n = np.unique(first[inside].astype(np.int64) * size + second[inside], return_inverse=True, return_counts=True)
            pair_keys = mixed(keys[pairs // size], own.keys[pairs % size])
            often = wanted(pair_keys, n, len(first))
            found.append((pair_keys[often], np.full(often.sum(), 2), n[often], np.bincount(place, own.learned[inside], len(pairs))[often].astype(np.int64)))
            out = [np.concatenate(x) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(out[0].view(np.int64)), *map(pa.array, out[1:])], names=["key", "size", "n", "learned"])

    return batches.select("sizes", "marks", "keys", "tokens").mapInArrow(run, "key long, size long, n long, learned long") \
        .groupBy("key", "size").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def split_prefixes(batches: DataFrame, tokens: int) -> Split:
    """What has ``least`` windows has half its share of them in batches where it has half that share or more."""
    least = max(SPLIT_WINDOWS, tokens >> SPLIT_SHARE)
    found = prefix_counts(batches, lambda _, n, size: 2 * n * tokens >= least * size).filter(F.col("n") * 2 >= least)
    held = batches.sparkSession.sparkContext.broadcast(Split(found))
    return Split(prefix_counts(batches, lambda keys, *_: held.value.find(keys) >= 0))


def windows_by_shard(batches: DataFrame, split: Broadcast, shards: int) -> DataFrame:
    """One row for each batch and shard: its distinct windows over the keys of their words, and their counts in training texts."""
    def deal(row: dict) -> Iterator[pa.RecordBatch]:
        own = Batch(row)
        windows, place, order, starts = dealt(own, split.value, shards)
        counts = np.bincount(place, own.learned, windows.shape[1]).astype(np.uint32)
        del place
        for shard in np.flatnonzero(np.diff(starts)).tolist():
            mine = order[starts[shard]: starts[shard + 1]]
            used, numbers = np.unique(windows[:, mine], return_inverse=True)
            by_key = np.argsort(own.keys[used])
            rank = np.empty(len(used), np.uint32)
            rank[by_key] = np.arange(len(used))
            yield pa.RecordBatch.from_pylist([{"shard": shard, "batch": row["batch"], "windows": packed(rank[numbers]), "counts": packed(counts[mine]),
                                               "keys": packed(np.diff(own.keys[used[by_key]], prepend=np.uint64(0)))}]).select(["shard", "batch", "keys", "windows", "counts"])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(parts):
            yield from deal(row)

    return batches.select("batch", "sizes", "marks", "keys", "tokens") \
        .mapInArrow(run, "shard long, batch long, keys binary, windows binary, counts binary")


def dealt(own: Batch, split: Split, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of a batch, the window of each token, the windows in order of their shards, and where each shard starts."""
    first, (second, third) = own.words[:-2], own.followers()
    at, place = distinct(first, second, third, len(own.keys))
    windows = np.stack([first[at], second[at], third[at]])
    shard = split.shards(own.keys, windows, shards)
    order = np.argsort(shard, kind="stable")
    return windows, place, order, np.searchsorted(shard[order], np.arange(shards + 1))


def pairs_of(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a new pair begins among windows in order, and the number of each window's pair."""
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)]
    return new, np.cumsum(new) - 1


def shard_trie(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, word_counts: np.ndarray,
               pair_count: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Trie:
    """Trie of distinct windows in order, each seen ``n`` times."""
    inside = second > 0
    first, second, third, n = first[inside], second[inside], third[inside], n[inside]
    new, pair = pairs_of(first, second)
    a, b = first[new], second[new]
    counts = pair_count(a, b, np.bincount(pair, n, len(a)))
    seen, whole = counts > 0, (third > 0) & (n > 0)  # a split pair may be seen in other shards only
    a, b, counts = a[seen], b[seen], counts[seen]
    pair, third, n = (np.cumsum(seen) - 1)[pair[whole]], third[whole], n[whole]
    return Trie(build(len(word_counts), [
        (a, b, np.log10(counts / (word_counts[a] + PRIOR[0])), np.log10(PRIOR[1] / (counts + PRIOR[1]))),
        (pair, third, np.log10(n / (counts[pair] + PRIOR[1])), np.zeros(len(pair)))]))


def answers(windows: DataFrame, split: Broadcast) -> DataFrame:
    """For each batch and shard the counts of first words, and three codes for each
    window: the pair's share, its weight for shorter contexts, and the triple's share."""
    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        local = [np.cumsum(unpacked(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        keys, numbers = np.unique(np.concatenate([[np.uint64(0)], *local]), return_inverse=True)
        numbers, starts = numbers.astype(np.int32), np.cumsum([1, *map(len, local)])
        asked = [numbers[start:][unpacked(r["windows"], np.uint32).reshape(3, -1)] for start, r in zip(starts, rows)]
        every = np.concatenate(asked, axis=1)
        at, place = distinct(*every, len(keys))
        first, second, third = every[:, at]
        n = np.bincount(place, np.concatenate([unpacked(r["counts"], np.uint32) for r in rows]), len(at))
        word_keys, held = mixed(keys, keys), split.value
        word_counts, wide = np.bincount(first, n, len(keys)), held.find(word_keys)
        known = int(np.count_nonzero(word_counts[wide < 0]))
        word_counts[wide >= 0] = held.counts[wide[wide >= 0]]

        def pair_count(a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> np.ndarray:
            wide = held.find(mixed(word_keys[a], keys[b]))
            return np.where(wide >= 0, held.counts[wide] if len(held.counts) else 0, counts)

        trie = shard_trie(first, second, third, n, word_counts, pair_count)
        codes = np.full((3, len(at)), ABSENT, np.uint8)
        codes[1] = 0
        new, pair = pairs_of(first, second)
        pair = trie.find(0, first[new], np.where(second[new] > 0, second[new], -1))[pair]
        triple = trie.find(1, pair, np.where(third > 0, third, -1))
        codes[0, pair >= 0], codes[1, pair >= 0] = np.minimum(trie.chance[0][pair[pair >= 0]], ABSENT - 1), trie.back_off[0][pair[pair >= 0]]
        codes[2, triple >= 0] = np.minimum(trie.chance[1][triple[triple >= 0]], ABSENT - 1)
        ends = np.cumsum([x.shape[1] for x in asked])
        out = [{"batch": r["batch"], "shard": r["shard"], "known": known, "codes": packed(codes[:, place[end - x.shape[1]: end]]),
                "counts": packed(word_counts[in_order(x[0])].astype(np.int64))} for r, x, end in zip(rows, asked, ends)]
        give_back_memory()
        return pa.Table.from_pylist(out)

    return windows.groupBy("shard").applyInArrow(answer, "batch long, shard long, known long, codes binary, counts binary")


def in_order(first: np.ndarray) -> np.ndarray:
    """The distinct first words of windows that are sorted by them."""
    return first[np.r_[True, first[1:] != first[:-1]]]


def token_chances(own: Batch, split: Split, shards: int, answered: list[dict], total: int, vocabulary: int) -> tuple[np.ndarray, ...]:
    """For each token its count, and its probability alone and after the words before it."""
    windows, place, order, starts = dealt(own, split, shards)
    codes, counts = np.zeros((3, windows.shape[1]), np.uint8), np.zeros(len(own.keys))
    for row in answered:
        mine = order[starts[row["shard"]]: starts[row["shard"] + 1]]
        codes[:, mine] = unpacked(row["codes"], np.uint8).reshape(3, -1)
        counts[in_order(windows[0, mine])] = unpacked(row["counts"], np.int64)
    words = own.words[:-2]
    count = counts[words]
    alone = (count + 1) / (total + vocabulary + 1)
    pair_share, weight, triple_share = VALUES[codes][:, place]
    inside = np.ones(len(words), bool)
    inside[(own.ends - own.sizes)] = False
    chance = alone.copy()
    after = np.flatnonzero(inside)
    chance[after] = pair_share[after - 1] + PRIOR[0] / (count[after - 1] + PRIOR[0]) * alone[after]
    after = after[inside[after - 1]]
    chance[after] = triple_share[after - 2] + weight[after - 2] * chance[after]
    return count, alone, chance


def score_texts(docs: DataFrame, training: DataFrame | Column, text_col: str = "text") -> DataFrame:
    """``docs`` without their texts, with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score`` (the
    model). ``training`` is a table of texts, or a condition on ``docs``."""
    spark, new = docs.sparkSession, StructType.fromDDL(SCORES)
    docs = docs.select(*(c for c in docs.columns if c == text_col or c.lower() not in new.names))
    mark = unused(docs, "_mark")
    if isinstance(training, Column):
        marked = docs.withColumn(mark, F.when(training, ASKED | LEARNED).otherwise(ASKED))
    else:
        marked = docs.withColumn(mark, F.lit(ASKED)).unionByName(training.select(text_col).withColumn(mark, F.lit(LEARNED)), allowMissingColumns=True)
    batches = saved(read_texts(marked, text_col, mark), "texts-as-numbers")
    tokens, total = batches.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    shards = max(LEAST_SHARDS, tokens // SHARD_TOKENS)
    prefixes = split_prefixes(batches, tokens)
    split = spark.sparkContext.broadcast(prefixes)
    answered = saved(answers(windows_by_shard(batches, split, shards), split), "window-chances")
    known = answered.groupBy("shard").agg(F.max("known").alias("known")).agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    vocabulary = known + prefixes.known_words
    schema = StructType([*docs.drop(text_col).schema, *new])
    types = to_arrow_schema(new)

    def scored(row: dict) -> list[pa.RecordBatch]:
        own = Batch(row)
        count, alone, chance = token_chances(own, split.value, shards, row["answers"], total, vocabulary)
        starts = own.ends - own.sizes
        made = [own.sizes, np.add.reduceat((count > 0).astype(np.int64), starts), np.full(len(starts), total),
                np.add.reduceat(np.log10(alone), starts), np.add.reduceat(np.log10(chance), starts)]
        rows = pa.ipc.open_stream(row["rows"]).read_all()
        for values, field in zip(made, types):
            rows = rows.append_column(field.name, pa.array(values, field.type))
        return rows.filter(pa.array(own.marks & ASKED > 0)).drop_columns([mark]).to_batches()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(parts):
            yield from scored(row)

    gathered = answered.groupBy("batch").agg(F.collect_list(F.struct("shard", "codes", "counts")).alias("answers"))
    return batches.join(gathered, "batch").select("rows", "sizes", "marks", "keys", "tokens", "answers").mapInArrow(run, schema)


def held_out() -> Column:
    return fold("doc_id", 7) == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out())
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
