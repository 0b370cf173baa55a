"""Near-duplicate components, repeated passages and benchmark passages on small made-up texts."""

import random

import xxhash

from reelgraph.llm import decontaminate, simhash


def prose(draw, sentences, words=9):
    return [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(words)).capitalize() + "." for _ in range(sentences)]


def test_fingerprint_and_components_equal_brute_force(spark):
    draw = random.Random(2)
    base = [" ".join(prose(draw, 30)) for _ in range(20)]
    texts = base + [t.replace(t.split()[k], "changed", 1) for t in base for k in range(3)] + base[:5] + ["", "two words"]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    def plain(text):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    assert all(simhash.signed(p) == got[i].bits for i, p in enumerate(prints))
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == component


def test_benchmark_items_are_found_inside_long_documents(spark):
    draw = random.Random(6)
    items = [" ".join(prose(draw, n)) for n in (2, 3, 5, 9)] + ["only four words here"]
    filler = [" ".join(prose(draw, 800)) for _ in range(5)]
    rows = [(i, f[:9000] + " " + items[i % 4].upper() + " " + f[9000:]) for i, f in enumerate(filler)] + [(9, filler[0])]
    half = items[3].split()
    rows.append((10, filler[1] + " " + " ".join(half[: len(half) // 2])))  # half an item is no leak
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block=2)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 4) for i in range(5)}


def test_very_short_benchmark_items_are_found():
    draw = random.Random(14)
    texts = [" ".join(prose(draw, 1, n)) for n in range(5, 13) for _ in range(40)]
    items = decontaminate.Items(list(range(len(texts))), [decontaminate.normal_words(t.encode()) for t in texts])
    for i, text in enumerate(texts):
        document = " ".join([*prose(draw, 20), text, *prose(draw, 20)])
        assert items.contained(document.encode(), 0.8) == [(i, 1.0)]


def test_one_row_of_each_component_stays_also_without_ids(spark):
    draw = random.Random(15)
    a, b, c = (" ".join(prose(draw, 30)) for _ in range(3))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (None, c), (4, c)]
    out = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == sorted([(0, a), (0, b), (3, c)])
