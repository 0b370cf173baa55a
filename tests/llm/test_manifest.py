"""Dataset manifests against a tree that is built row by row."""

import random
from hashlib import sha256
from itertools import groupby
from zlib import crc32

from pyspark.sql import functions as F

from reelgraph.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root of a list of hashes, and for each of them the hashes before and after it on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            start = at - at % 16
            proof.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], proofs


def plain(rows):
    part = lambda r: (r[1] is not None, (r[1] or "").encode())
    parts = [sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, own in groupby(sorted(rows, key=part), part)]
    climbed = [climb([leaf(r) for r in own]) for own in parts]
    root, upper = climb([subroot for subroot, _ in climbed])
    out = []
    for own, (subroot, lower), above in zip(parts, climbed, upper):
        for row, steps in zip(own, lower):
            steps, text = steps + above, row[4]
            if row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            value = leaf((*row[:4], text))
            for before, after in steps:
                value = h(before + value + after)
            out.append((row[0], leaf(row), subroot, root, h("".join(a + b for a, b in steps)), value, value == root))
    return sorted(out, key=str)


def rows():
    draw = random.Random(3)
    out = [(i, draw.choice(["a", "a", "a", "Über"] + [f"s{k}" for k in range(20)]), draw.choice(["en", None]), i % 7, draw.choice(["Text É", "text", "", None]),
            "x", "y") for i in range(700)]
    return out + [(None, None, None, None, None, None, None), (900, None, "en", 1, "One", "x", "y"), (900, None, "en", 1, "One", "x", "y"),
                  (901, "", "en", 1, "long " * 100_000, "x", "y"), (-5, "lone", "en", 1, "Lone", "x", "y")]


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    for name, made in (("many", rows()), ("one", rows()[:1]), ("one-part", [(i, "a", "en", 1, "T", "x", "y") for i in range(16 ** 2 + 1)])):
        folder = str(tmp_path / name)
        spark.createDataFrame(made, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
        assert sorted(map(tuple, manifest.document_proofs(spark, folder).collect()), key=str) == plain(made)


def test_empty_table(spark):
    docs = spark.createDataFrame(rows()[:1], SCHEMA).filter(F.lit(False))
    assert manifest.build_manifest(docs, ["doc_id", "text"]).count() == 0
