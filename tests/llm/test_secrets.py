"""Secrets in made-up texts, open and wrapped in layers of encoding. No credential here is real."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from urllib.parse import quote

from reelgraph.llm import secrets

OPEN = "Password: 'hunter2hunter2'"  # made up
PATTERNS = (("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""),
            ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+"))


def plain(text):
    """Open secrets by the patterns alone."""
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, m.end()))
    return [f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def spans(text, layers=None):
    return [f"{x['kind']}:{x['start']}:{x['end']}" for x in secrets.find_secrets(text.encode()) if layers is None or x["layers"] == layers]


def test_open_secrets_equal_the_plain_patterns():
    draw = random.Random(2)
    parts = ["token", "SECRET", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "ſecret", "x", "\n", "日"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        assert spans(text, "") == plain(text)


def test_wrapped_secrets_are_found_at_their_place():
    wraps = {
        "url": lambda s: "".join(f"%{b:02X}" for b in s.encode()),
        "unicode": lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        "base64": lambda s: base64.b64encode(s.encode()).decode(),
        "base64>compressed": lambda s: base64.b64encode(gzip.compress(s.encode(), mtime=0)).decode(),
        "base64>compressed>url>base64": lambda s: base64.b64encode(zlib.compress(quote(base64.b64encode(s.encode()).decode() + " 100% é").encode())).decode(),
    }
    for layers, wrap in wraps.items():
        inner = wrap(OPEN)
        text = f"Sœur, é: {inner} and on. {inner}"
        first, second = 9, 9 + len(inner) + 9
        assert spans(text) == [f"assign:{at}:{at + len(inner)}" for at in (first, second)], layers
        assert {x["layers"] for x in secrets.find_secrets(text.encode())} == {layers}


def test_partly_escaped_secret_maps_to_its_own_span():
    text = "é token%3Dabcd%65fghij end"
    assert spans(text) == ["assign:2:22"]
    assert spans("a https://host/path/" + base64.b64encode(OPEN.encode()).decode()) != []


def test_layers_that_repeat_or_expand_end():
    zeros = base64.b64encode(gzip.compress(bytes(100_000_000), mtime=0)).decode()
    assert spans(zeros + " %25252525 \\u005cu005c &#38;#38;") == []
    deep = OPEN
    for _ in range(12):
        deep = base64.b64encode(deep.encode()).decode()
    assert spans(deep) == [f"assign:0:{len(deep)}"]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "word " * 200_000 + OPEN, None), (3, OPEN, "x"), (3, OPEN, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Secrets string")
    out = secrets.scan_texts(docs).collect()
    assert [len(r.secrets) for r in out] == [0, 0, 1, 1, 1] and out[2].secrets[0].start == 1_000_000
    assert secrets.scan_texts(docs.limit(0)).count() == 0


def test_document_secrets(spark, tmp_path):
    wrapped = base64.b64encode(OPEN.encode()).decode()
    spark.createDataFrame([(1, f"{OPEN} {wrapped}"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    first, second = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    own = plain(OPEN)
    assert (first.n_assign, first.n_access, first.n_hex) == (1, 0, 0) and first.base_sha256 == hashlib.sha256(own[0].encode()).hexdigest()
    assert first.spans == f"{own[0]},assign:{len(OPEN) + 1}:{len(OPEN) + 1 + len(wrapped)}"
    assert second.spans == "" and second.base_sha256 == hashlib.sha256(b"").hexdigest()
