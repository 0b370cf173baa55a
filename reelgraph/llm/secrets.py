"""Secrets in texts, also inside encoded and compressed parts.

Three kinds are found: values assigned to a password, token or key, access key
ids, and long hexadecimal strings. A worklist then unwraps every layer of a
text: URL and Unicode escapes, base64, and what base64 holds in compressed form.
Each new layer is scanned and unwrapped in turn until nothing new comes out; a
layer that was seen at the same place before ends there, so data that unpack
to themselves do no harm. A find in a layer is reported at the place in the
text that it was decoded from.

Decompressed data are read in windows that overlap, so memory stays bounded
however far they expand. A null or empty text has no secrets. Other columns
stay; one named ``secrets`` is replaced."""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.decontaminate import LOWER
from reelgraph.llm.rows import add_columns, table, texts

KINDS = ("assign", "access", "hex")
SECRETS = "array<struct<kind: string, start: int, end: int, layers: string>>"
#: Every assigned name holds one of these.
NAMES = (b"passw", b"secret", b"token", b"api")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16
HEX_DIGITS = bytes(1 if c in b"0123456789abcdef" else 0 for c in range(256))

URL = re.compile(rb"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(rb"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
#: Base64 in lines, or a run long enough for the shortest secret.
BASE64 = re.compile(rb"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]*={0,2}|[A-Za-z0-9+/_-]{19,}={0,2}")
BASE64_LETTERS = bytes(1 if chr(c).isalnum() and c < 128 or c in b"+/_-" else 0 for c in range(256))
#: First bytes of compressed data, and what unpacks them.
PACKED: tuple[tuple[bytes, Callable], ...] = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x\x01", zlib.decompressobj), (b"x^", zlib.decompressobj),
    (b"x\x9c", zlib.decompressobj), (b"x\xda", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\x00", lzma.LZMADecompressor))
WINDOW, OVERLAP = 1 << 24, 1 << 14
CONTROL = bytes(c for c in range(32) if c not in b"\t\n\r")


def scan(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of every secret that stands openly in a text."""
    lower = text.translate(LOWER)
    if any(name in lower for name in NAMES):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(lower) if m.end() - m.start(1) >= LEAST_VALUE)
    if b"AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS)
    if b"\x01" * 32 in text.translate(HEX_DIGITS):
        yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


@dataclass
class Layer:
    """A decoded text, its decoders so far, and where it comes from: pieces that
    begin at ``starts`` came from the spans ``sources`` of the whole text. A piece
    as long as its span was copied, any other was decoded as a whole."""

    text: bytes
    names: tuple[str, ...]
    starts: list[int]
    sources: list[tuple[int, int]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span of the whole text that a span of this layer came from."""
        out = []
        for at, side in ((start, 0), (max(start, end - 1), 1)):
            piece = bisect_right(self.starts, at) - 1
            first, last = self.sources[piece]
            after = self.starts[piece + 1] if piece + 1 < len(self.starts) else len(self.text)
            copied = last - first == after - self.starts[piece]
            out.append(first + at - self.starts[piece] + side if copied else (first, last)[side])
        return out[0], out[1]


def unescaped(layer: Layer, name: str, escapes: re.Pattern, decode: Callable[[bytes], bytes]) -> Iterator[Layer]:
    """The layer with its escapes decoded in place."""
    parts, starts, sources, at, size = [], [], [], 0, 0

    def keep(part: bytes, span: tuple[int, int]) -> None:
        nonlocal size
        if part:
            parts.append(part)
            starts.append(size)
            sources.append(span)
            size += len(part)

    def copy(start: int, end: int) -> None:  # piece by piece, as the layer itself may be decoded
        while start < end:
            piece = bisect_right(layer.starts, start)
            stop = min(end, layer.starts[piece] if piece < len(layer.starts) else end)
            keep(layer.text[start:stop], layer.source(start, stop))
            start = stop

    for found in escapes.finditer(layer.text):
        copy(at, found.start())
        keep(decode(found[0]), layer.source(*found.span()))
        at = found.end()
    if at:
        copy(at, len(layer.text))
        if parts:
            yield Layer(b"".join(parts), (*layer.names, name), starts, sources)


def url_bytes(escape: bytes) -> bytes:
    return bytes.fromhex(escape.replace(b"%", b"").decode())


def unicode_text(escape: bytes) -> bytes:
    if escape.startswith(b"&#"):
        digits = escape[2:-1].decode()
        point = int(digits[1:], 16) if digits[0] in "xX" else int(digits)
        return chr(point).encode("utf-8", "replace") if point < 0x110000 else escape
    codes = [int(x, 16) for x in escape[2:].decode().split(escape[:2].decode())]
    return b"".join(x.to_bytes(2, "big") for x in codes).decode("utf-16-be", "replace").encode()


def readable(content: bytes) -> bool:
    if content.translate(None, CONTROL) != content:
        return False
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def unpacked(content: bytes) -> Iterator[bytes]:
    """Windows of the decompressed content, as far as it is sound; none if it isn't compressed."""
    for first, opener in PACKED:
        if content.startswith(first):
            reader, tail, left = opener(), b"", content
            try:
                while not reader.eof:
                    part = reader.decompress(left, WINDOW)
                    left = getattr(reader, "unconsumed_tail", b"")
                    if not part and not left:
                        break
                    yield tail + part
                    tail = part[-OVERLAP:]
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                pass


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """What the base64 parts of a layer hold, if it is text or compressed."""
    if b"\x01" * 19 not in layer.text.translate(BASE64_LETTERS):
        return
    for found in BASE64.finditer(layer.text):
        span = layer.source(*found.span())
        joined = re.sub(rb"[\r\n=]", b"", found[0])
        for part in dict.fromkeys([joined, *re.split(rb"[/_-]", joined)]):  # the run may be the end of a path
            if len(part) < 19 or len(part) % 4 == 1:
                continue
            content = base64.b64decode(part.translate(bytes.maketrans(b"-_", b"+/")) + b"=" * (-len(part) % 4))
            if readable(content):
                yield Layer(content, (*layer.names, "base64"), [0], [span])
            for window in unpacked(content):
                yield Layer(window, (*layer.names, "base64", "compressed"), [0], [span])


def inner_layers(layer: Layer) -> Iterator[Layer]:
    if b"%" in layer.text:
        yield from unescaped(layer, "url", URL, url_bytes)
    if b"\\" in layer.text or b"&#" in layer.text:
        yield from unescaped(layer, "unicode", UNICODE, unicode_text)
    yield from base64_layers(layer)


def find_secrets(text: bytes) -> list[dict]:
    """Secrets of a text by place and kind, in characters. ``layers`` names what
    was unwrapped to find one; it is empty for those that stand openly."""
    found: dict[tuple[int, int, int], str] = {}
    seen, work = set(), [iter([Layer(text, (), [0], [(0, len(text))])])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = xxhash.xxh3_128_digest(layer.text), layer.source(0, len(layer.text))
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in scan(layer.text):
            first, last = layer.source(start, end)
            found.setdefault((first, kind, last), ">".join(layer.names))
        work.append(inner_layers(layer))
    characters, at, count = {}, 0, 0
    for edge in sorted({x for start, _, end in found for x in (start, end)}):
        count += len(text[at:edge].decode("utf-8", "replace"))
        characters[edge], at = count, edge
    return [{"kind": KINDS[kind], "start": characters[start], "end": characters[end], "layers": layers}
            for (start, kind, end), layers in sorted(found.items())]


def scan_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``secrets`` of each text."""
    return add_columns(docs, f"secrets {SECRETS}", lambda batch: [[find_secrets(text) for text in texts(batch.column(text_col))]])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many stand openly, a digest of their places, and the places of all."""
    found = scan_texts(table(spark, folder, "documents").select("doc_id", "text")).drop("text") \
        .withColumn("open", F.expr("filter(secrets, x -> x.layers = '')"))
    spans = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select("doc_id", *[F.expr(f"CAST(size(filter(open, x -> x.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS],
                        F.sha2(F.expr(spans.format("open")), 256).alias("base_sha256"), F.expr(spans.format("secrets")).alias("spans"))
