"""Conversations as training text, with typed content parts.

A turn's content is a list of parts. A visitor turns each into text: text parts
as they are, images, sounds and documents into placeholders, while it notes the
attachment and how many tokens the placeholder stands for. Turns are put
between markers. Markers inside a text get a backslash, which reading back
takes out again, so no text can end its turn or start another.

The loss mask names the spans of the output that a model learns to write: the
texts of assistant turns, without markers.

Turns come in order of their number, then role and text; repeated rows are
turns of their own. A null text, role, part list or part is empty."""

from __future__ import annotations

import hashlib
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.rows import add_columns

PARTS = "array<struct<kind: string, text: string, ref: string, amount: double>>"
ATTACHMENTS = "array<struct<kind: string, ref: string, tokens: long>>"
START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Writes the parts of one turn. ``amount`` is an image's pixels, a sound's seconds or a document's pages."""

    pixels_per_token: float = 784.0
    tokens_per_second: float = 25.0
    tokens_per_page: float = 600.0
    written: list[str] = field(default_factory=list)
    waiting: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def content(self) -> str:
        """All parts so far. Neighbouring texts are escaped as one, lest a marker be put together from several."""
        self.written.append(escape("".join(self.waiting)))
        self.waiting.clear()
        return "".join(self.written)

    def visit_image(self, part: dict) -> None:
        self.attach(part, (part["amount"] or 0) / self.pixels_per_token)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, (part["amount"] or 0) * self.tokens_per_second)

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["amount"] or 0) * self.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def attach(self, part: dict, tokens: float) -> None:
        self.content()
        self.written.append(f"<|{part['kind']}|>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": max(1, math.ceil(tokens))})


def flatten_parts(turns: DataFrame, parts_col: str = "parts") -> DataFrame:
    """``turns`` with ``content``, the escaped text with placeholders, and ``attachments`` in the same order."""
    def compute(batch: pa.RecordBatch) -> list:
        visitors = []
        for parts in batch.column(parts_col).to_pylist():
            visitors.append(PartVisitor())
            for part in parts or ():
                visitors[-1].visit(part)
        return [[v.content() for v in visitors], [v.attachments for v in visitors]]

    return add_columns(turns, f"content string, attachments {ATTACHMENTS}", compute)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts") -> DataFrame:
    """One row a conversation: ``formatted``, the ``loss_mask`` as spans of characters, and ``attachments``."""
    role = F.coalesce(F.col(role_col), F.lit(""))
    safe_role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    flat = flatten_parts(turns.select(conv_col, turn_col, role_col, parts_col), parts_col)
    row = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), "content", "attachments",
                   F.concat(F.lit(START), F.regexp_replace(safe_role, r"<(\\*)\|", r"<\\$1|"), F.lit("\n")).alias("head"))
    gathered = flat.groupBy(conv_col).agg(F.sort_array(F.collect_list(row)).alias("_turns"))
    step = F.aggregate(
        "_turns", F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["content"]) + F.lit(len(END) + 1)).alias("at"),
            F.when(t["role"] == LEARNED, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"),
                (done["at"] + F.length(t["head"]) + F.length(t["content"])).alias("end"))))).otherwise(done["spans"]).alias("spans")))
    return gathered.select(
        conv_col, F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["content"], F.lit(END + "\n"))), "").alias("formatted"),
        step["spans"].alias("loss_mask"), F.flatten(F.transform("_turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, and texts under the loss mask."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def compute(batch: pa.RecordBatch) -> list:
        rows = []
        for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist()):
            turns = read_turns(text)
            learned = "".join(unescape(text[span["start"]:span["end"]]) for span in mask)
            rows.append((len(turns), digest("".join(f"{role}\n{own}\n" for role, own in turns)), len(learned), digest(learned), len(text)))
        return list(zip(*rows)) or [[]] * 5

    return add_columns(formatted, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
                       compute).drop("formatted", "loss_mask", "attachments")
