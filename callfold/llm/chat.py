"""Chat conversations as training text, with attachments, and the way back.

A turn's content is a list of typed parts: text, image, audio or document. A visitor turns each part
into text, in order: a text part into itself, an attachment into a placeholder that the model's
input layer later expands. The attachment's reference, place and expanded number of tokens are
recorded beside the text.

Template of a turn: ``<|turn|>role<|says|>content<|end|>`` and a line break. Control strings inside
texts and roles, those of this template and of other common ones, get a backslash after their first
character, so no text can end a turn or open one. Further backslashes there are kept by adding one,
which makes the escape reversible. The loss mask covers the content of assistant turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows "<" or "[" in the control strings of common chat templates.
_CONTROL_REST = r"\||/?s>|/?INST\]|</?SYS>>"
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_CONTROL_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL_REST})")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_ATTACHMENT = "struct<kind:string,ref:string,start:int,n_tokens:bigint>"
FORMATTED = f"struct<formatted:string,loss:array<struct<start:int,end:int>>,attachments:array<{_ATTACHMENT}>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _spoken(content: str) -> str:
    """The source text of a turn's content. What a placeholder parts was escaped apart, so it's read apart."""
    return "".join(map(unescape, _PLACEHOLDER.split(content)))


def joined_texts(parts: Sequence[dict[str, Any] | None]) -> Iterator[dict[str, Any]]:
    """The parts without nulls, neighbouring texts as one: a control string may be spread over several."""
    for is_text, group in groupby(filter(None, parts), lambda part: part["kind"] == "text"):
        if is_text:
            texts = list(group)
            yield texts[0] | {"text": "".join(part["text"] or "" for part in texts)}
        else:
            yield from group


class PartVisitor:
    """Flattens typed parts into one text; override a method to treat a kind of part differently."""

    def __init__(self, patch: int = 28, audio_tokens_per_second: int = 25, tokens_per_page: int = 1024):
        self.patch = patch
        self.audio_tokens_per_second = audio_tokens_per_second
        self.tokens_per_page = tokens_per_page

    def text(self, part: dict[str, Any]) -> tuple[str, int]:
        return escape(part["text"] or ""), 0

    def image(self, part: dict[str, Any]) -> tuple[str, int]:
        across, down = (-(-(part[side] or 0) // self.patch) for side in ("width", "height"))
        return "<|image|>", max(1, across * down)

    def audio(self, part: dict[str, Any]) -> tuple[str, int]:
        return "<|audio|>", max(1, round((part["seconds"] or 0) * self.audio_tokens_per_second))

    def document(self, part: dict[str, Any]) -> tuple[str, int]:
        return "<|document|>", max(1, (part["pages"] or 0) * self.tokens_per_page)

    def visit(self, part: dict[str, Any]) -> tuple[str, int]:
        """A part's text and, for attachments, the number of tokens that its placeholder expands to."""
        if part["kind"] not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown kind of content part: {part['kind']}")
        return getattr(self, part["kind"])(part)


def format_turns(turns: Sequence[dict[str, Any]], visitor: PartVisitor, learn_from: str = "assistant") -> dict[str, Any]:
    """One conversation as text, with its loss mask and attachments."""
    out, loss, attachments, size = [], [], [], 0

    def put(text: str) -> None:
        nonlocal size
        out.append(text)
        size += len(text)

    for turn in turns:
        put(f"<|turn|>{escape(turn['role'] or '')}<|says|>")
        start = size
        for part in joined_texts(turn["parts"] or ()):
            text, n_tokens = visitor.visit(part)
            if n_tokens:
                attachments.append({"kind": part["kind"], "ref": part["ref"], "start": size, "n_tokens": n_tokens})
            put(text)
        if turn["role"] == learn_from:
            loss.append({"start": start, "end": size})
        put("<|end|>\n")
    return {"formatted": "".join(out), "loss": loss, "attachments": attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, placeholders left out."""
    return [(unescape(role), _spoken(text)) for role, text in _TURN.findall(formatted)]


def text_part(text: Column) -> Column:
    """A string column as the only part of a turn's content; null stands for an empty text."""
    values = {"kind": F.lit("text"), "text": F.coalesce(text, F.lit(""))}
    names = [field.split(":")[0] for field in PART[len("struct<") : -1].split(",")]
    return F.array(F.struct(*[values.get(n, F.lit(None)).alias(n) for n in names]).cast(PART))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` (spans to learn from) and ``attachments``.

    `turns` has ``conv_id``, ``turn``, ``role`` and either ``parts`` (array of `PART`) or ``text``;
    other columns are left out. Turns are put in the order of ``turn``, ties by role and content;
    repeated rows are turns of their own, and a null ``turn`` comes first. Null roles and texts are
    empty. Rows without ``conv_id`` form one conversation. Positions count code points.
    A conversation is one string, so its turns must fit into one task.
    """
    visitor = visitor or PartVisitor()
    parts = F.col("parts") if "parts" in turns.columns else text_part(F.col("text"))
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", parts.alias("parts")))).alias("turns")
    )

    @F.arrow_udf(FORMATTED)
    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        attachment = pa.struct(
            [("kind", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("n_tokens", pa.int64())]
        )
        schema = pa.struct(
            [("formatted", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment))]
        )
        for batch in batches:
            yield pa.array([format_turns(row.as_py(), visitor) for row in batch], schema)

    return ordered.withColumn("out", assemble("turns")).select("conv_id", "out.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """`formatted` with ``turns`` (role and text) and ``loss_text``, both read back from the formatted text.

    ``loss_text`` is the unescaped text under the loss mask, without placeholders and with nothing
    between turns. Columns of these two names are replaced. A null text has null results.
    """

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,loss_text:string>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        schema = pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())])
        for texts, masks in batches:
            rows = []
            for text, mask in zip(texts.to_pylist(), masks.to_pylist(), strict=True):
                if text is None:
                    rows.append({"turns": None, "loss_text": None})
                    continue
                learned = (_spoken(text[span["start"] : span["end"]]) for span in mask or ())
                turns = [{"role": role, "text": said} for role, said in read_turns(text)]
                rows.append({"turns": turns, "loss_text": "".join(learned)})
            yield pa.array(rows, schema)

    back = formatted.withColumn("__read", read("formatted", "loss"))
    return back.withColumn("turns", F.col("__read.turns")).withColumn("loss_text", F.col("__read.loss_text")).drop("__read")
