"""Conversations as training text that can be read back without loss.

The format is a small grammar: a user's turn stands between ``[INST]`` and
``[/INST]``, an assistant's between ``<s>`` and ``</s>``, and any other role is
named between ``[ROLE]`` and ``[TEXT]`` before its text, up to ``[/ROLE]``.  A
rendered conversation is parsed again at once.  Where the parser doesn't recover
a turn exactly, the turn holds something that looks like the grammar; a
backslash is then put into it, until the parser recovers every turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"\[\\*(?=(?:/?INST|/?ROLE|TEXT)\])|<\\*(?=/?s>)")
_MARK = r"\[(?:/?INST|/?ROLE|TEXT)\]|</?s>"
#: Text never holds a bare mark, so a trainer can turn marks into control tokens.
_TEXT = rf"(?:(?!{_MARK}).)*"
_TURN = re.compile(
    rf"\[INST\] (?P<user>{_TEXT}) \[/INST\]|<s> (?P<assistant>{_TEXT}) </s>"
    rf"|\[ROLE\] (?P<role>{_TEXT}) \[TEXT\] (?P<other>{_TEXT}) \[/ROLE\]", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like a mark."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Take one backslash out of everything that has one where a mark has none."""
    return _CONTROL.sub(lambda m: m[0][:-1] if len(m[0]) > 1 else m[0], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end are where its text stands."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = m.lastgroup
        role = unescape(m["role"]) if kind == "other" else kind
        turns.append((role, unescape(m[kind]), *m.span(kind)))
    return turns


def _render(turns: list[tuple[str, str]]) -> str:
    return "\n".join(
        f"[INST] {text} [/INST]" if role == "user" else f"<s> {text} </s>" if role == "assistant"
        else f"[ROLE] {role} [TEXT] {text} [/ROLE]" for role, text in turns)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of a conversation, and where its assistant texts stand (the loss mask)."""
    written = list(turns)
    while True:
        formatted = _render(written)
        found = parse(formatted)
        if [t[:2] for t in found] == turns:
            return formatted, [(start, end) for role, _, start, end in found if role == "assistant"]
        for i, turn in enumerate(turns):
            if i >= len(found) or found[i][:2] != turn:
                role, text = turn
                written[i] = (role if role in ("user", "assistant") else escape(role), escape(text))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss`` (start and end of the spans to learn).

    ``conversations`` has conv_id, turn, role and text.  Turns are taken in order
    of ``turn``, equal ones by role and text; repeated rows stay.  A null text or
    role is empty, and rows with a null conv_id are one conversation.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([text for text, _ in done], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in loss] for _, loss in done],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "formatted", "loss"])

    turns = conversations.groupBy(F.col("conv_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return turns.mapInArrow(write, f"id {turns.schema['id'].dataType.simpleString()}, formatted string, "
                                   "loss array<struct<start:long,end:long>>").withColumnRenamed("id", "conv_id")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back, as lengths and SHA-256 digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = parse(text)
                turns = "".join(f"{role}\n{said}\n" for role, said, _, _ in found)
                learnt = "".join(unescape(text[span["start"]:span["end"]]) for span in loss)
                rows.append((len(found), hashlib.sha256(turns.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                             ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select(F.col("conv_id").alias("id"), "formatted", "loss").mapInArrow(
        read, f"id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("id", "conv_id")
