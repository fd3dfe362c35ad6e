"""Format chat turns for training and prove that the formatting can be undone.

The grammar of a formatted conversation, in which control strings stand only
between texts:

    user       [INST] text [/INST]      (without the spaces)
    system     <<SYS>> text <</SYS>>
    assistant  text </s>
    others     [ROLE] role [TEXT] text </s>

Every turn is rendered, parsed again and compared with its source.  Where they
differ, because a text holds control strings, the text is escaped by a backslash
inside each of them, and the turn is rendered and compared again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"(\[/?INST\]|<</?SYS>>|</s>|\[ROLE\]|\[TEXT\])")
_INSIDE = r"(/?INST\]|</?SYS>>|/s>|ROLE\]|TEXT\])"
_ESCAPE, _UNESCAPE = re.compile(r"([\[<]\\*)" + _INSIDE), re.compile(r"([\[<]\\*)\\" + _INSIDE)
MARKS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("", "</s>")}


def escape(text: str) -> str:
    """Put one more backslash inside every control string, escaped ones included."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(role: str, text: str) -> str:
    if role in MARKS:
        return MARKS[role][0] + text + MARKS[role][1]
    return f"[ROLE]{role}[TEXT]{text}</s>"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns ``(role, escaped text)`` of a formatted conversation; ``ValueError`` outside the grammar."""
    parts = CONTROL.split(formatted)
    turns, at = [], 0
    while at < len(parts) - 1:
        text, mark = parts[at], parts[at + 1]
        if mark == "</s>":
            turns.append(("assistant", text))
            at += 2
            continue
        found = next((r for r, (start, end) in MARKS.items() if start == mark and parts[at + 3 : at + 4] == [end]), None)
        if text == "" and found:
            turns.append((found, parts[at + 2]))
            at += 4
        elif text == "" and mark == "[ROLE]" and parts[at + 3 : at + 4] == ["[TEXT]"] and parts[at + 5 : at + 6] == ["</s>"]:
            turns.append((unescape(parts[at + 2]), parts[at + 4]))
            at += 6
        else:
            raise ValueError(f"unexpected {mark}")
    if parts[-1]:
        raise ValueError("text after the last turn")
    return turns


def _recovered(formatted: str) -> list[tuple[str, str]] | None:
    try:
        return [(role, unescape(text)) for role, text in parse(formatted)]
    except ValueError:
        return None


def format_turn(role: str, text: str) -> str:
    """The turn as it stands in the training text; parsing and unescaping it gives the same role and text."""
    for r, t in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        if _recovered(out := render(r, t)) == [(role, text)]:
            return out
    raise ValueError("the turn can't be recovered from its formatted text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Add ``formatted`` to ``turns (conv_id, turn, role, text)``.

    A conversation's training text is its ``formatted`` values in the order of
    ``turn``, nothing between them.  Null roles and texts count as empty.  All
    input columns stay; one named ``formatted`` is replaced.
    """

    @F.pandas_udf("string")
    def formatted(role: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([format_turn(r, t) for r, t in zip(role, text)], dtype=object)

    return turns.withColumn("formatted", formatted(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conv_id: int, unnamed: bool):
        self.conv_id, self.turns, self.loss_chars, self.chars = (conv_id, unnamed), 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            text = unescape(text)
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            if role == "assistant":
                self.loss_chars += len(text)
                self.loss.update(text.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return *self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from its formatted text alone.

    ``turns_sha256`` covers role and text of all turns, ``loss_chars`` and
    ``loss_sha256`` the text under the loss mask, which is the assistant's,
    without escapes.  A conversation's turns pass through one task in order, a
    turn at a time, as its digest needs; they are never held together.  Turns
    with equal numbers are ordered by role and text, null numbers come first.
    Turns without a ``conv_id`` are one conversation.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for conv_id, unnamed, text in zip(batch["conv_id"], batch["unnamed"], batch["formatted"]):
                if now is None or now.conv_id != (conv_id, unnamed):
                    done += [now.row()] if now else []
                    now = _Digest(conv_id, unnamed)
                now.add(text)
            yield pd.DataFrame(done, columns=names)
        if now:
            yield pd.DataFrame([now.row()], columns=names)

    names = ["conv_id", "unnamed", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, unnamed boolean, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    known = F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id")
    found = ordered.select(known, F.col("conv_id").isNull().alias("unnamed"), "formatted").mapInPandas(run, schema)
    return found.withColumn("conv_id", F.when(~F.col("unnamed"), F.col("conv_id"))).drop("unnamed")
