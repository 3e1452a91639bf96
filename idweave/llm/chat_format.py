"""Bringing chat records of many layouts into one training format.

Sources store a conversation as a list of messages, as a prompt and response, or
as an instruction with its input and output. The set of a record's nested field
paths, hashed, is its schema's fingerprint, and picks a declared mapping to
turns. The turns are written with control strings around them; the same strings
inside a text are escaped in a way that can be undone.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")


@dataclass(frozen=True)
class Layout:
    """Either ``turns`` names a list with ``role`` and ``text`` in each entry, or ``fields`` gives (role, fields joined by a blank line)."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> set[str]:
        if self.turns:
            return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {name for _, names in self.fields for name in names}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(x[self.role] or "", x[self.text] or "") for x in record[self.turns]]
        return [(role, "\n\n".join(record[name] for name in names if record[name])) for role, names in self.fields]


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths to all plain values inside a record; list entries share the path ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(x, f"{path}.{name}" if path else name) for name, x in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(x, f"{path}[]") for x in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def escape(text: str) -> str:
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the places of the texts that a model learns to write."""
    out, at, learned = [], 0, []
    for role, text in turns:
        head = f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        text = escape(text)
        if role == "assistant":
            learned.append((at + len(head), at + len(head) + len(text)))
        out.append(f"{head}{text}{END}\n")
        at += len(out[-1])
    return "".join(out), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as they were."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def format_chats(records: DataFrame) -> DataFrame:
    """Format ``record``, a JSON object for each conversation.

    Other columns stay. Adds ``fingerprint``, ``formatted`` and ``learned``, the
    start and end (exclusive, in characters) of each assistant text. Null roles
    and texts are empty. A list without turns gives an empty text. A record that
    is null, isn't an object or has a layout that no mapping is declared for gives
    null in ``formatted`` and ``learned``. Repeated rows are each returned.
    """
    records = records.drop("fingerprint", "formatted", "learned")

    def one(record: str | None) -> tuple[str | None, str | None, list[tuple[int, int]] | None]:
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, None
        mark = fingerprint(field_paths(value))
        if mark in _BY_FINGERPRINT:
            return (mark, *write_turns(_BY_FINGERPRINT[mark].read(value)))
        if any(layout.turns and value == {layout.turns: []} for layout in LAYOUTS):
            return mark, "", []
        return mark, None, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [one(x) for x in batch["record"]]
            rest = batch.drop(columns="record")
            rest["fingerprint"], rest["formatted"] = [x[0] for x in done], [x[1] for x in done]
            rest["learned"] = [None if x[2] is None else [{"start": a, "end": b} for a, b in x[2]] for x in done]
            yield rest

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema if f.name != "record"]
    return records.mapInPandas(
        run, ", ".join([*fields, "fingerprint string, formatted string, learned array<struct<start:int,end:int>>"])
    )
