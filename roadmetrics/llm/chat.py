"""Conversations as training windows of a bounded number of tokens.

A conversation becomes one or more windows that start and end between turns.
Prefix sums of turn tokens choose how many turns fit. Every window begins with
the conversation's system turn and repeats a limited history before its new
turns. The loss mask covers the texts of new assistant turns, so each is
trained on once however often it is repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadmetrics.llm.bpe import tokenizer

START, END = "<|im_start|>", "<|im_end|>"
BUDGET = 2048
"""Tokens of a window; a turn that doesn't fit has a window of its own."""

HISTORY = 256
"""Tokens of earlier turns that a window repeats, at most."""

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

WINDOWS = "conv_id bigint, window bigint, text string, n_tokens bigint, repeated int, loss array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    """A text in which no control string can begin: ``<|`` gets a backslash inside."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _turn(role: str, text: str) -> tuple[str, str]:
    """What stands before a turn's text, and the text with its end mark."""
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(role)}\n", f"{escape(text)}{END}\n"


def _role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def format_conversations(turns: DataFrame, vocabulary: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations.

    ``turns`` has conv_id (bigint), turn, role and text; other columns are
    ignored. Returns conv_id, window (from 0), text, n_tokens, repeated (turns
    at its start that an earlier window has as well) and loss (spans of the text,
    in code points). ``vocabulary`` is a byte-level BPE file for token counts.

    Turns go by number, then role and text; repeated rows are turns of their
    own. Null roles and texts are empty, and a null conv_id is a conversation.
    Only a system turn that comes first is kept in later windows. A
    conversation streams through its task in order: memory holds one window and
    its history, however long the conversation is.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = lambda text: len(tokenizer(vocabulary).encode(text))
        current: _Conversation | None = None
        for frame in frames:
            out = []
            for conv_id, role, text in zip(frame.conv_id.astype("Int64"), frame.role, frame.text):
                if current is None or not _same(current.conv_id, conv_id):
                    out += current.rest() if current else []
                    current = _Conversation(conv_id, budget, history, count)
                out += current.add(role or "", text or "")
            yield _windows(out)
        yield _windows(current.rest() if current else [])

    columns = turns.selectExpr("cast(conv_id as bigint) as conv_id", "turn", "cast(role as string) as role", "cast(text as string) as text")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(run, WINDOWS)


def _same(a, b) -> bool:
    return (a is pd.NA and b is pd.NA) or (a is not pd.NA and b is not pd.NA and a == b)


def _windows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "window", "text", "n_tokens", "repeated", "loss"]).astype({"conv_id": "Int64"})


class _Conversation:
    """Turns of one conversation that still wait for their window."""

    def __init__(self, conv_id, budget: int, history: int, count):
        self.conv_id, self.budget, self.history, self.count = conv_id, budget, history, count
        self.system: list[tuple] = []
        self.earlier: list[tuple] = []
        self.waiting: list[tuple] = []
        self.tokens, self.number, self.started = 0, 0, False

    def add(self, role: str, text: str) -> list[tuple]:
        """Take the next turn; gives the windows that are complete with it."""
        head, body = _turn(role, text)
        turn = (head, body, role == "assistant", self.count(head + body))
        out = []
        if not self.started and role == "system":
            self.system = [turn]
        self.waiting.append(turn)
        self.started = True
        self.tokens += turn[3]
        while self.tokens > self.budget and len(self.waiting) > 1:
            before = len(self.waiting)
            out.append(self._window())
            if len(self.waiting) == before:
                break
        return out

    def rest(self) -> list[tuple]:
        out = []
        while self.waiting:
            out.append(self._window())
        return out

    def _window(self) -> tuple:
        """Write as many waiting turns as fit after the system turn and the history."""
        kept = (self.system if self.number else []) + self.earlier
        sums = np.cumsum([t[3] for t in self.waiting])
        room = self.budget - sum(t[3] for t in kept)
        size = int(np.searchsorted(sums, room, side="right"))
        if not size:  # a long turn does without history, and is alone if it has to be
            kept = self.system if self.number else []
            size = max(1, int(np.searchsorted(sums, self.budget - sum(t[3] for t in kept), side="right")))
        new, self.waiting = self.waiting[:size], self.waiting[size:]
        self.tokens -= int(sums[size - 1])
        text, loss, at = [], [], 0
        for i, (head, body, target, _) in enumerate(kept + new):
            text += [head, body]
            if target and i >= len(kept):
                loss.append({"start": at + len(head), "end": at + len(head) + len(body) - len(END) - 1})
            at += len(head) + len(body)
        self.number += 1
        past = [t for t in self.earlier + new if not (self.system and t is self.system[0])]
        sums = np.cumsum([t[3] for t in reversed(past)])
        last = int(np.searchsorted(sums, self.history, side="right"))
        self.earlier = past[len(past) - last :]
        return self.conv_id, self.number - 1, "".join(text), sum(t[3] for t in kept + new), len(kept), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in a window."""
    parts = (part.split("\n", 1) for turn in text.split(START)[1:] for part in [turn[: -len(END) - 1]])
    return [(_role(role), unescape(body)) for role, body in parts]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Hashes of whole conversations and of their trained texts, read back from their windows.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text and line
    feed of each turn), loss_chars, loss_sha256 (of all text under the loss
    mask) and formatted_chars.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, columns = None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done = lambda s: [s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]]
        for frame in frames:
            out = []
            for conv_id, text, repeated, loss in zip(frame.conv_id.astype("Int64"), frame.text, frame.repeated, frame.loss):
                if state is None or not _same(state[0], conv_id):
                    out += [done(state)] if state else []
                    state = [conv_id, 0, sha256(), 0, sha256(), 0]
                new = read_turns(text)[repeated:]
                trained = [unescape(text[span["start"] : span["end"]]) for span in loss]
                state[1] += len(new)
                state[2].update("".join(f"{role}\n{body}\n" for role, body in new).encode("utf-8", "replace"))
                state[3] += sum(map(len, trained))
                state[4].update("".join(trained).encode("utf-8", "replace"))
                state[5] += len(text)
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        yield pd.DataFrame([done(state)] if state else [], columns=columns).astype({"conv_id": "Int64"})

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "repeated", "loss").mapInPandas(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
