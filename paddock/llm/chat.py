"""Chat transcripts as training text, with typed content parts and a loss mask.

A message holds parts: text, images, audio and documents. A visitor flattens them in
order; attachments become placeholders as long as the tokens they expand to, and
their references are recorded. Control strings inside texts are escaped reversibly,
so a transcript can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LEARNED = "assistant"


def escape(text: str) -> str:
    """The text with no ``<|`` in it: one more backslash goes into each ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class Text:
    text: str


@dataclass
class Image:
    """Expands to one token for each patch of ``patch`` pixels a side."""

    reference: str
    width: int
    height: int
    patch: int = 28

    @property
    def tokens(self) -> int:
        return -(-self.width // self.patch) * -(-self.height // self.patch)


@dataclass
class Audio:
    reference: str
    seconds: float
    tokens_per_second: int = 25

    @property
    def tokens(self) -> int:
        return max(1, round(self.seconds * self.tokens_per_second))


@dataclass
class Document:
    reference: str
    pages: int
    tokens_per_page: int = 256

    @property
    def tokens(self) -> int:
        return self.pages * self.tokens_per_page


Part = Text | Image | Audio | Document


@dataclass
class Flattened:
    """Visits parts in order and keeps their text, attachment references and token counts."""

    text: list[str] = field(default_factory=list)
    attachments: list[tuple[str, str, int]] = field(default_factory=list)

    def visit(self, part: Part) -> None:
        getattr(self, f"visit_{type(part).__name__.lower()}", self.visit_attachment)(part)

    def visit_text(self, part: Text) -> None:
        self.text.append(escape(part.text))

    def visit_attachment(self, part: Image | Audio | Document) -> None:
        kind = type(part).__name__.lower()
        self.attachments.append((kind, part.reference, part.tokens))
        self.text.append(f"<|{kind}|>" * part.tokens)


@dataclass
class Transcript:
    """Formatted text, (start, end) of what the loss covers, and (kind, reference, tokens) of attachments."""

    text: str
    loss: list[tuple[int, int]]
    attachments: list[tuple[str, str, int]]


def format_chat(turns: Iterable[tuple[str, list[Part]]], learned: str = LEARNED) -> Transcript:
    out, loss, attachments, at = [], [], [], 0
    for role, parts in turns:
        flat = Flattened()
        for part in parts:
            flat.visit(part)
        head, body = f"{START}{escape(role).replace('\n', BREAK)}\n", "".join(flat.text)
        if role == learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
        attachments += flat.attachments
    return Transcript("".join(out), loss, attachments)


def read_chat(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted transcript; placeholders stay in the text."""
    return [(unescape(m[1].replace(BREAK, "\n")), unescape(m[2])) for m in TURN.finditer(text)]


FORMATTED = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, formatted string"
)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """One transcript for each conv_id of ``conversations`` (conv_id, turn, role, text), and what it reads back as.

    Turns are ordered by turn, NULL first, then by role and text. NULL roles and texts
    count as empty, and repeated rows are turns of their own. A conversation is one
    text, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_list(turn))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"]):
                chat = format_chat((role, [Text(text)]) for role, text in zip(roles, texts))
                read = read_chat(chat.text)
                loss = "".join(unescape(chat.text[a:b]) for a, b in chat.loss)
                whole = "".join(f"{role}\n{text}\n" for role, text in read)
                rows.append((conv_id, len(read), digest(whole), len(loss), digest(loss), len(chat.text), chat.text))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in FORMATTED.split(", ")])
            yield out.astype({"conv_id": "Int64"})

    return grouped.mapInPandas(run, FORMATTED)
