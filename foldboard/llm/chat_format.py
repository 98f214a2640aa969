"""Chat formatting by incremental rendering of a black-box template.

A template is any function from a list of (role, text) turns to a string. It is rendered
for each successive prefix of a conversation. Where an output begins with the output before
it, the rest is the new turn's span; where it does not, the template has rewritten history
and the conversation is marked. Two further renderings, with a different one-letter text in
the last turn, show where in the span the turn's text stands.

Every prefix is rendered whole, as a template may use any earlier turn; the work then grows with
the square of a conversation's turns. For a template that is known to append only, prefixes start
anew every ``SEGMENT`` turns, which keeps the work in proportion and never holds a long conversation whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]
SEGMENT = 32
OUTPUT = "conv_id long, position long, span string, text_start long, text_end long, trained boolean, rewritten boolean"
DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewritten boolean"
)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: control strings mark each turn, and cannot stand inside a text."""
    return "".join("<|im_start|>%s\n%s<|im_end|>\n" % (escape(role).replace("\n", "\\n"), escape(text)) for role, text in turns)


def read_marked_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns from which ``marked_turns`` made ``formatted``."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, flags=re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def _text_place(a: str, b: str) -> tuple[int, int]:
    """How much stands before and after the only character in which two renderings differ."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return at, len(a) - at - 1


def _render(template: Template, trained_roles: frozenset[str], append_only: bool):
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, history, before, position = object(), [], "", 0
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, history, before, position = conv, [], "", 0
                elif append_only and len(history) == SEGMENT:
                    history = history[-1:]
                    before = template(history)
                now = template([*history, (role, text)])
                kept = now.startswith(before)
                start = len(before) if kept else 0
                head, tail = _text_place(*(template([*history, (role, x)])[start:] for x in "ab"))
                span = now[start:]
                yield conv, position, span, head, max(head, len(span) - tail), role in trained_roles, not kept
                history.append((role, text))
                before, position = now, position + 1

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(turns(batches), OUTPUT)

    return render


def _batches(rows: Iterator[tuple], ddl: str, size: int = 2000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_chats(
    conversations: DataFrame, template: Template = marked_turns, trained_roles: tuple[str, ...] = ("assistant",), append_only: bool | None = None
) -> DataFrame:
    """One row per turn: its span of the formatted conversation, and where its text stands in it.

    ``conversations`` has ``conv_id, turn, role, text``. Rows are turns in order of ``turn`` (null
    last), then role and text; repeated rows are turns of their own. A null role or text is empty,
    and rows without a ``conv_id`` form one conversation. ``trained`` marks spans whose text is to be
    learned. ``rewritten`` says that the template changed what it had put out before; the span is
    then the whole new output. Rows of a conversation follow each other in one partition.

    ``append_only`` declares that a turn's span depends on no turn but itself and the one before, and
    that the template never changes earlier output. It is assumed of the default template only.
    """
    ordered = (
        conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    )
    append_only = template is marked_turns if append_only is None else append_only
    return ordered.mapInArrow(_render(template, frozenset(trained_roles), append_only), OUTPUT)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chats() -> Iterator[tuple]:
        current = turns = loss = None
        for batch in batches:
            for conv, _, span, start, end, trained, rewritten in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or conv != current:
                    if turns is not None:
                        yield current, n, turns.hexdigest(), chars, loss.hexdigest(), size, changed
                    current, turns, loss, n, chars, size, changed = conv, hashlib.sha256(), hashlib.sha256(), 0, 0, 0, False
                for role, text in read_marked_turns(span):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                if trained:
                    learned = unescape(span[start:end])
                    loss.update(learned.encode())
                    chars += len(learned)
                size, changed = size + len(span), changed or rewritten
        if turns is not None:
            yield current, n, turns.hexdigest(), chars, loss.hexdigest(), size, changed

    yield from _batches(chats(), DIGEST)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and learned texts as read from the formatted spans."""
    return formatted.mapInArrow(_digest, DIGEST)
