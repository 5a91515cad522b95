"""Chat formatting from every speaker's perspective.

A dialogue teaches a model to speak like any of its participants. For each of them the dialogue is
rendered once with that speaker as the assistant and all others as named users, and only the
assistant's words are marked for learning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import in_text_batches

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"
CHARS_AT_ONCE = 10_000_000  # rendered characters after which a task hands its rows on


def _broken(text: str) -> str:
    return text.replace("<|", "< |")


def render(turns: Sequence[tuple[str | None, str | None]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue as ``speaker`` sees it, and the character ranges to learn: its own words and end marks.

    System turns stay system turns. Marks inside a text or a name are broken up and line breaks in names are blanks, so neither can
    open a turn of its own.
    """
    parts, learn, at = [], [], 0
    for role, text in turns:
        if role == SYSTEM:
            head = f"{BEGIN}{SYSTEM}\n"
        elif role == speaker:
            head = f"{BEGIN}assistant\n"
        else:
            head = f"{BEGIN}user name={_broken(' '.join((role or UNNAMED).split()))}\n"
        body = _broken(text or "") + END
        if role == speaker:
            learn.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}\n")
        at += len(parts[-1])
    return "".join(parts), learn


def perspectives(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(<conv_col>, speaker, text, learn)``: one row per dialogue and speaker in it, with all turns of the dialogue.

    ``learn`` lists the ranges ``[start, stop)`` of ``text``, in characters, that the speaker said. Turns are in order of
    their number, then role and text; a repeated row counts once; turns without a number come first. A null text is an
    empty turn. Turns without a role are a user's named ``unknown`` and, like the system, get no perspective of their own.
    Other columns are ignored. A dialogue is gathered in one task, which renders one speaker after the other.
    """
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    view = pa.struct([("of", pa.int64()), ("speaker", pa.string()), ("text", pa.string()), ("learn", pa.list_(span))])

    def packed(keys: pa.Array, views: list[dict]) -> pa.RecordBatch:
        of, *columns = pa.array(views, view).flatten()
        return pa.RecordBatch.from_arrays([keys.take(of), *columns], [conv_col, "speaker", "text", "learn"])

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, dialogues = batch.columns
            views, chars = [], 0
            for i, dialogue in enumerate(dialogues):
                said = list(zip(*(dialogue.values.field(name).to_pylist() for name in ("role", "text"))))
                for speaker in sorted({role for role, _ in said if role is not None and role != SYSTEM}):
                    text, learn = render(said, speaker)
                    views.append({"of": i, "speaker": speaker, "text": text, "learn": [{"start": a, "stop": b} for a, b in learn]})
                    chars += len(text)
                    if chars >= CHARS_AT_ONCE:
                        yield packed(keys, views)
                        views, chars = [], 0
            yield packed(keys, views)

    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    dialogues = in_text_batches(conversations).groupBy(conv_col).agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    kind = dialogues.schema[conv_col].dataType.simpleString()
    return dialogues.mapInArrow(rendered, f"`{conv_col}` {kind}, speaker string, text string, learn array<struct<start: int, stop: int>>")
