"""Conversations as training text with a loss mask, assembled column by column.

A turn is written as ``[INST]role[/INST]text</s>``. Control strings inside roles and texts get a
backslash after their first character, so they never read as marks and can be restored exactly.
A whole batch of turns is laid out at once: segment lengths give offsets, offsets give the place of
every byte, and headers and contents are scattered into one buffer that becomes an Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.llm.common import text_chunks
from tolk.llm.shingles import string_bytes

OPEN, BODY, CLOSE = b"[INST]", b"[/INST]", b"</s>"
_TAIL = rb"(?:/?s>|/?INST\]|</?SYS>>)"
# Places after which a backslash is put in, and taken out again.
_CONTROL = re.compile(rb"[<\[](?=\\*" + _TAIL + rb")")
_ESCAPED = re.compile(r"([<\[])\\(?=\\*" + _TAIL.decode() + ")")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def unescape(text: str) -> str:
    """The text as it was before it was written into the template."""
    return _ESCAPED.sub(r"\1", text)


def _places(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, byte lengths with backslashes, each byte's place in its text, and the backslashes' (text, place)."""
    data, rows = string_bytes(texts)
    lengths = np.diff(rows)
    place = np.arange(len(data)) - np.repeat(rows[:-1], lengths)
    found = np.array([m.start() for m in _CONTROL.finditer(data.tobytes())], np.int64)
    text = np.searchsorted(rows, found, side="right") - 1
    own = np.array([_CONTROL.match(data[f:rows[t + 1]].tobytes()) is not None for f, t in zip(found, text)], bool)
    found, text = found[own], text[own]  # a control string can't reach into the next text
    if len(found):
        added = np.zeros(len(data) + 1, np.int64)
        added[found + 1] = 1
        added = np.cumsum(added)
        place += added[:-1] - np.repeat(added[rows[:-1]] - np.isin(rows[:-1], found + 1), lengths)
    return data, lengths + np.bincount(text, minlength=len(lengths)), place, np.stack([text, place[found] + 1])


def format_turns(roles: pa.StringArray, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, the n + 1 offsets of the turns, and the start of each text."""
    parts = [_places(roles), _places(texts)]
    role_at = len(OPEN)
    turn = role_at + parts[0][1] + len(BODY) + parts[1][1] + len(CLOSE)
    offsets = np.concatenate([[0], np.cumsum(turn)])
    starts = [offsets[:-1] + role_at, offsets[:-1] + role_at + parts[0][1] + len(BODY)]
    out = np.empty(offsets[-1], np.uint8)
    for mark, at in ((OPEN, offsets[:-1]), (BODY, starts[1] - len(BODY)), (CLOSE, offsets[1:] - len(CLOSE))):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for column, (data, _, place, (text, backslash)), start in zip((roles, texts), parts, starts):
        _, rows = string_bytes(column)
        out[np.repeat(start, np.diff(rows)) + place] = data
        out[start[text] + backslash] = 92
    return out, offsets, starts[1]


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part_of_last = object(), 0
    for batch in batches:
        for rows, texts in text_chunks(batch, "text"):
            roles = rows.column("role").fill_null("")
            out, offsets, starts = format_turns(roles, texts)
            ids = rows.column("id").to_pylist()
            first = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
            bounds = np.array([*first, len(ids)])
            parts = np.zeros(len(first), np.int64)
            if ids[0] == last:
                parts[0] = part_of_last + 1
            last, part_of_last = ids[-1], int(parts[-1])
            # Loss spans in code points of their part: bytes that don't continue a character.
            points = np.concatenate([[0], np.cumsum((out & 192) != 128)])
            taught = np.flatnonzero(np.array([r == "assistant" for r in roles.to_pylist()]))
            base = points[offsets[bounds[np.searchsorted(bounds, taught, side="right") - 1]]]
            begin = points[starts[taught]]
            end = points[offsets[taught + 1] - len(CLOSE)]
            spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - begin)], ["start", "length"])
            yield pa.record_batch({
                "id": rows.column("id").take(pa.array(first)), "part": parts,
                "formatted": pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(out)),
                "loss": pa.ListArray.from_arrays(pa.array(np.searchsorted(taught, bounds).astype(np.int32)), spans)})


def format_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format conversations given as rows with ``turn``, ``role`` and ``text``.

    Returns ``id``, ``part``, ``formatted`` and ``loss``: the spans (``start``, ``length`` in code points)
    of the assistant's texts. A conversation has one part, or several to be put end to end in order
    if it is long; parts never cut a turn, and those of a conversation follow each other in one
    partition. Null roles and texts count as empty; turns with equal numbers (null ones come first)
    are ordered by role and text, and repeated rows all stay.
    """
    rows = turns.select(F.col(id_column).alias("id"), "turn", "role", "text")
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
            .mapInArrow(_formatted, f"id {dict(rows.dtypes)['id']}, part long, formatted string, "
                        "loss array<struct<start: long, length: long>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation or part."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(id_, turns, n, loss, loss_n, points):
        return {"conv_id": id_, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_n,
                "loss_sha256": loss.hexdigest(), "formatted_chars": points}

    state: list | None = None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if r["part"] == 0:
                if state:
                    done.append(row(*state))
                state = [r["id"], hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            for role, text in read_turns(r["formatted"]):
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += 1
            for span in r["loss"]:
                text = unescape(r["formatted"][span["start"]:span["start"] + span["length"]])
                state[3].update(text.encode())
                state[4] += len(text)
            state[5] += len(r["formatted"])
        if done:
            yield pa.RecordBatch.from_pylist(done, batch_schema(batch))
        last = batch
    if state:
        yield pa.RecordBatch.from_pylist([row(*state)], batch_schema(last))


def batch_schema(batch: pa.RecordBatch) -> pa.Schema:
    """Columns of ``conversation_digests``, with the id's own type."""
    return pa.schema([("conv_id", batch.schema.field("id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and checksums of what was read."""
    formatted = format_conversations(turns)
    return formatted.mapInArrow(_digests, f"conv_id {dict(formatted.dtypes)['id']}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
