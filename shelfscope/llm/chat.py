"""Chat formatting by columnar byte assembly.

All turns of a block of conversations are laid out at once: the lengths of headers, roles and
texts give every segment's place, and one gather copies all bytes into a preallocated buffer.

A turn reads ``<s>[INST] role [/INST] text</s>``. Control strings inside roles and texts get a
backslash after their first character, and one more if they have some already, so that
they never read as marks and are restored exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .texthash import text_bytes

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", "</s>"
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?)</s>", re.DOTALL)
_BLOCK_BYTES = 4_000_000


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), _CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def assemble(roles: pa.Array, texts: pa.Array, first_turns: np.ndarray, trained_role: str) -> tuple[pa.Array, pa.Array]:
    """The formatted conversations and, in characters, the spans of the trained role's texts."""
    turns = len(roles)
    trained = pc.equal(roles.fill_null(""), trained_role).to_numpy(zero_copy_only=False)
    roles, texts = escape(roles), escape(texts)
    role_bytes, role_at = text_bytes(roles)
    body_bytes, body_at = text_bytes(texts)
    marks = [np.frombuffer(x.encode(), np.uint8) for x in (OPEN, MIDDLE, CLOSE)]
    source = np.concatenate([*marks, role_bytes, body_bytes])
    mark_at = np.cumsum([0, *map(len, marks)])

    begin, size = np.empty((turns, 5), dtype=np.int64), np.empty((turns, 5), dtype=np.int64)
    for column, mark in ((0, 0), (2, 1), (4, 2)):
        begin[:, column], size[:, column] = mark_at[mark], len(marks[mark])
    begin[:, 1], size[:, 1] = mark_at[3] + role_at[:-1], np.diff(role_at)
    begin[:, 3], size[:, 3] = mark_at[3] + len(role_bytes) + body_at[:-1], np.diff(body_at)
    ends = np.cumsum(size.ravel())
    total = int(ends[-1]) if turns else 0
    buffer = pa.allocate_buffer(total)
    index = np.arange(total) + np.repeat(begin.ravel() - (ends - size.ravel()), size.ravel())
    np.take(source, index, out=np.frombuffer(buffer, np.uint8))
    bounds = np.append(np.concatenate([[0], ends])[first_turns * 5], total).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first_turns), pa.py_buffer(bounds), buffer)

    characters = size.copy()
    characters[:, 1], characters[:, 3] = (pc.utf8_length(x).to_numpy() for x in (roles, texts))
    upto = np.concatenate([[0], np.cumsum(characters.ravel())])
    conversation = np.searchsorted(first_turns, np.arange(turns), side="right") - 1
    base = upto[first_turns * 5][conversation] if turns else upto[:0]
    start = upto[3:-1:5] - base
    spans = pa.StructArray.from_arrays(
        [pa.array(start[trained]), pa.array((start + characters[:, 3])[trained])], names=["start", "end"])
    counts = np.concatenate([[0], np.cumsum(trained)])
    return formatted, pa.ListArray.from_arrays(counts[np.append(first_turns, turns)].astype(np.int32), spans)


def _format(trained_role: str):
    def finished(rows: pa.Table):
        rows = rows.combine_chunks()
        keys = rows.column("id").combine_chunks()
        new = np.ones(len(keys), dtype=bool)
        if len(keys) > 1:
            same = pc.equal(keys[1:], keys[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
            null = keys.is_null().to_numpy(zero_copy_only=False)
            new[1:] = ~(same | (null[1:] & null[:-1]))
        firsts = np.flatnonzero(new)
        formatted, loss = assemble(*(rows.column(c).combine_chunks() for c in ("role", "text")), firsts, trained_role)
        turns = np.diff(np.append(firsts, len(keys)))
        return pa.RecordBatch.from_arrays([keys.take(pa.array(firsts)), pa.array(turns), formatted, loss],
                                          names=["id", "n_turns", "formatted", "loss"])

    def last_start(keys: pa.ChunkedArray) -> int:
        values = keys.to_pylist()
        at = len(values) - 1
        while at > 0 and values[at - 1] == values[-1]:
            at -= 1
        return at

    def work(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) < _BLOCK_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            cut = last_start(rows.column("id"))  # the last conversation may go on
            if cut:
                yield finished(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
        if sum(b.num_rows for b in waiting):
            yield finished(pa.Table.from_batches(waiting))
    return work


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """Format each conversation's turns, in order, as one training text with a loss mask.

    Returns the id, ``n_turns``, ``formatted`` and ``loss``, the character spans of the texts
    that the trained role says. Turns with equal numbers are ordered by role and text, nulls
    first; repeated turns all appear. A null role or text is empty. A conversation is one
    value of the result, so its turns meet in one task; conversations are spread over all.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema[id_column].dataType.simpleString()
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    return rows.mapInArrow(_format(trained_role), f"id {kind}, n_turns bigint, formatted string, "
                           "loss array<struct<start:bigint,end:bigint>>").withColumnRenamed("id", id_column)


def _read(batches):
    for batch in batches:
        turns, masked = [], []
        for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)])
            masked.append("".join(unescape(text[x["start"]: x["end"]]) for x in loss))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(turns, kind), pa.array(masked, pa.string())],
            names=[*batch.schema.names, "turns", "masked"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, the roles and texts read back from ``formatted``, and ``masked``, the text to learn."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInArrow(_read, fields + ", turns array<struct<role:string,text:string>>, masked string")
