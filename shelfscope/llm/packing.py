"""Packing of tokenised documents into sequences of fixed length, best fit first.

Best-fit decreasing puts each piece, longest first, into the fullest open sequence that still
has room. Sequences with equal room are interchangeable, so it suffices to know how many
pieces there are of each length: the plan handles whole runs of them at once, is the same as
piece by piece, and has a size that depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import blocks, prefix_sums, span_hashes, text_bytes

#: Distinct text fragments whose tokens a worker remembers, about 25 bytes each.
REMEMBERED = 3_000_000

_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_LEAD = _SOLID.copy()
_LEAD[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = _SOLID & ~_LETTER
_MARK[0x30:0x3A] = False


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@cache
def _special_strings(path: str) -> re.Pattern | None:
    """Strings that the tokenizer turns into one special id wherever they stand."""
    strings = [x.content.encode() for x in _tokenizer(path).get_added_tokens_decoder().values()]
    return re.compile(b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))) if strings else None


def _fragments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of fragments that a byte-level BPE tokenizer treats separately.

    Its pre-tokenizer never joins a visible character with a following space or line break,
    nor an ASCII letter with following punctuation. Cuts next to characters that might be
    Unicode white space are left out, which only makes fragments longer.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        latin = np.zeros(len(before), dtype=bool)
        latin[1:] = (data[:-3] >= 0xC3) & (data[:-3] < 0xE0) & (before[1:] >= 0x80)
        alone = (_SOLID[before] | latin) & _LEAD[after]
        cut[1:-2] = alone & ((here == 0x20) | (here == 0x0A)) | _LETTER[before] & _MARK[here]
        cut[2:-1] |= alone & (here == 0x0A)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _set_apart(starts: np.ndarray, data: np.ndarray, offsets: np.ndarray, special: re.Pattern | None) -> np.ndarray:
    """Make every special string that lies within one text a fragment of its own."""
    found = special.search(data) if special else None
    while found:
        start, end = found.span()
        inside = np.searchsorted(offsets, start, side="right") == np.searchsorted(offsets, end, side="left")
        if inside:
            starts = np.union1d(starts[(starts < start) | (starts >= end)], [start, end] if end < len(data) else [start])
        found = special.search(data, end if inside else start + 1)
    return starts


class _Memory:
    """Token ids of fragments seen before, by hash, in a few sorted tables.

    New fragments form a table of their own. Once there are many, all are merged into one; if
    that grows too large, the fragments not asked for since the last merge are left out.
    """

    def __init__(self):
        self.tables = [(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(0, bool))]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each fragment's ids within :meth:`ids`; the size is -1 for new ones."""
        start, size, before = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1), 0
        for keys, bounds, ids, used in self.tables:
            place = np.searchsorted(keys, hashes)
            place[place == len(keys)] = 0
            hit = np.flatnonzero(keys[place] == hashes) if len(keys) else place[:0]
            place = place[hit]
            used[place] = True
            start[hit], size[hit] = bounds[place] + before, bounds[place + 1] - bounds[place]
            before += len(ids)
        return start, size

    def ids(self) -> np.ndarray:
        return np.concatenate([table[2] for table in self.tables])

    def add(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        """Remember fragments, given in the order of their hashes."""
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        ids = np.fromiter(chain.from_iterable(found), np.uint32, bounds[-1])
        self.tables.append((hashes, bounds, ids, np.ones(len(hashes), bool)))

    def tidy(self) -> None:
        """Merge the tables once there are many; fragments found earlier may be gone afterwards."""
        if len(self.tables) <= 12:
            return
        keys, used = (np.concatenate([table[k] for table in self.tables]) for k in (0, 3))
        sizes = np.concatenate([np.diff(table[1]) for table in self.tables])
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(keys)
        if len(keys) > REMEMBERED:
            order = order[used[order]]
        if len(order) > REMEMBERED:
            order = order[:0]
        ids = _gather(self.ids(), starts[order], sizes[order])
        self.tables = [(keys[order], np.concatenate([[0], np.cumsum(sizes[order])]), ids, np.zeros(len(order), bool))]


@cache
def _memory(path: str) -> _Memory:
    return _Memory()


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of the given spans, one after the other."""
    upto = np.cumsum(sizes)
    return ids[np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - (upto - sizes), sizes)]


def encode(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and each text's offsets in them.

    Texts are cut into fragments that tokenise alike anywhere; each distinct one is
    tokenised once and remembered by its hash.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
    starts = _set_apart(_fragments(data, offsets), data, offsets, _special_strings(tokenizer_path))
    ends = np.append(starts[1:], len(data))
    hashes, sample, which = np.unique(
        span_hashes(prefix_sums(_byte_values()[data]), starts, ends), return_index=True, return_inverse=True)
    memory = _memory(tokenizer_path)
    memory.tidy()
    new = np.flatnonzero(memory.find(hashes)[1] < 0)
    if len(new):
        raw = data.tobytes()
        strings = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
        found = _tokenizer(tokenizer_path).encode_batch_fast(strings, add_special_tokens=False)
        memory.add(hashes[new], [x.ids for x in found])
    at, sizes = memory.find(hashes)
    bounds = np.concatenate([[0], np.cumsum(sizes[which])])[np.searchsorted(starts, offsets)]
    return _gather(memory.ids(), at[which], sizes[which]), bounds


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _pieces(tokenizer_path: str, length: int, end_id: int):
    def work(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, bounds = encode(part.column("text"), tokenizer_path)
                rows, piece, start, size, crc = [], [], [], [], []
                for row in range(part.num_rows):
                    own = np.append(ids[bounds[row]: bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                    at, upto = 0, (len(own) - 1) % length + 1
                    for number in range(-(-len(own) // length)):
                        rows.append(row)
                        piece.append(number)
                        start.append(at)
                        size.append(upto - at)
                        crc.append(zlib.crc32(own[at:upto]))
                        at, upto = upto, upto + length
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                    names=["id", "piece", "start", "length", "ids_crc32"])
    return work


class RoomTree:
    """A segment tree over the room left in open sequences, with the sequences of each room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += change
            at //= 2

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._count(room, 1)

    def tightest(self, least: int) -> int:
        """The smallest room of ``least`` or more that an open sequence has, or 0."""
        at = least + self.leaves
        if self.open[at]:
            return least
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at + (not self.open[2 * at])
                return at - self.leaves
            at //= 2
        return 0

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()


def best_fit(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[size]`` pieces of each size into sequences of ``length`` tokens.

    Returns runs ``(size, first, end, sequence, each, offset)``: pieces ``first`` to ``end``
    of that size fill consecutive sequences with ``each`` pieces, from ``offset`` on.
    """
    tree, opened, plan = RoomTree(length), 0, []
    for size in sorted(counts, reverse=True):
        first, end = 0, counts[size]
        while first < end:
            room = tree.tightest(size)
            if room:
                sequence, many = tree.take(room)
            else:
                room, sequence, many = length, opened, -(-(end - first) // (length // size))
                opened += many
            each = room // size
            full = min(many, (end - first) // each)
            if full:
                plan.append((size, first, first + full * each, sequence, each, length - room))
                tree.put(room - each * size, sequence, full)
                first += full * each
            if full < many and first < end:  # the last pieces of this size share one sequence
                plan.append((size, first, end, sequence + full, each, length - room))
                tree.put(room - (end - first) * size, sequence + full, 1)
                first, full = end, full + 1
            tree.put(room, sequence + full, many - full)
    return plan


def numbered_within(rows: DataFrame, group: str, keys: list[str], per_task: int = 200_000) -> DataFrame:
    """Add ``number``, a gapless count from 0 within each value of ``group``.

    Groups are numbered in hash buckets that are counted first, so a value that most rows
    share is spread over many tasks.
    """
    buckets = rows.count() // per_task + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "bucket").count()
               .select(group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*keys)) - 1
    return (rows.withColumn("number", inside).join(offsets, [group, "bucket"])
            .withColumn("number", F.col("number") + F.col("before")).drop("bucket", "before"))


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into ``length``-token sequences.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library. Only documents
    longer than a sequence are cut; all their pieces but the first are full. Returns one row
    per piece: the id, ``piece``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset``. A null or empty text is the end mark alone. Repeated rows are packed each.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    pieces = stage(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _pieces(tokenizer_path, length, end_id),
        f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        best_fit(counts, length),
        "size bigint, first bigint, end bigint, sequence bigint, each bigint, at bigint")
    numbered = numbered_within(pieces, "length", ["id", "piece", "ids_crc32"])
    run = F.col("number") - F.col("first")
    return (numbered.join(plan, (F.col("length") == F.col("size")) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("end")))
            .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(run / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + run % F.col("each") * F.col("length")).alias("offset")))
