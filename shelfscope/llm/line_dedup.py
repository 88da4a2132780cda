"""Removal of lines that many documents share, with reversible counts.

An exact table holds, for every line key, the number of documents that have it. Adding
documents raises the counts and deleting documents lowers them, so the table can follow a
changing corpus. The keys in enough documents are also kept in cuckoo filters, one for each
shard of the key space, which support deletion too and are small enough to hold in memory
while documents are read. Rare keys that a filter takes for frequent ones are listed
beside it, which makes the answers exact for all counted documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import NOT_SPACE, blocks, join_spans, mix, signed, split_words, text_bytes

#: Keys per filter, and filters held in memory at once (about 6 MB each).
SHARD_KEYS, SHARDS_AT_ONCE = 1_000_000, 8
_SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes as 32-bit fingerprints, each in one of two buckets of four."""

    def __init__(self, capacity: int):
        self.size = 1 << max(4, math.ceil(math.log2(max(1, capacity) / _SLOTS / 0.85)))
        self.buckets = np.zeros((self.size, _SLOTS), dtype=np.uint32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        # Mixed again, as the keys of one shard can agree in their low bits.
        one = mix(hashes) & np.uint64(self.size - 1)
        return prints, one, one ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return mix(prints.astype(np.uint64)) & np.uint64(self.size - 1)

    def __contains__(self, value: int) -> bool:
        return bool(self.contains(np.array([value], dtype=np.uint64))[0])

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(hashes)
        return ((self.buckets[one] == prints[:, None]) | (self.buckets[two] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        for value, one, two in zip(*self._places(hashes)):
            at = one if not self.buckets[one].all() else two
            for kick in range(1000):
                free = np.flatnonzero(self.buckets[at] == 0)
                if len(free):
                    self.buckets[at, free[0]] = value
                    break
                slot = kick * 7 % _SLOTS
                value, self.buckets[at, slot] = self.buckets[at, slot], value
                at ^= self._jump(np.array([value]))[0]
            else:
                raise OverflowError("the filter is full")

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before."""
        for value, one, two in zip(*self._places(hashes)):
            for at in (one, two):
                found = np.flatnonzero(self.buckets[at] == value)
                if len(found):
                    self.buckets[at, found[0]] = 0
                    break


def split_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, offsets, line starts and ends, each text's lines, their keys, and which have one.

    A line's key hashes the line without white space at its ends and with A-Z lower-cased;
    a blank line has none. Every text has at least one line.
    """
    data, offsets = text_bytes(texts)
    words = split_words(texts, NOT_SPACE, fold=True)
    breaks = np.flatnonzero(data == 0x0A)
    row_of_break = np.searchsorted(offsets, breaks, side="right") - 1
    rows = np.concatenate([[0], np.cumsum(np.bincount(row_of_break, minlength=len(offsets) - 1) + 1)])
    starts, ends = np.empty(rows[-1], dtype=np.int64), np.empty(rows[-1], dtype=np.int64)
    is_first, is_last = np.zeros(rows[-1], dtype=bool), np.zeros(rows[-1], dtype=bool)
    is_first[rows[:-1]] = is_last[rows[1:] - 1] = True
    starts[is_first], starts[~is_first] = offsets[:-1], breaks + 1
    ends[is_last], ends[~is_last] = offsets[1:], breaks
    first = np.searchsorted(words.starts, starts)
    after = np.searchsorted(words.starts, ends)
    filled = after > first
    keys = np.zeros(len(starts), dtype=np.uint64)
    keys[filled] = words.between(words.starts[first[filled]], words.ends[after[filled] - 1])
    return data, offsets, starts, ends, rows, keys, filled


def _document_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, batch.schema.names[0]):
            _, _, _, _, rows, keys, filled = split_lines(part.column(0))
            row = np.repeat(np.arange(part.num_rows), np.diff(rows))[filled]
            keys = keys[filled]
            order = np.lexsort((keys, row))
            keys, row = keys[order], row[order]
            fresh = np.ones(len(keys), dtype=bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            ids = [x.take(pa.array(row[fresh])) for x in part.columns[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys[fresh])), *ids], names=["key", "holder"][:1 + len(ids)])


def count_lines(docs: DataFrame, text_column: str = "text", id_column: str | None = None) -> DataFrame:
    """The number of documents, ``n_docs``, that hold each line ``key``.

    With ``id_column``, also the smallest id among them as ``holder``.
    """
    ship_package(docs.sparkSession)
    if id_column is None:
        return (docs.select(text_column).mapInArrow(_document_keys, "key bigint")
                .groupBy("key").agg(F.count("*").alias("n_docs")))
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(text_column, id_column).mapInArrow(_document_keys, f"key bigint, holder {kind}")
            .groupBy("key").agg(F.count("*").alias("n_docs"), F.min("holder").alias("holder")))


def update_counts(counts: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None,
                  text_column: str = "text") -> DataFrame:
    """``counts`` after documents were added and deleted; keys in no document vanish."""
    parts = counts
    if added is not None:
        parts = parts.union(count_lines(added, text_column))
    if deleted is not None:
        parts = parts.union(count_lines(deleted, text_column).select("key", -F.col("n_docs")))
    return parts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _build(rows):
    found = CuckooFilter(len(rows))
    found.insert(rows["key"].to_numpy().view(np.uint64))
    return rows.iloc[:1][["shard"]].assign(size=found.size, buckets=[found.buckets.tobytes()])


class FrequentLines:
    """The cuckoo filters of some shards, and the rare keys that they mistake for frequent ones."""

    def __init__(self, rows, shards: int):
        self.shards, self.filters, self.mistaken = shards, {}, np.zeros(0, dtype=np.uint64)
        for row in rows:
            found = CuckooFilter(1)
            found.size = row["size"]
            found.buckets = np.frombuffer(row["buckets"], np.uint32).reshape(-1, _SLOTS)
            self.filters[row["shard"]] = found

    def contains(self, keys: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(keys), dtype=bool)
        shard = signed(keys) % self.shards
        for number, found in self.filters.items():
            own = np.flatnonzero(shard == number)
            hit[own] = found.contains(keys[own])
        return hit & ~np.isin(keys, self.mistaken) if len(self.mistaken) else hit


def _mistaken(frequent):
    def work(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys[frequent.value.contains(keys)]))], names=["key"])
    return work


def _held(held: pa.Array, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which lines are among the keys that their own document holds for all others."""
    found = np.zeros(len(keys), dtype=bool)
    for row in np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False)):
        own = slice(rows[row], rows[row + 1])
        found[own] = np.isin(signed(keys[own]), held[int(row)].values.to_numpy())
    return found


def _drop(frequent, columns: list[str], at: int):
    def work(batches):
        for batch in batches:
            for part in blocks(batch, columns[at]):
                data, offsets, starts, ends, rows, keys, filled = split_lines(part.column(at))
                gone = np.zeros(len(keys), dtype=bool)
                gone[filled] = frequent.value.contains(keys[filled])
                gone &= ~_held(part.column("held"), rows, keys)
                text = join_spans(data, offsets, starts, ends, rows, ~gone, 0x0A)
                dropped = np.diff(np.concatenate([[0], np.cumsum(gone)])[rows])
                lines = part.column("n_lines").fill_null(0).to_numpy()
                lines = np.where(lines > 0, lines, np.diff(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(text if i == at else part.column(i) for i in range(len(columns))), part.column("held"),
                     pa.array(lines), pa.array(part.column("n_dropped").to_numpy() + dropped)],
                    names=[*columns, "held", "n_lines", "n_dropped"])
    return work


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, text_column: str = "text",
                        counts: DataFrame | None = None, keep_first_by: str | None = None) -> DataFrame:
    """Drop every line whose key occurs in ``min_docs`` documents or more.

    ``counts`` is a table of :func:`count_lines` that covers ``docs``; it is made from them if
    not given. Returns the input columns, with the other lines joined by line breaks as the
    text, and ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text is one
    blank line; blank lines stay. Repeated rows count as documents of their own.

    With ``keep_first_by``, an id column, each frequent line stays in the document with the
    smallest id that holds it, so no line leaves the corpus, and of many equal documents
    one keeps its text. Lines that only documents without an id hold stay everywhere. Input
    columns named like a result are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    spark = docs.sparkSession
    ship_package(spark)
    if counts is None:
        counts = stage(count_lines(docs, text_column, keep_first_by), "line-counts")
    elif keep_first_by is not None:
        holders = count_lines(docs, text_column, keep_first_by).select("key", "holder")
        counts = stage(counts.select("key", "n_docs").join(holders, "key"), "line-counts")
    shared = F.col("n_docs") >= min_docs
    if keep_first_by is not None:
        shared &= F.col("holder").isNotNull()
    frequent, rare = counts.where(shared), counts.where(~shared)
    shards = frequent.count() // SHARD_KEYS + 1
    filters = stage(frequent.select("key", F.pmod("key", F.lit(shards)).alias("shard")).groupBy("shard")
                    .applyInPandas(_build, "shard bigint, size bigint, buckets binary"), "line-filters")

    names = docs.columns
    at, columns = names.index(text_column), [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, docs.schema))
    schema += ", held array<bigint>, n_lines bigint, n_dropped bigint"
    result = docs.toDF(*columns)
    if keep_first_by is None:
        result = result.withColumn("held", F.lit(None).cast("array<bigint>"))
    else:
        held = frequent.groupBy("holder").agg(F.collect_list("key").alias("held"))
        result = result.join(held, F.col(columns[names.index(keep_first_by)]) == F.col("holder"), "left").drop("holder")
    result = result.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    # Each pass holds a bounded number of filters and drops the lines of their shards.
    for first in range(0, shards, SHARDS_AT_ONCE):
        if first:
            result = stage(result, "lines-left")
        rows = filters.where(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        lines = FrequentLines(rows, shards)
        wrong = rare.select("key").mapInArrow(_mistaken(spark.sparkContext.broadcast(lines)), "key bigint").collect()
        lines.mistaken = np.array([r.key for r in wrong], dtype=np.int64).view(np.uint64)
        result = result.mapInArrow(_drop(spark.sparkContext.broadcast(lines), columns, at), schema)
    return result.drop("held").toDF(*names, "n_lines", "n_dropped")
