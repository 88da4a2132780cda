"""Removal of passages that repeat anywhere in a corpus, by factoring against reference blocks.

Documents are parsed into phrases in the manner of a relative Lempel-Ziv factorisation. The
reference is the corpus itself, indexed in blocks: a window of consecutive words belongs to
the block named by the smallest hash among its short word groups, so equal windows always
fall into the same block, wherever they occur. Consecutive windows of one block form a
phrase. A phrase that the index holds more than once is a factor and repeats as a whole.
Where a shared passage begins or ends inside a phrase, at a factor's boundary, the phrase's
single windows are checked instead. The result is exact for every window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import NOT_SPACE, blocks, join_spans, prefix_sums, signed, span_hashes, split_words, text_bytes

#: Words in the groups whose smallest hash names a window's block.
GROUP = 8
_PLACE_BITS = 24
_RANGE = 1 << (_PLACE_BITS - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - size: width - size + count])


def phrases(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, block and content hash of every phrase.

    ``rows`` bounds each text's words in ``hashes``; texts shorter than a window have none.
    """
    group = min(GROUP, window)
    sums = prefix_sums(hashes)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    long_enough = np.diff(rows) >= window
    np.add.at(inside, rows[:-1][long_enough], 1)
    np.add.at(inside, rows[1:][long_enough] - window + 1, -1)
    valid = np.cumsum(inside)[:-1] > 0
    firsts, names = [], []
    for at in range(0, len(hashes) - window + 1, _RANGE):
        upto = min(at + _RANGE, len(hashes) - window + 1)
        begins = np.arange(at, upto + window - group)
        keys = span_hashes(sums, begins, begins + group)
        place = np.arange(len(keys), dtype=np.uint64)
        packed = (keys >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place
        chosen = (_sliding_least(packed, window - group + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        fresh = np.ones(len(chosen), dtype=bool)
        fresh[1:] = chosen[1:] != chosen[:-1]
        starts_row = np.zeros(len(hashes) + 1, dtype=bool)
        starts_row[rows[:-1]] = True
        here = np.flatnonzero(valid[at:upto] & (fresh | starts_row[at:upto]))
        firsts.append(here + at)
        names.append(keys[chosen[here]])
    if not firsts:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    first, block = np.concatenate(firsts), np.concatenate(names)
    so_far = np.concatenate([[0], np.cumsum(valid)])
    count = np.diff(np.concatenate([so_far[first], so_far[-1:]]))
    return first, count, block, span_hashes(sums, first, first + count + window - 1)


def _parse(window: int):
    def work(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                words = split_words(part.column("text"), NOT_SPACE)
                first, count, block, phrase = phrases(words.hashes, words.rows, window)
                row = np.searchsorted(words.rows, first, side="right") - 1
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(rows), part.column("version").take(rows),
                    pa.array((first - words.rows[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(signed(block)), pa.array(signed(phrase))],
                    names=["id", "version", "start", "windows", "block", "phrase"])
    return work


def _windows(window: int):
    """Hashes of the single windows of the listed phrases of each text."""
    def work(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                words = split_words(part.column("text"), NOT_SPACE)
                listed = part.column("listed")
                of = np.repeat(np.arange(part.num_rows), np.diff(listed.offsets.to_numpy()))
                flat = listed.flatten()
                start, count, copies = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                ends = np.cumsum(count, dtype=np.int64)
                each = np.repeat(np.arange(len(count)), count)
                local = start[each] + np.arange(len(each)) - (ends - count)[each]
                begins = words.rows[of[each]] + local
                rows = pa.array(of[each])
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(rows), part.column("version").take(rows),
                    pa.array(local.astype(np.int32)), pa.array(copies[each]),
                    pa.array(signed(span_hashes(prefix_sums(words.hashes), begins, begins + window)))],
                    names=["id", "version", "start", "copies", "content"])
    return work


def _cut(columns: list[str], at: int):
    """Drop the covered words of each text and join the rest with single spaces."""
    def work(batches):
        for batch in batches:
            for part in blocks(batch, columns[at]):
                words = split_words(part.column(at), NOT_SPACE)
                spans = part.column(part.num_columns - 1)
                of = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
                flat = spans.flatten()
                begin = words.rows[of] + flat.field(0).to_numpy(zero_copy_only=False)
                cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(cover, begin, 1)
                np.add.at(cover, begin + flat.field(1).to_numpy(zero_copy_only=False), -1)
                kept = np.cumsum(cover)[:-1] == 0
                text = join_spans(words.data, text_bytes(part.column(at))[1], words.starts, words.ends, words.rows,
                                  kept, 0x20)
                total = np.diff(words.rows)
                removed = total - np.diff(np.concatenate([[0], np.cumsum(kept)])[words.rows])
                arrays = [text if i == at else part.column(i) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(total), pa.array(removed)], names=[*columns, "n_words", "n_removed"])
    return work


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window_words: int = 50) -> DataFrame:
    """Remove every word inside a window of ``window_words`` words that also starts elsewhere.

    Words are split at ASCII white space and compared unchanged. Windows are judged on the
    input, so all copies of a passage go, within one document too. Returns the input
    columns, with the kept words joined by single spaces as the text, and ``n_words`` and
    ``n_removed``. A null text becomes empty; texts shorter than a window lose nothing.
    Repeated rows count as further copies of their passages. Input columns named like a result
    are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.hash(text_column).alias("version"),
                        F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    parsed = stage(texts.mapInArrow(
        _parse(window_words),
        f"id {id_type}, version int, start int, windows int, block bigint, phrase bigint"), "phrases")
    shared = parsed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    parsed = stage(parsed.join(shared, "block"), "shared-phrases")

    known = (parsed.groupBy("block", "phrase")
             .agg(F.count("*").alias("copies"), F.min(F.struct("id", "version", "start", "windows")).alias("sample")))
    known = stage(known, "known-phrases")
    factors = (parsed.join(known.where("copies > 1").select("block", "phrase"), ["block", "phrase"])
               .select("id", "version", "start", (F.col("windows") + window_words - 1).alias("words")))

    mixed = known.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    border = (known.join(mixed, "block").select("sample.*", "copies").groupBy("id", "version")
              .agg(F.collect_list(F.struct("start", "windows", "copies")).alias("listed")))
    single = _with_rows(texts.distinct() if _repeats(docs, id_column) else texts, border, "inner").mapInArrow(
        _windows(window_words), f"id {id_type}, version int, start int, copies bigint, content bigint")
    single = stage(single, "boundary-windows")
    again = single.groupBy("content").agg(F.sum("copies").alias("n")).where("n > 1").select("content")
    found = (single.where("copies = 1").join(again, "content")
             .select("id", "version", "start", F.lit(window_words).alias("words")))

    spans = (factors.union(found).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "words")).alias("spans")))
    names = docs.columns
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    key, text = f"c{names.index(id_column)}", f"c{names.index(text_column)}"
    rows = rows.select("*", F.col(key).alias("id"), F.hash(text).alias("version"))
    rows = _with_rows(rows, spans, "left").select(
        *[f"c{i}" for i in range(len(names))],
        F.coalesce("spans", F.array().cast("array<struct<start:int,words:int>>")).alias("spans"))
    schema = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(names))
    cut = rows.mapInArrow(_cut([f"c{i}" for i in range(len(names))], names.index(text_column)),
                          schema + ", n_words bigint, n_removed bigint")
    return cut.toDF(*names, "n_words", "n_removed")


def _with_rows(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = lists.withColumnsRenamed({"id": "list_id", "version": "list_version"})
    match = F.col("id").eqNullSafe(F.col("list_id")) & (F.col("version") == F.col("list_version"))
    return texts.join(lists, match, how).drop("list_id", "list_version")


def _repeats(docs: DataFrame, id_column: str) -> bool:
    counts = docs.agg(F.count("*").alias("n"), F.countDistinct(id_column).alias("d")).first()
    return counts.n != counts.d
