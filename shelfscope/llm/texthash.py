"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes outside a separator set, so all functions work on the UTF-8 bytes
of a whole block of texts at once. A word's hash is a polynomial over its bytes, taken as
the difference of two prefix sums; the hash of consecutive words is the same polynomial
over their hashes. All arithmetic is modulo 2**64, and hashes are mixed before use.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Bytes 0x09-0x0D and the space separate words; everything else belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """The words of a block of texts; row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of arbitrary byte ranges."""
        return span_hashes(self.sums, starts, ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial over ``values``, for :func:`span_hashes`."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_FACTOR, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts`` to ``ends``; equal content gives equal hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def byte_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes; no run goes beyond its text."""
    member = np.zeros(len(data) + 2, dtype=np.int8)
    member[1:-1] = inside[data]
    step = np.diff(member)
    first, after = step == 1, step == -1
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[(member[joints] == 1) & (member[joints + 1] == 1)]
    first[joints] = after[joints] = True
    return np.flatnonzero(first), np.flatnonzero(after)


def split_words(texts: pa.Array, in_word: np.ndarray, fold: bool = False) -> Words:
    """Split every text into runs of ``in_word`` bytes; ``fold`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends = byte_runs(data, offsets, in_word)
    values = _BYTE_VALUES
    if fold:
        values = values.copy()
        values[0x41:0x5B] = values[0x61:0x7B]
    sums = prefix_sums(values[data])
    return Words(data, starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def blocks(batch: pa.RecordBatch, column: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts total about ``most`` bytes, one row at least."""
    sizes = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark holds."""
    return values.view(np.int64)


def join_spans(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
               kept: np.ndarray, separator: int) -> pa.Array:
    """Texts made of each row's kept spans, with one ``separator`` byte between them.

    ``rows`` bounds each text's spans. At least one byte must lie between two spans of a
    text, as the separator takes its place.
    """
    index = np.flatnonzero(kept)
    before = np.concatenate([[0], np.cumsum(kept)])[rows]
    marks = (np.bincount(starts[index], minlength=len(data) + 1)
             - np.bincount(ends[index], minlength=len(data) + 1))
    chosen = np.cumsum(marks[:-1]) > 0
    spaced = np.ones(len(index), dtype=bool)
    spaced[before[1:][np.diff(before) > 0] - 1] = False
    gaps = ends[index[spaced]]
    data = data.copy()
    data[gaps] = separator
    chosen[gaps] = True
    sizes = np.concatenate([[0], np.cumsum(chosen)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(sizes), pa.py_buffer(data[chosen]))
