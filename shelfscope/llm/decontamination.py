"""Benchmark decontamination with a generalised suffix automaton.

The test items, as sequences of normalised words, are joined into one suffix automaton. It
reads training texts word by word and always knows the longest run of words, ending here,
that some item contains. Runs that reach the window length, or complete an item shorter
than that, mark their words as hit.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import ALPHANUMERIC, blocks, split_words, text_bytes

#: Benchmark words per automaton; larger benchmarks are searched in several passes.
AUTOMATON_WORDS = 100_000


class SuffixAutomaton:
    """All word runs of a set of items, with the items that contain each."""

    def __init__(self, items: Iterable[tuple[object, list[int]]], window: int):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole: dict[int, list[tuple[int, object]]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.holders: list[set] = [set() for _ in self.steps]
        for name, words in items:
            state = 0
            for word in words:
                state = self.steps[state][word]
                at = state
                while at > 0 and name not in self.holders[at]:
                    self.holders[at].add(name)
                    at = self.link[at]
            if len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole.setdefault(state, []).append((len(words), name))
        self.shortest = min((min(len(words), window) for _, words in items), default=0)

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run one word longer than ``state``, divided from ``target`` if it must be."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.steps[last][word])
        return new

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """The hit word ranges of a text, and the items whose windows occur in it."""
        hits, names, state, matched = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.steps[state]:
                continue
            state, matched = self.steps[state][word], matched + 1
            up, longest = state, 0
            while up > 0:
                if matched >= self.window > self.length[self.link[up]] and self.length[up] >= self.window:
                    longest = self.window
                    names |= self.holders[up]
                for size, name in self.whole.get(up, ()):
                    if size <= matched:
                        longest = max(longest, size)
                        names.add(name)
                up = self.link[up]
            if longest:
                hits.append((at - longest, at))
        return hits, names


def _search(automaton, vocabulary: np.ndarray, columns: list[str], at: int, scrub: Fraction | None):
    """Add this automaton's hits to each text's spans and items; cut them out if ``scrub`` is a share."""
    def work(batches):
        found = automaton.value
        for batch in batches:
            for part in blocks(batch, columns[at]):
                words = split_words(part.column(at), ALPHANUMERIC, fold=True)
                hit = _covered(words, part.column("spans"))
                names = [set(x) for x in part.column("items").to_pylist()]
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
                known = vocabulary[place] == words.hashes if len(vocabulary) else np.zeros(len(place), dtype=bool)
                # Only runs of benchmark words can hold a window; a run ends with its text.
                begins, ends = _runs(known, words.rows)
                for begin, end in zip(begins, ends):
                    if end - begin < found.shortest:
                        continue
                    spans, items = found.scan(place[begin:end].tolist())
                    for a, b in spans:
                        hit[begin + a: begin + b] = True
                    if items:
                        names[int(np.searchsorted(words.rows, begin, side="right")) - 1] |= items
                text, total = part.column(at), np.diff(words.rows)
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.rows])
                begins, ends = _runs(hit, words.rows)
                if scrub is not None and hit.any():
                    over = n_hit * scrub.denominator >= total * scrub.numerator
                    text = _without(words, hit & np.repeat(over, total), text)
                bounds = np.searchsorted(begins, words.rows).astype(np.int32)
                offset = words.rows[np.searchsorted(words.rows, begins, side="right") - 1]
                ranges = pa.StructArray.from_arrays(
                    [pa.array((x - offset).astype(np.int32)) for x in (begins, ends)], names=["begin", "end"])
                yield pa.RecordBatch.from_arrays(
                    [*(text if i == at else part.column(i) for i in range(len(columns))),
                     pa.array(total), pa.array(n_hit), pa.ListArray.from_arrays(bounds, ranges),
                     pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    names=[*columns, "n_words", "n_hit", "spans", "items"])
    return work


def _runs(marked: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of marked words inside one text."""
    edge = np.zeros(len(marked) + 1, dtype=bool)
    edge[rows] = True
    before = np.concatenate([[False], marked])
    after = np.concatenate([marked, [False]])
    return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))


def _covered(words, spans: pa.ListArray) -> np.ndarray:
    hit = np.zeros(len(words.hashes), dtype=bool)
    for row, ranges in enumerate(spans.to_pylist() if len(spans.flatten()) else ()):
        for x in ranges:
            hit[words.rows[row] + x["begin"]: words.rows[row] + x["end"]] = True
    return hit


def _without(words, hit: np.ndarray, text: pa.Array) -> pa.Array:
    """The texts without the bytes from each hit word to the next word."""
    offsets = text_bytes(text)[1]
    ends = np.append(words.starts[1:], len(words.data))
    last = words.rows[1:][np.diff(words.rows) > 0] - 1
    ends[last] = offsets[1:][np.diff(words.rows) > 0]
    marks = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.add.at(marks, words.starts[hit], 1)
    np.add.at(marks, ends[hit], -1)
    kept = np.cumsum(marks[:-1]) == 0
    sizes = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
    clean = pa.StringArray.from_buffers(len(text), pa.py_buffer(sizes), pa.py_buffer(words.data[kept]))
    return clean if not text.null_count else pc.if_else(text.is_null(), None, clean)


def _item_groups(items: DataFrame, id_column: str, text_column: str):
    """The benchmark's items, read in turn, as groups of up to AUTOMATON_WORDS words."""
    group, size = [], 0
    rows = items.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull())
    for name, text in rows.toLocalIterator():
        hashes = split_words(pa.array([text]), ALPHANUMERIC, fold=True).hashes
        if group and size + len(hashes) > AUTOMATON_WORDS:
            yield group
            group, size = [], 0
        group.append((name, hashes))
        size += len(hashes)
    yield group


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                       item_text: str = "text", window_words: int = 13, min_share: float = 0.05,
                       scrub: bool = False) -> DataFrame:
    """Mark the words of each text that benchmark items contain.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A window is ``window_words`` consecutive words of an item, or a whole shorter item.
    Returns the input columns and ``n_words``, ``n_hit`` (words inside a window's
    occurrence), ``items`` (ids of items with an occurring window, as sorted strings) and
    ``contaminated`` (hits make up ``min_share`` of the words or more). With ``scrub``, the
    hit words are cut out of contaminated texts. A null text has no words; items without
    text or words match nothing, and items without an id are matched but not listed. Input
    columns named like a result are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    spark = docs.sparkSession
    ship_package(spark)
    names = docs.columns
    at = names.index(text_column)
    columns = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, docs.schema))
    schema += ", n_words bigint, n_hit bigint, spans array<struct<begin:int,end:int>>, items array<string>"
    share = Fraction(str(min_share))
    found = docs.toDF(*columns).withColumns({
        "spans": F.array().cast("array<struct<begin:int,end:int>>"), "items": F.array().cast("array<string>")})
    groups = _item_groups(benchmark, item_column, item_text)
    group = next(groups)
    while group is not None:
        following = next(groups, None)
        vocabulary = np.unique(np.concatenate([h for _, h in group])) if group else np.zeros(0, dtype=np.uint64)
        automaton = SuffixAutomaton(
            [(name or "", np.searchsorted(vocabulary, h).tolist()) for name, h in group], window_words)
        cut = share if scrub and following is None else None
        search = _search(spark.sparkContext.broadcast(automaton), vocabulary, columns, at, cut)
        found = found.select(*columns, "spans", "items").mapInArrow(search, schema)
        if following is not None:
            found = stage(found, "benchmark-hits")
        group = following
    return found.drop("spans").toDF(*names, "n_words", "n_hit", "items").withColumns({
        "items": F.array_remove("items", ""),
        "contaminated": (F.col("n_hit") > 0)
                        & (F.col("n_hit") * share.denominator >= F.col("n_words") * share.numerator)})
