"""Words and word pairs of whole batches of cleaned texts, counted and weighed with numpy.

A batch's words are numbered once; from there on all work is on numbers, and a word
pair is the pair of their numbers. A text is always within one batch, so the counts of
batches add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MOST = 1 << 62


def _numbered(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per element of the lists: its list's place and its number in the distinct elements, which come last."""
    found = lists.flatten().dictionary_encode("encode")
    return pc.list_parent_indices(lists).to_numpy().astype(np.int64), found.indices.to_numpy().astype(np.int64), found.dictionary


def _words(texts: pa.Array, stop_words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """:func:`_numbered` for the words of two or more characters that are not stop words."""
    row, word, names = _numbered(pc.split_pattern(texts, " "))
    kept = pc.greater_equal(pc.utf8_length(names), 2)
    if stop_words:
        kept = pc.and_not(kept, pc.is_in(names, value_set=pa.array(sorted(stop_words), names.type)))
    chosen = kept.to_numpy(zero_copy_only=False)[word]
    return row[chosen], word[chosen], names


def _pairs(row: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive words of a text as one number: the first word's times ``size``, plus the second's."""
    together = row[1:] == row[:-1]
    return row[1:][together], (word[:-1] * size + word[1:])[together]


def _tally(row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, in how many rows each one is, and how often it occurs."""
    both, times = np.unique(term * rows + row, return_counts=True)
    terms, first = np.unique(both // rows, return_index=True)
    if not len(terms):
        return terms, terms, terms
    return terms, np.diff(np.append(first, len(both))), np.add.reduceat(times, first)


def _halves(texts: pa.Array, size: int) -> tuple[pa.Array, ...]:
    """Nothing, or the two halves of a batch whose words are too many to number their pairs in each row."""
    half = len(texts) // 2
    return (texts[:half], texts[half:]) if half and (size + 1) ** 2 * len(texts) > _MOST else ()


def count_terms(texts: pa.Array, bigrams: bool = True, stop_words=None):
    """Batches of (term, document_frequency, total_count) for texts, or for lists of terms as they are."""
    plain = pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
    row, term, names = _words(texts, stop_words) if plain else _numbered(texts)
    size, rows = len(names), len(texts)
    if halves := _halves(texts, size):
        for half in halves:
            yield from count_terms(half, bigrams, stop_words)
        return
    terms, documents, total = _tally(row, term, rows)
    yield _counts(names.take(pa.array(terms)), documents, total)
    if plain and bigrams:
        terms, documents, total = _tally(*_pairs(row, term, size), rows)
        first, second = (names.take(pa.array(x)) for x in np.divmod(terms, max(size, 1)))
        yield _counts(pc.binary_join_element_wise(first, second, " "), documents, total)


def _counts(term: pa.Array, documents: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([term.cast(pa.string()), pa.array(documents, pa.int64()), pa.array(total, pa.int64())],
                                      ["term", "document_frequency", "total_count"])


class Weigher:
    """TF-IDF weights of texts over a fixed list of terms: single words and, if ``bigrams``, word pairs."""

    def __init__(self, terms: list[str], idf: list[float], bigrams: bool = True, stop_words=None):
        self.idf, self.bigrams, self.stop_words = np.asarray(idf, np.float64), bigrams, stop_words
        parts = [t.split(" ") for t in terms]
        self.single = np.array([i for i, p in enumerate(parts) if len(p) == 1], np.int64)
        self.double = np.array([i for i, p in enumerate(parts) if len(p) == 2], np.int64)
        self.words = [terms[i] for i in self.single]
        self.first, self.second = ([parts[i][k] for i in self.double] for k in (0, 1))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, place in the terms and weight of each text's terms, by row and place.

        A text's weights have unit Euclidean length.
        """
        row, word, names = _words(texts, self.stop_words)
        size, count = len(names), max(len(self.idf), 1)

        def number(known):
            return pc.fill_null(pc.index_in(pa.array(known, names.type), value_set=names), -1).to_numpy().astype(np.int64)

        place = np.full(size, -1, np.int64)
        at = number(self.words)
        place[at[at >= 0]] = self.single[at >= 0]
        found = (row * count + place[word])[place[word] >= 0]
        if self.bigrams and len(self.double):
            first, second = number(self.first), number(self.second)
            here = (first >= 0) & (second >= 0)
            known = first[here] * size + second[here]
            order = np.argsort(known)
            known, places = known[order], self.double[here][order]
            if len(known):
                pair_row, pair = _pairs(row, word, size)
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                hit = known[at] == pair
                found = np.concatenate([found, pair_row[hit] * count + places[at[hit]]])
        both, times = np.unique(found, return_counts=True)
        row, place = np.divmod(both, count)
        weight = times * self.idf[place]
        length = np.sqrt(np.bincount(row, weight * weight, len(texts)))
        return row, place, weight / length[row]
