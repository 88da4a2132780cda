"""A compact two-level n-gram trie: words, and the words seen after each of them.

Sorted numbers are held as Elias-Fano lists: the low bits packed side by side, the high bits
in unary. The second level keeps each context's followers relative to the last value of the
context before it, so that all followers form one rising list whose numbers stay small
(Pibiri and Venturini, 2017). Probabilities are 16-bit steps of their logarithm.

All parts lie in one flat buffer: :meth:`BigramTrie.pack` writes it and :meth:`BigramTrie.mapped`
reads it in place, be it a mapped file or a value of a Spark row. Queries take whole arrays.
"""

from __future__ import annotations

import numpy as np

#: Size of one quantisation step of a log10 probability; 65,535 steps reach down to -26.
STEP = 0.0004

_ONE, _SIX, _WORD = np.uint64(1), np.uint64(6), np.uint64(63)


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(log10 / -STEP), 65535).astype(np.uint16)


def _select(words: np.ndarray, before: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Position of the set bit number ``which``; ``before`` counts the set bits before each word."""
    at = np.searchsorted(before, which, side="right") - 1
    word, left = words[at], (which - before[at]).astype(np.uint64)
    place = np.zeros(len(at), dtype=np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((word >> place) & np.uint64((1 << width) - 1)).astype(np.uint64)
        beyond = left >= low
        left -= low * beyond
        place += np.uint64(width) * beyond
    return at * 64 + place.astype(np.int64)


class RisingList:
    """An Elias-Fano list of rising unsigned numbers with access by place and successor search."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self._ones = np.concatenate([[0], np.cumsum(ones)[:-1]])
        self._zeros = np.arange(len(high)) * 64 - self._ones

    @classmethod
    def of(cls, values: np.ndarray) -> RisingList:
        values = values.astype(np.uint64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(-(-((top >> low_bits) + size + 1) // 64) * 64, dtype=np.uint8)
        bits[places] = 1
        low = np.zeros(size * low_bits // 64 + 2, dtype=np.uint64)
        if low_bits:
            kept = np.zeros(len(low) * 64, dtype=np.uint8)
            each = kept[: size * low_bits].reshape(size, low_bits)
            for bit in range(low_bits):
                each[:, bit] = (values >> np.uint64(bit)) & _ONE
            low = np.packbits(kept, bitorder="little").view(np.uint64)
        return cls(size, low_bits, low, np.packbits(bits, bitorder="little").view(np.uint64))

    def _low(self, places: np.ndarray) -> np.ndarray:
        first = places.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (first >> _SIX).astype(np.int64), first & _WORD
        both = (self.low[word] >> shift) | ((self.low[word + 1] << (_WORD - shift)) << _ONE)
        return both & np.uint64((1 << self.low_bits) - 1)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (_select(self.high, self._ones, places) - places).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(places)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number that is not below each value, and whether it equals the value.

        The unary part leads to the numbers that share the value's high bits; halving finds
        the place among them by the low bits.
        """
        values = values.astype(np.uint64)
        top, low = (values >> np.uint64(self.low_bits)).astype(np.int64), values & np.uint64((1 << self.low_bits) - 1)
        buckets = int(self._zeros[-1]) + 64 - int(np.bitwise_count(self.high[-1]))
        first, end = self._bucket(top, buckets), self._bucket(top + 1, buckets)
        last, searching = end.copy(), np.flatnonzero(first < end)
        while len(searching):
            middle = (first[searching] + end[searching]) // 2
            below = self._low(middle) < low[searching]
            first[searching[below]] = middle[below] + 1
            end[searching[~below]] = middle[~below]
            searching = searching[first[searching] < end[searching]]
        equal = first < last
        equal[equal] = self._low(first[equal]) == low[equal]
        return first, equal

    def _bucket(self, top: np.ndarray, buckets: int) -> np.ndarray:
        """Place of the first number whose high bits are ``top`` or more."""
        place = np.where(top >= buckets, self.size, 0)
        inside = np.flatnonzero((top > 0) & (top < buckets))
        place[inside] = _select(~self.high, self._zeros, top[inside] - 1) - top[inside] + 1
        return np.minimum(place, self.size)


class BigramTrie:
    """Smoothed log10 probabilities of words and of words after a word.

    ``words`` are the sorted hashes of the known words, ``starts`` point to each one's
    followers, ``followers`` are their places among the words, relative to the context.
    """

    _LISTS = ("words", "starts", "followers")
    _LEVELS = ("alone", "backoff", "after")

    def __init__(self, lists: dict[str, RisingList], levels: dict[str, np.ndarray]):
        self.words, self.starts, self.followers = (lists[x] for x in self._LISTS)
        self.alone, self.backoff, self.after = (levels[x] for x in self._LEVELS)

    @classmethod
    def build(cls, words: np.ndarray, alone: np.ndarray, backoff: np.ndarray, contexts: np.ndarray,
              followers: np.ndarray, after: np.ndarray) -> BigramTrie:
        """A trie of sorted word hashes and of pairs, given as places among the words, sorted too.

        ``alone``, ``backoff`` and ``after`` are log10 values of words, of the weight that a
        context leaves to unseen followers, and of pairs.
        """
        starts = np.searchsorted(contexts, np.arange(len(words) + 1))
        reach = np.zeros(len(words), dtype=np.int64)
        used = np.diff(starts) > 0
        reach[used] = followers[starts[1:][used] - 1] + 1
        base = np.concatenate([[0], np.cumsum(reach)])[contexts]
        lists = {"words": RisingList.of(words), "starts": RisingList.of(starts), "followers": RisingList.of(base + followers)}
        return cls(lists, {"alone": quantise(alone), "backoff": quantise(backoff), "after": quantise(after)})

    def pack(self) -> bytes:
        parts = [x for name in self._LISTS for x in (getattr(self, name).low, getattr(self, name).high)]
        parts += [getattr(self, name) for name in self._LEVELS]
        sizes = [y for name in self._LISTS for y in (getattr(self, name).size, getattr(self, name).low_bits)]
        head = np.array(sizes + [len(x) for x in parts], dtype=np.int64)
        return b"".join([head.tobytes(), *(x.tobytes() for x in parts)])

    @classmethod
    def mapped(cls, buffer) -> BigramTrie:
        """The trie in a buffer or mapped file, read in place."""
        head = np.frombuffer(buffer, np.int64, 15)
        at, parts = head.nbytes, []
        for number, length in enumerate(head[6:]):
            parts.append(np.frombuffer(buffer, np.uint64 if number < 6 else np.uint16, length, at))
            at += parts[-1].nbytes
        lists = {name: RisingList(int(head[2 * k]), int(head[2 * k + 1]), parts[2 * k], parts[2 * k + 1])
                 for k, name in enumerate(cls._LISTS)}
        return cls(lists, dict(zip(cls._LEVELS, parts[6:])))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the words with these hashes; -1 for unknown ones."""
        place, equal = self.words.find(hashes)
        return np.where(equal, place, -1)

    def log10(self, contexts: np.ndarray, words: np.ndarray, unknown: float) -> np.ndarray:
        """Log10 probability of each word after its context, both given by their places.

        A pair that was never seen gets what its context leaves to unseen followers, times
        the word's own probability; ``unknown`` is that of a word without a place.
        """
        result = np.full(len(words), unknown)
        result[words >= 0] = self.alone[words[words >= 0]] * -STEP
        seen = np.flatnonzero(contexts >= 0)
        result[seen] -= self.backoff[contexts[seen]] * STEP
        both = seen[words[seen] >= 0]
        asked = np.zeros(self.words.size, dtype=bool)
        asked[contexts[both]] = True
        each, number = np.flatnonzero(asked), np.cumsum(asked) - 1
        first, end = (self.starts.at(each + k).astype(np.int64) for k in (0, 1))
        base = np.zeros(len(each), dtype=np.uint64)
        later = (first > 0) & (end > first)
        base[later] = self.followers.at(first[later] - 1) + _ONE
        number = number[contexts[both]]
        both, number = both[(end > first)[number]], number[(end > first)[number]]
        if len(both):
            place, equal = self.followers.find(base[number] + words[both].astype(np.uint64))
            hit = np.flatnonzero(equal & (place < end[number]))
            result[both[hit]] = self.after[place[hit]] * -STEP
        return result
