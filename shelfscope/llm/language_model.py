"""Language-model scoring: how probable each text is under a model of the whole corpus.

Texts are gathered in blocks. Each block lists its distinct words and word pairs once, with
how often they occur in texts to learn from; the lists meet those of all other blocks in
shards chosen by hash, and the totals come back to the block. From them the block gets its
own slice of the model, an Elias-Fano trie of the n-grams that its texts can ask for, and
scores them. No task ever holds more than one block or one shard, a frequent n-gram is sent
once per block, and nothing is broadcast, however large the corpus and its vocabulary are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from shelfscope.session import ship_package

from .ngram_trie import BigramTrie
from .staging import stage
from .texthash import NOT_SPACE, blocks, mix, split_words

#: Hashes keep 56 bits; these two stand for the end of a text and for what comes before its first word.
_END, _BEGIN = np.uint64(1), np.uint64(2)
_SHIFT = np.uint64(8)


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, so that compression removes unused high bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class _Tokens:
    """The tokens of a block: words and one end mark per text, and the pairs that they end."""

    def __init__(self, texts: pa.Array):
        parts = [split_words(part.column(0), NOT_SPACE, fold=True)
                 for part in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 500_000)]
        self.sizes = np.concatenate([np.diff(words.rows) for words in parts]) + 1
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.hashes = np.empty(self.bounds[-1], dtype=np.uint64)
        last = np.zeros(len(self.hashes), dtype=bool)
        last[self.bounds[1:] - 1] = True
        self.hashes[~last] = np.concatenate([words.hashes for words in parts]) >> _SHIFT
        self.hashes[last] = _END
        before = np.roll(self.hashes, 1)
        before[self.bounds[:-1]] = _BEGIN
        self.pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.hashes) >> _SHIFT

    def each(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self.sizes)


def _tally(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how many of each one's occurrences are to learn from."""
    both = np.sort((keys << np.uint64(1)) | learn)
    keys = both >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(both & np.uint64(1), first)


def _gather(block_bytes: int):
    def work(batches):
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in blocks(batch, "text", block_bytes):
                bounds = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(task << 32) + number]), *(pa.ListArray.from_arrays(bounds, part.column(c)) for c in ("id", "learn", "text"))],
                    names=["block", "id", "learn", "text"])
                number += 1
    return work


def _ask(shards: int):
    bounds = np.array([(k << 56) // shards for k in range(shards + 1)], dtype=np.uint64)

    def work(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = _Tokens(batch.column("text")[row].values)
                own = batch.column("learn")[row].values.to_numpy(zero_copy_only=False)
                learn = tokens.each(own).astype(np.uint64)
                # What comes before a text counts as a context, not as a word.
                words = _tally(np.append(tokens.hashes, np.full(len(own), _BEGIN)), np.append(learn, own.astype(np.uint64)))
                pairs = _tally(tokens.pairs, learn)
                cuts = [np.searchsorted(keys, bounds) for keys, _ in (words, pairs)]
                found = [(k, *(_pack(x[a[k]: a[k + 1]]) for (level, a) in zip((words, pairs), cuts) for x in level))
                         for k in range(shards) if cuts[0][k] < cuts[0][k + 1] or cuts[1][k] < cuts[1][k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("block")[row].as_py()] * len(found), pa.int64()),
                     *(pa.array(x, kind) for x, kind in zip(zip(*found), [pa.int32()] + [pa.binary()] * 4))],
                    names=["block", "shard", "words", "word_counts", "pairs", "pair_counts"])
    return work


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each block's sorted keys, their counts over all blocks; and the distinct keys that were counted."""
    every, count = np.concatenate(keys), np.concatenate(counts)
    if not len(every):
        return keys, every
    order = np.argsort(every)
    ranked = every[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    starts = np.flatnonzero(first)
    total = np.add.reduceat(count[order], starts)
    result = np.empty(len(every), dtype=np.uint64)
    result[order] = np.repeat(total, np.diff(np.append(starts, len(every))))
    return np.split(result, np.cumsum([len(x) for x in keys])[:-1]), ranked[starts][total > 0]


def _answer(rows: pa.Table) -> pa.Table:
    def level(name: str, count_name: str):
        return [[_unpack(x.as_py()) for x in rows.column(c)] for c in (name, count_name)]

    pairs = pa.array(map(_pack, _totals(*level("pairs", "pair_counts"))[0]), pa.binary())
    keys, counts = level("words", "word_counts")
    learned = [int(count[key != _BEGIN].sum()) for key, count in zip(keys, counts)]
    words, known = _totals(keys, counts)
    vocabulary = np.zeros(rows.num_rows, dtype=np.int64)
    vocabulary[0] = np.count_nonzero(known != _BEGIN)
    return pa.table({"block": rows.column("block"), "shard": rows.column("shard"), "words": pa.array(map(_pack, words), pa.binary()),
                     "pairs": pairs, "vocabulary": vocabulary, "learned": pa.array(learned, pa.int64())})


def model_slice(words: np.ndarray, word_counts: np.ndarray, contexts: np.ndarray, followers: np.ndarray,
                pair_counts: np.ndarray, learned: int, vocabulary: int, context_weight: float) -> BigramTrie:
    """The model of some words and pairs, both in order, given their counts in the corpus.

    A word alone has probability (c + 0.1) / (N + 0.1 (V + 1)). After a context seen n times it is
    (c(pair) + m p) / (n + m) with p that probability and m ``context_weight``, a Dirichlet
    prior (MacKay and Peto, 1995); the probabilities of all words after a context add up to 1.
    """
    alone = np.log10((word_counts + 0.1) / (learned + 0.1 * (vocabulary + 1)))
    known = np.flatnonzero(word_counts > 0)
    place = np.cumsum(word_counts > 0) - 1
    pairs = np.flatnonzero(pair_counts > 0)
    context, word = contexts[pairs], followers[pairs]
    after = np.log10((pair_counts[pairs] + context_weight * 10.0 ** alone[word]) / (word_counts[context] + context_weight))
    backoff = np.log10(context_weight / (word_counts[known] + context_weight))
    return BigramTrie.build(words[known], alone[known], backoff, place[context], place[word], after)


def _score(learned: int, vocabulary: int, context_weight: float):
    unknown = np.log10(0.1 / (learned + 0.1 * (vocabulary + 1)))

    def one(ids: pa.Array, texts: pa.Array, word_counts: np.ndarray, pair_counts: np.ndarray) -> pa.RecordBatch:
        tokens = _Tokens(texts)
        words = np.sort(np.append(tokens.hashes, _BEGIN))
        words = words[np.concatenate([[True], words[1:] != words[:-1]])]
        which = np.searchsorted(words, tokens.hashes)
        before = np.roll(which, 1)
        before[tokens.bounds[:-1]] = np.searchsorted(words, _BEGIN)
        order = np.argsort(tokens.pairs)
        ranked = tokens.pairs[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        sample = order[new]
        by_context = np.argsort(before[sample] * len(words) + which[sample])
        sample = sample[by_context]
        trie = BigramTrie.mapped(model_slice(words, word_counts, before[sample], which[sample], pair_counts[by_context],
                                             learned, vocabulary, context_weight).pack())
        places = trie.places(words)
        pair_scores = np.empty(len(sample))
        pair_scores[by_context] = trie.log10(places[before[sample]], places[which[sample]], unknown)
        scores = np.empty(len(order))
        scores[order] = pair_scores[np.cumsum(new) - 1]
        base = np.log10((word_counts + 0.1) / (learned + 0.1 * (vocabulary + 1)))
        starts = tokens.bounds[:-1]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(tokens.sizes), pa.array(np.add.reduceat((word_counts > 0)[which].astype(np.int64), starts)),
             pa.array(np.add.reduceat(base[which], starts)), pa.array(np.add.reduceat(scores, starts))],
            names=["id", "n_tokens", "n_known", "base_score", "score"])

    def work(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        counts = [np.concatenate([_unpack(x.as_py()) for x in answers.column(level)]).astype(np.int64) for level in ("words", "pairs")]
        docs = docs.combine_chunks()
        return pa.Table.from_batches([one(*(docs.column(c).combine_chunks() for c in ("id", "text")), *counts)])
    return work


def score_texts(docs: DataFrame, learn: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                context_weight: float = 200.0, block_bytes: int = 3_000_000, shard_bytes: int = 10_000_000) -> DataFrame:
    """Score every text with a bigram model learned from the texts where ``learn`` holds (default: all).

    Tokens are lower-cased words (A-Z only) and one end mark per text; a null or empty text is
    the end mark alone. Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens
    seen in learned texts), ``base_score`` (log10 probability by single words), ``score`` (by the
    model) and ``train_tokens``, the tokens learned from. Repeated rows are learned and scored
    each; other columns are left out. A null ``learn`` counts as false. N-grams are told apart by 56-bit hashes.

    A task holds one block or one shard at a time, with working memory of about 50 times ``block_bytes``
    and 25 times ``shard_bytes`` of text. Each block sends one row to each shard, so larger corpora
    travel better with larger blocks and shards, as far as the executors' memory allows.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    table = stage(rows.mapInArrow(_gather(block_bytes), f"block bigint, id array<{kind}>, learn array<boolean>, text array<string>"), "text-blocks")
    size = table.select(F.sum(F.aggregate("text", F.lit(0).cast("bigint"), lambda n, t: n + F.octet_length(t)))).first()[0]
    asked = table.select("block", "learn", "text").mapInArrow(
        _ask((size or 0) // shard_bytes + 1),
        "block bigint, shard int, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = stage(asked.groupBy("shard").applyInArrow(
        _answer, "block bigint, shard int, words binary, pairs binary, vocabulary bigint, learned bigint"), "ngram-counts")
    learned, vocabulary = answers.select(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()
    texts = table.select("block", F.explode(F.arrays_zip("id", "text")).alias("doc")).select("block", "doc.*")
    scored = texts.groupBy("block").cogroup(answers.select("block", "shard", "words", "pairs").groupBy("block")).applyInArrow(
        _score(learned, vocabulary, context_weight),
        f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column).withColumn("train_tokens", F.lit(learned).cast("bigint"))
