"""Language-model scoring against plain counting, on made-up texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.language_model import score_texts
from shelfscope.llm.ngram_trie import STEP, BigramTrie, RisingList


@pytest.mark.parametrize("count, top", [(0, 1), (1, 5), (10, 12), (3000, 3500), (5000, 1 << 56)])
def test_rising_list(count, top):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, top, count, dtype=np.uint64))
    packed = RisingList.of(values)
    assert (packed.at(np.arange(len(values))) == values).all()
    asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, 2 * top, 100, dtype=np.uint64)])
    place, equal = packed.find(asked)
    assert (place == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()


def test_trie_reads_back_from_a_mapped_file(scratch_dir):
    words = np.array([3, 8, 9, 40], dtype=np.uint64)
    pairs = {(0, 1): -0.5, (0, 3): -1.0, (2, 0): -0.25, (3, 3): -2.0}
    trie = BigramTrie.build(words, np.full(4, -1.5), np.full(4, -0.1), np.array([c for c, _ in pairs]),
                            np.array([w for _, w in pairs]), np.array(list(pairs.values())))
    with open(f"{scratch_dir}/trie", "wb") as file:
        file.write(trie.pack())
    trie = BigramTrie.mapped(np.memmap(f"{scratch_dir}/trie", mode="r"))
    assert trie.places(np.array([8, 10, 40, 99], dtype=np.uint64)).tolist() == [1, -1, 3, -1]
    for context in range(-1, 4):
        for word in range(-1, 4):
            want = pairs.get((context, word), (-0.1 if context >= 0 else 0) + (-1.5 if word >= 0 else -9))
            assert trie.log10(np.array([context]), np.array([word]), -9.0)[0] == pytest.approx(want, abs=2 * STEP)


def brute_force(texts, learned, weight):
    """Scores of a list of texts by dictionaries of counts."""
    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w] + [None]
    words, pairs = Counter(), Counter()
    for text in learned:
        own = tokens(text)
        words.update(own)
        pairs.update(zip(["<begin>", *own], own))
    total, kinds = sum(words.values()), len(words)
    words_before = words + Counter({"<begin>": len(learned)})
    result = []
    for text in texts:
        own, base, score = tokens(text), 0, 0
        for before, word in zip(["<begin>", *own], own):
            alone = (words[word] + 0.1) / (total + 0.1 * (kinds + 1))
            base += math.log10(alone)
            score += math.log10((pairs[before, word] + weight * alone) / (words_before[before] + weight))
        result.append((len(own), sum(words[w] > 0 for w in own), base, score, total))
    return result


@pytest.mark.parametrize("block", [300, 3_000_000])
def test_scores_match_counting(spark, block):
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(60)] + ["The", "the", "</s>"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(80)]
    texts += [None, "", " \n\t ", "never seen words", "one " * 3000, texts[0], texts[0], "The\nthe\x0bTHE"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    got = {r.doc_id: r for r in score_texts(docs, learn, context_weight=3.0, block_bytes=block, shard_bytes=5 * block).collect()}
    want = brute_force(texts, [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10], 3.0)
    assert len(got) == len(texts)
    for i, (n_tokens, n_known, base, score, total) in enumerate(want):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, n_known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, abs=STEP * 2 * n_tokens)


def test_nothing_to_learn_from_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id bigint, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3]
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and all(r.score == r.base_score == 0 for r in rows)
    assert score_texts(docs.limit(0)).collect() == []
