"""Terms counted and weighed by batches, against plain counting and the saved pipeline."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfscope.operators import text, tokens

STOP = frozenset({"w1", "w7"})


def _texts(count=400):
    pick = random.Random(11)
    made = [" ".join(f"w{int(pick.paretovariate(0.7))}" for _ in range(pick.randrange(25))) for _ in range(count)]
    return made + ["", "a", "a b", "w1", "w2 w2 w2", None]


def _plain_terms(value, bigrams, stop):
    words = [w for w in (value or "").split(" ") if len(w) >= 2 and w not in (stop or ())]
    return words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if bigrams else [])


@pytest.mark.parametrize("most", [tokens._MOST, 2_000_000])
@pytest.mark.parametrize("bigrams, stop", [(True, None), (True, STOP), (False, STOP)])
def test_counts_of_texts_and_of_halved_batches(monkeypatch, bigrams, stop, most):
    monkeypatch.setattr(tokens, "_MOST", most)
    documents, total = Counter(), Counter()
    for value in _texts():
        terms = _plain_terms(value, bigrams, stop)
        total.update(terms)
        documents.update(set(terms))
    found = {}
    for batch in tokens.count_terms(pa.array(_texts()), bigrams, stop):
        for r in batch.to_pylist():
            before = found.get(r["term"], (0, 0))
            found[r["term"]] = (before[0] + r["document_frequency"], before[1] + r["total_count"])
    assert found == {t: (documents[t], total[t]) for t in total}


def test_weights_are_those_of_the_saved_pipeline(spark):
    docs = spark.createDataFrame([(t,) for t in _texts() if t is not None], "review_text string")
    terms, idf = text.collect_vocabulary(text.build_vocabulary(docs, "review_text", 2, 300))
    assert any(" " in t for t in terms)
    vectors = {r.review_text: r.features for r in text.tfidf_pipeline(terms, idf).transform(docs).collect()}
    for r in text.add_tfidf(docs, terms, idf).collect():
        assert r.idx == vectors[r.review_text].indices.tolist()
        assert r.val == pytest.approx(vectors[r.review_text].values.tolist(), rel=1e-12)


def test_terms_of_texts_and_of_term_arrays_make_the_same_vocabulary(spark):
    docs = spark.createDataFrame([(t,) for t in _texts()], "review_text string")
    for bigrams, stop in ((True, None), (False, STOP)):
        arrays = text.add_terms(docs, bigrams=bigrams, stop_words=stop)
        assert (sorted(text.build_vocabulary(docs, "review_text", 3, 50, bigrams=bigrams, stop_words=stop).collect())
                == sorted(text.build_vocabulary(arrays, "_terms", 3, 50).collect()))
