import math
from collections import Counter

import pytest

from shelfscope.operators import sampling, text
from shelfscope.plans import models


def _ids(spark, n, labels=None):
    rows = [(f"k{i:05d}", (labels[i] if labels else 0)) for i in range(n)]
    return spark.createDataFrame(rows, "key string, label int")


@pytest.mark.parametrize("n", [0, 1, 5, 15, 333])
def test_holdout_exact_size_and_repeatable(spark, n):
    df = _ids(spark, n)
    a = {r["key"]: r["in_holdout"] for r in sampling.holdout_split(df, ["key"], 0.2, 42).collect()}
    b = {r["key"]: r["in_holdout"] for r in sampling.holdout_split(df.repartition(5), ["key"], 0.2, 42).collect()}
    assert len(a) == n and a == b
    assert sum(a.values()) == -(-n // 5)


def test_holdout_depends_on_seed(spark):
    df = _ids(spark, 200)
    a = {r["key"] for r in sampling.holdout_split(df, ["key"], 0.2, 42).where("in_holdout").collect()}
    b = {r["key"] for r in sampling.holdout_split(df, ["key"], 0.2, 7).where("in_holdout").collect()}
    assert a != b and len(a) == len(b) == 40


def test_stratified_quotas_largest_remainder():
    assert sampling.stratified_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    q = sampling.stratified_quotas({0: 6084, 1: 2408}, 0.2)
    assert sum(q.values()) == math.ceil(8492 / 5) and q == {0: 1217, 1: 482}


def test_stratified_split_counts(spark):
    labels = [1 if i % 7 == 0 else 0 for i in range(500)]
    df = _ids(spark, 500, labels)
    out = sampling.stratified_split(df, ["key"], "label", 0.2, 42).collect()
    held = Counter(r["label"] for r in out if r["in_holdout"])
    quotas = sampling.stratified_quotas(Counter(labels), 0.2)
    assert dict(held) == quotas


@pytest.mark.parametrize("cap", [1, 10, 999])
def test_capped_sample(spark, cap):
    df = _ids(spark, 300)
    got = sampling.capped_sample(df, ["key"], cap, 42).collect()
    assert len(got) == min(cap, 300) and len({r["key"] for r in got}) == len(got)


def test_tfidf_golden(spark):
    docs = spark.createDataFrame([("d1", "dry skin"), ("d2", "dry dry patches"), ("d3", "a soft skin")],
                                 "product_id string, review_text string")
    terms = text.add_terms(docs, bigrams=False)
    vocab = text.build_vocabulary(terms, "_terms", min_df=1, max_terms=100)
    got = {(r["product_id"], r["term"]): r["weight"]
           for r in text.tfidf_long(docs, ["product_id", "review_text"], vocab, bigrams=False).collect()}
    assert got[("d1", "dry")] == pytest.approx(0.707107, abs=1e-6)
    assert got[("d2", "dry")] == pytest.approx(0.835592, abs=1e-6)
    assert got[("d2", "patches")] == pytest.approx(0.549351, abs=1e-6)
    assert got[("d3", "soft")] == pytest.approx(0.795961, abs=1e-6)
    assert ("d3", "a") not in got


def test_vocabulary_matches_brute_force(spark):
    texts = ["dry skin dry", "dry patches on skin", "soft skin", "skin is dry", "x y zz"]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "product_id string, review_text string")
    vocab = {r["term"]: (r["document_frequency"], r["total_count"])
             for r in text.build_vocabulary(text.add_terms(docs, bigrams=True), "_terms", 2, 3).collect()}
    counts, dfs = Counter(), Counter()
    for t in texts:
        ws = [w for w in t.split(" ") if len(w) >= 2]
        terms = ws + [f"{a} {b}" for a, b in zip(ws, ws[1:])]
        counts.update(terms)
        dfs.update(set(terms))
    kept = sorted((t for t in counts if dfs[t] >= 2), key=lambda t: (-counts[t], t))[:3]
    assert vocab == {t: (dfs[t], counts[t]) for t in kept}


def test_tfidf_pipeline_matches_long_form(spark):
    docs = spark.createDataFrame([("d1", "dry skin is dry"), ("d2", "oily skin"), ("d3", "no match here")],
                                 "product_id string, review_text string")
    with_terms = text.add_terms(docs, bigrams=True)
    vocab = text.build_vocabulary(with_terms, "_terms", 1, 50)
    terms, idf = text.collect_vocabulary(vocab)
    pipe = text.tfidf_pipeline(terms, idf, bigrams=True)
    vectors = {r["product_id"]: r["features"] for r in pipe.transform(docs).collect()}
    long = text.tfidf_long(docs, ["product_id", "review_text"], vocab).collect()
    for r in long:
        assert vectors[r["product_id"]][terms.index(r["term"])] == pytest.approx(r["weight"])


def test_topic_sample_cap_binds(spark, tiny):
    small = models.topic_training_sample(spark, tiny, cap=7)
    assert small.count() == 7
    assert small.distinct().count() == 7


def test_sketch_gives_the_same_vocabulary(spark):
    import random
    from shelfscope.operators.text import build_vocabulary
    pick = random.Random(5)
    docs = [([f"w{int(pick.paretovariate(0.6))}" for _ in range(pick.randrange(30))],) for _ in range(600)]
    docs += [([],), (None,), (["w1"] * 50,)]
    table = spark.createDataFrame(docs, "_terms array<string>")
    for min_df, max_terms in [(5, 40), (2, 10000), (1, 7), (1000, 5)]:
        plain = sorted(map(tuple, build_vocabulary(table, "_terms", min_df, max_terms).collect()))
        sketched = build_vocabulary(table, "_terms", min_df, max_terms, sketch_from=0)
        assert sorted(map(tuple, sketched.collect())) == plain


def test_sketch_keeps_rare_terms_out_of_the_shuffle(spark):
    from shelfscope.operators.text import leading_term_statistics, term_statistics
    docs = spark.range(3000).selectExpr("array(concat('common', id % 20), concat('rare', id)) AS _terms")
    assert term_statistics(docs).count() == 3020
    assert leading_term_statistics(docs, "_terms", 5, 20).count() < 100


def test_sums_over_tasks_take_several_rounds(spark):
    import numpy as np
    from shelfscope.operators.matrices import sum_over_tasks
    from shelfscope.session import ship_package
    ship_package(spark)

    def work(batches):
        total = np.zeros((2, 3))
        for batch in batches:
            total[1] += batch["id"].sum()
        return total

    rows = spark.range(0, 100, numPartitions=11)
    for fan_in in (2, 3, 32):
        assert sum_over_tasks(rows, work, (2, 3), 11, fan_in).tolist() == [[0] * 3, [4950] * 3]
    assert sum_over_tasks(rows.where("id < 0"), work, (2, 3), 11).sum() == 0
