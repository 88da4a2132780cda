"""Vocabulary and TF-IDF over cleaned review text.

Terms are words of two or more characters of the cleaned text (and, for the
classifier, each pair of consecutive such words). The vocabulary keeps terms
found in at least ``min_df`` documents, then the ``max_terms`` with the largest
total count (ties to the term first in code-point order). A term's weight in a
document is count x (ln((1 + n) / (1 + df)) + 1), and each document's weights
are scaled to unit Euclidean length.

Vocabulary statistics need one aggregation: batches of documents are counted in
the tasks (:mod:`.tokens`) and their counts added up by term. Large collections first
rule out rare terms with a sketch. Models are saved as a Spark ML pipeline (tokenizer,
n-grams, a fixed-vocabulary count vectorizer, IDF scaling, L2 normaliser), which any
Spark program can load; the jobs here get the same weights by batches, in less time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer,
                                RegexTokenizer, SQLTransformer, StopWordsRemover)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import with_bigrams, words
from ..session import checkpoint, ship_package
from .tokens import Weigher, count_terms


def add_terms(df: DataFrame, text_col: str = "review_text", out: str = "_terms", bigrams: bool = True,
              stop_words=None) -> DataFrame:
    """Add the term array of cleaned text: words of 2+ characters (minus stop words), optionally bigrams.

    Intermediate arrays are separate columns so every array function sees a
    column reference, never an expression it would re-evaluate per element.
    """
    w = words(F.col(text_col), 2)
    if stop_words:
        w = F.filter(w, lambda x: ~x.isin(*sorted(stop_words)))  # literals become one hash set
    with_words = df.withColumn("_words", w)
    terms = with_bigrams(F.col("_words")) if bigrams else F.col("_words")
    return with_words.withColumn(out, terms).drop("_words")


def _batch_counts(docs: DataFrame, column: str, bigrams: bool = True, stop_words=None) -> DataFrame:
    """(term, document_frequency, total_count) of each batch of documents, to be added up by term."""
    ship_package(docs.sparkSession)

    def count(batches):
        for batch in batches:
            yield from count_terms(batch.column(0), bigrams, stop_words)

    return docs.select(column).mapInArrow(count, "term string, document_frequency bigint, total_count bigint")


def _counted(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("document_frequency", "total_count")])


def term_statistics(docs: DataFrame, terms_col: str = "_terms", bigrams: bool = True, stop_words=None) -> DataFrame:
    """(term, document_frequency, total_count) over all documents, in one aggregation."""
    return _counted(_batch_counts(docs, terms_col, bigrams, stop_words), "term")


def leading_term_statistics(docs: DataFrame, terms_col: str, min_df: int, max_terms: int, buckets: int = 1 << 20,
                            part: int = 16, bigrams: bool = True, stop_words=None) -> DataFrame:
    """:func:`term_statistics` without most of the terms that can't be among the ``max_terms`` leading ones.

    In large collections nearly all distinct terms are rare, and shuffling them costs most.
    One pass counts likely leaders exactly (the leaders of every ``part``-th document) and
    all other terms in a count-min sketch of one row: the terms of a bucket share its counts,
    so no term is counted too low. A bucket below ``min_df``, or below the smallest count
    that can still lead, holds no leading term. A second pass counts the terms of the other
    buckets. Each task passes on at most ``buckets`` sums, and the result is exact.
    """
    some = docs.where(F.pmod(F.xxhash64(terms_col), F.lit(part)) == 0)
    likely = (term_statistics(some, terms_col, bigrams, stop_words).orderBy(F.desc("total_count"), "term").limit(2 * max_terms)
              .select(F.col("term").alias("likely")))
    bucket = F.when(F.col("likely").isNull(), F.pmod(F.xxhash64("term"), F.lit(buckets)))
    # At most 2 * max_terms likely terms and ``buckets`` numbers are broadcast, whatever the input.
    counts = (_batch_counts(docs, terms_col, bigrams, stop_words).join(F.broadcast(checkpoint(likely)), F.col("term") == F.col("likely"), "left")
              .withColumn("bucket", bucket))
    sketch = checkpoint(_counted(counts, "likely", "bucket"))
    known = sketch.where("likely IS NOT NULL AND document_frequency >= %d" % min_df)
    lead = known.orderBy(F.desc("total_count")).limit(max_terms).agg(F.count("*").alias("n"), F.min("total_count").alias("low")).first()
    least = lead.low if lead.n == max_terms else 0
    open_buckets = sketch.where((F.col("document_frequency") >= min_df) & (F.col("total_count") >= least)).where("bucket IS NOT NULL")
    others = _counted(counts.join(F.broadcast(open_buckets.select("bucket")), "bucket", "left_semi"), "term")
    return known.select(F.col("likely").alias("term"), "document_frequency", "total_count").unionByName(others)


def build_vocabulary(docs: DataFrame, terms_col: str = "_terms", min_df: int = 5, max_terms: int = 15000,
                     sketch_from: int = 5_000_000, bigrams: bool = True, stop_words=None) -> DataFrame:
    """(term, document_frequency, total_count, idf) of the kept terms.

    ``terms_col`` holds arrays of terms, or cleaned texts: then the terms are those that
    :func:`add_terms` makes with ``bigrams`` and ``stop_words``, without storing them.

    The cut to ``max_terms`` is a top-k (partial per partition, then merged), and
    the result is bounded by ``max_terms`` rows. From ``sketch_from`` documents on, rare
    terms are left out before the shuffle; the result is the same.
    """
    n_docs = docs.count()
    stats = (leading_term_statistics(docs, terms_col, min_df, max_terms, bigrams=bigrams, stop_words=stop_words)
             if n_docs >= sketch_from else term_statistics(docs, terms_col, bigrams, stop_words))
    top = (stats.where(F.col("document_frequency") >= min_df)
           .orderBy(F.desc("total_count"), F.asc("term")).limit(max_terms))
    return top.select("term", "document_frequency", "total_count",
                      (F.log((1 + F.lit(n_docs)) / (1 + F.col("document_frequency"))) + 1).alias("idf"))


def add_tfidf(docs: DataFrame, terms: list[str], idf: list[float], bigrams: bool = True, stop_words=None) -> DataFrame:
    """Add ``idx`` and ``val``: places in ``terms`` and unit-length weights of each document's terms.

    Whole batches of texts are weighed at a time, and nothing is shuffled. A document
    without a vocabulary term gets empty arrays.
    """
    ship_package(docs.sparkSession)
    weigh = Weigher(terms, idf, bigrams, stop_words)

    @F.arrow_udf("idx array<int>, val array<double>")
    def weights(texts: pa.Array) -> pa.Array:
        row, place, weight = weigh(texts)
        ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in (
            (place, pa.int32()), (weight, pa.float64()))], ["idx", "val"])

    weighed = docs.withColumn("_weights", weights("review_text"))
    return weighed.withColumns({"idx": F.col("_weights.idx"), "val": F.col("_weights.val")}).drop("_weights")


def tfidf_long(docs: DataFrame, key: list[str], vocabulary: DataFrame, bigrams: bool = True) -> DataFrame:
    """(key..., term, weight) for every vocabulary term in every document."""
    terms, idf = collect_vocabulary(vocabulary)
    # The vocabulary is capped, so broadcasting it is bounded.
    places = docs.sparkSession.createDataFrame(list(enumerate(terms)), "place int, term string")
    pairs = add_tfidf(docs, terms, idf, bigrams).select(*key, F.explode(F.arrays_zip("idx", "val")).alias("_p"))
    return (pairs.select(*key, F.col("_p.idx").alias("place"), F.col("_p.val").alias("weight"))
            .join(F.broadcast(places), "place").select(*key, "term", "weight"))


def collect_vocabulary(vocabulary: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and idf weights in vocabulary order (bounded by the term cap)."""
    rows = vocabulary.orderBy(F.desc("total_count"), F.asc("term")).select("term", "idf").collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def tfidf_pipeline(terms: list[str], idf: list[float], input_col: str = "review_text", output_col: str = "features",
                   bigrams: bool = True, stop_words=None) -> PipelineModel:
    """A fitted, saveable pipeline from cleaned text to unit-length TF-IDF vectors."""
    stages = [RegexTokenizer(inputCol=input_col, outputCol="_tok_words", pattern=" ", minTokenLength=2,
                             toLowercase=False)]
    words_col = "_tok_words"
    if stop_words:
        stages.append(StopWordsRemover(inputCol="_tok_words", outputCol="_tok_kept", stopWords=sorted(stop_words),
                                       caseSensitive=True))
        words_col = "_tok_kept"
    if bigrams:
        stages.append(NGram(n=2, inputCol=words_col, outputCol="_tok_pairs"))
        stages.append(SQLTransformer(statement=f"SELECT *, concat({words_col}, _tok_pairs) AS _tok_terms FROM __THIS__"))
        terms_col = "_tok_terms"
    else:
        terms_col = words_col
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tok_tf")
    stages += [
        vectorizer,
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tok_tf", outputCol="_tok_tfidf"),
        Normalizer(p=2.0, inputCol="_tok_tfidf", outputCol=output_col),
    ]
    return Pipeline(stages=stages).fit(_empty_text_frame(input_col))


def _empty_text_frame(input_col: str) -> DataFrame:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], f"`{input_col}` string")


__all__ = ["add_terms", "add_tfidf", "build_vocabulary", "collect_vocabulary",
           "leading_term_statistics", "term_statistics", "tfidf_long", "tfidf_pipeline"]
