"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept and
returns the documents it keeps, with the same columns; the last returns the packed layout.
``run`` applies them all and writes each result to shared storage, so that a stopped run or a
lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.line_dedup import drop_frequent_lines
from shelfscope.llm.near_dedup import near_duplicates
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.quality import score_quality
from shelfscope.llm.queries import default_tokenizer
from shelfscope.llm.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject junk and abusive documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, labels).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that ten or more documents share in the first of them only.

    Documents of which nothing is left are copies of what others keep, and go.
    """
    cut = drop_frequent_lines(docs, min_docs=10, keep_first_by="doc_id")
    left = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    return left.select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    copies = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents of which benchmark items make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, benchmark).where("NOT contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_copy),
    ("decontamination", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed layout."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
