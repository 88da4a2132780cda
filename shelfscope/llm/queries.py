"""The corpus operators as jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each job runs its operator over the whole table and returns one row per result with digests in
place of texts, so that results can be compared between runs and engines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from .chat import format_conversations, read_conversations
from .conversation_repair import repair_conversations
from .decontamination import find_contamination
from .language_model import score_texts
from .line_dedup import drop_frequent_lines
from .near_dedup import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .quality import score_quality
from .secret_scan import find_secrets
from .sharding import assign_shards
from .source_audit import audit_sources
from .substring_dedup import remove_repeats


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document whose 3-word shingles overlap by 85% or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur elsewhere too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, window_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents, tokenised, in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: digests of all turns and of the trained text."""
    read = read_conversations(format_conversations(turns))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _equal_to(kind: str):
    return lambda value: F.when(value == kind, 1)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select("doc_id", *(F.size(F.array_compact(F.transform(kinds, _equal_to(kind)))).cast("long").alias(f"n_{kind}")
                                    for kind in ("assign", "access", "hex")),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is junk or abusive, and whether to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, _table(spark, folder, "labels")).drop("text")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that occur in benchmark items in runs of 13."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, learn=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from those of its language and of every other source."""
    return audit_sources(_table(spark, folder, "documents"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every id in ``conversations``; one without turns is empty and whole."""
    repaired = repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.concat_ws(
        "\n", F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))), 256)).drop("turns")
    found = conversations.select("conv_id").distinct().join(repaired, "conv_id", "left")
    counts = [c for c in repaired.columns if c not in ("conv_id", "audit", "repaired_sha256")]
    return found.fillna(0, counts).fillna("", "audit").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
