"""Input columns that bear the name of a result."""

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.line_dedup import drop_frequent_lines
from shelfscope.llm.quality import score_quality
from shelfscope.llm.secret_scan import find_secrets
from shelfscope.llm.substring_dedup import remove_repeats

OPERATORS = {
    "quality": (score_quality, ["junk", "toxic", "kept"]),
    "lines": (drop_frequent_lines, ["n_lines", "n_dropped"]),
    "passages": (remove_repeats, ["n_words", "n_removed"]),
    "secrets": (find_secrets, ["secrets"]),
    "benchmark": (lambda docs: find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
                  ["n_words", "n_hit", "items", "contaminated"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_replace_columns_of_their_name(spark, name):
    operator, results = OPERATORS[name]
    docs = spark.createDataFrame([(i, f"some plain words number {i}", 7) for i in range(5)], "doc_id bigint, text string, extra int")
    clashing = docs.withColumns({c: F.lit("old") for c in results})
    got = operator(clashing)
    assert got.columns == ["doc_id", "text", "extra", *results]
    assert got.where(" OR ".join(f"cast({c} AS string) = 'old'" for c in results)).isEmpty()
