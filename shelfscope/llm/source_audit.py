"""Which sources of a corpus speak differently, and by which words.

For each language the audit compares how often its sources use every common word. Each
source's counts form one column over the vocabulary. Sorted so that equal counts stand together,
a column is a few runs; two columns are compared run by run, where their bounds cross, and each
difference counts as many times as its run is long. The vocabulary is cut into slices of
bounded size, whose sums add up, so no task holds a whole language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import blocks, byte_runs, text_bytes

#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Counts (terms times sources) that one slice of a vocabulary holds at most, if one term does not hold more.
SLICE_COUNTS = 1_000_000

_TERM = np.zeros(256, dtype=bool)
_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _terms(batches):
    """Per language, source and term of a block: documents that hold it, and occurrences."""
    for batch in batches:
        for part in blocks(batch, "text", 8_000_000):
            data, offsets = text_bytes(part.column("text"))
            starts, ends = byte_runs(data, offsets, _TERM)
            if not len(starts):
                continue
            bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[_TERM[data]]]))
            words = words.dictionary_encode()
            places = [part.column(c).dictionary_encode() for c in ("lang", "source")]
            langs, sources = (x.indices.to_numpy().astype(np.int64) for x in places)
            row = np.searchsorted(offsets, starts, side="right") - 1
            kinds = len(words.dictionary)
            own = np.sort(row * kinds + words.indices.to_numpy())
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            times = np.diff(np.append(first, len(own)))
            row, term = np.divmod(own[first], kinds)
            found = pd.DataFrame({"group": langs[row] * len(places[1].dictionary) + sources[row], "term": term, "n": times})
            found = found.groupby(["group", "term"], sort=False).agg(docs=("n", "size"), n=("n", "sum")).reset_index()
            lang, source = np.divmod(found["group"].to_numpy(), len(places[1].dictionary))
            yield pa.RecordBatch.from_arrays(
                [places[0].dictionary.take(pa.array(lang)), places[1].dictionary.take(pa.array(source)),
                 words.dictionary.take(pa.array(found["term"])), pa.array(found["docs"], pa.int64()), pa.array(found["n"], pa.int64())],
                names=["lang", "source", "term", "docs", "n"])


def share(count: str, total: str) -> Column:
    """1 + floor(SCALE (count + 2) / (total + 2 vocabulary)), exactly, of columns."""
    return F.expr(f"1 + (cast({SCALE} AS decimal(10)) * ({count} + 2)) div ({total} + 2 * vocabulary)")


def difference(p, q):
    """floor((p - q)^2 / (p + q)) of two shares; both fit in 64 bits."""
    return (p - q) * (p - q) // (p + q)


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and values of the runs of equal numbers."""
    starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    return starts, column[starts]


def compare_runs(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of the differences of two run-length encoded columns of shares."""
    bounds = np.union1d(one[0], other[0])
    p, q = (values[np.searchsorted(starts, bounds, side="right") - 1] for starts, values in (one, other))
    return int((difference(p, q) * np.diff(np.append(bounds, length))).sum())


def _compare_slice(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    groups = rows[rows["term"].isna()].sort_values("source", ignore_index=True)
    counts = rows[rows["term"].notna()]
    terms, names = pd.factorize(counts["term"])
    length = len(names)
    table = np.zeros((len(groups), length), dtype=np.int64)
    place = pd.Index(groups["source"]).get_indexer(counts["source"])
    table[place, terms] = counts["n"]
    # Columns with the fewest different counts are sorted first, so that their runs stay longest.
    order = np.argsort([len(np.unique(x)) for x in table])
    table = table[:, np.lexsort(table[order[::-1]])] if length else table
    columns = []
    for own, total, vocabulary in zip(table, groups["total"], groups["vocabulary"]):
        starts, values = runs(own) if length else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        kinds, which = np.unique(values, return_inverse=True)
        shares = np.array([1 + SCALE * (int(c) + 2) // (int(total) + 2 * int(vocabulary)) for c in kinds], dtype=np.int64)
        columns.append((starts, shares[which]))
    found = [(a, b, compare_runs(columns[a], columns[b], length) if length else 0)
             for a in range(len(columns)) for b in range(a)]
    a, b, value = (np.array(x, dtype=np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    names = groups["source"].to_numpy()
    return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": value})


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, lang_column: str = "lang",
                  source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Compare the word use of all sources of each language.

    Terms are runs of letters (ASCII or any non-ASCII character), lower-cased in A-Z; those
    in at least ``min_docs`` documents of a language count. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (from 1, largest value first, ties by item):
    part ``pair`` compares the source with every other one, part ``term`` lists the
    ``top_terms`` words that it uses more than its language does. Values are exact whole numbers.
    Null texts, languages and sources are empty strings; a source without terms takes part,
    repeated rows count each, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counts = stage(rows.mapInArrow(_terms, "lang string, source string, term string, docs bigint, n bigint")
                   .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    counts = stage(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-term-counts")

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = (counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
                 .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("vocabulary")))
    groups = (rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .fillna(0, ["total", "lang_total", "vocabulary"]))
    groups = stage(groups.join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
                   .withColumn("slices", F.floor(F.col("vocabulary") * F.col("sources") / SLICE_COUNTS) + 1), "source-sizes")

    slices = groups.select("lang", "slices").distinct()
    columns = (counts.join(slices, "lang")
               .select("lang", F.pmod(F.xxhash64("term"), "slices").alias("slice"), "source", "term", "n",
                       F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("bigint").alias("vocabulary")))
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"), "source",
                          F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("n"), "total", "vocabulary")
    pairs = (columns.unionByName(heads).groupBy("lang", "slice")
             .applyInPandas(_compare_slice, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = pairs.select("lang", F.explode(F.array(
        F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))).alias("x"))

    p, q = F.col("p"), F.col("q")
    terms = (counts.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"),
                     share("lang_n", "lang_total").alias("q"))
             .where(p > q).select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs.select("lang", "x.*"), terms)]
    return (ranked[0].withColumn("part", F.lit("pair")).unionByName(
        ranked[1].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank"))
