"""Near-duplicate documents by MinHash bands and odd sketches.

Each document becomes a set of word shingles. Its MinHash samples are used twice: cut into
bands whose equal values make two documents candidates, and folded into a 256-bit parity
bitmap (an odd sketch). The population count of two bitmaps' XOR estimates how many
samples differ, which is precise for high similarities and settles most candidates
without their texts. The rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .components import connected_components
from .staging import stage
from .texthash import NOT_SPACE, blocks, mix, prefix_sums, signed, span_hashes, split_words

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_BAND_FACTORS = _rng.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = split_words(texts, NOT_SPACE, fold=True)
    sums = prefix_sums(words.hashes)
    begins = np.arange(max(0, len(words.hashes) - size + 1))
    grams = span_hashes(sums, begins, begins + size)
    for lo, hi in zip(words.rows[:-1], words.rows[1:]):
        if hi - lo >= size:
            yield np.unique(grams[lo: hi - size + 1])
        else:
            short = span_hashes(sums, np.array([lo]), np.array([hi]))
            yield short + np.uint64(hi - lo) if hi > lo else short[:0]


def _digest(shingles: np.ndarray) -> np.uint64:
    return mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function over the whole set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(keys), 1024):
        np.minimum(least, (_FACTORS[:, None] * keys[None, at: at + 1024]).min(axis=1), out=least)
    return least


def _signatures(size: int, columns: list[str]):
    def work(batches):
        for batch in batches:
            for block in blocks(batch, columns[1]):
                counts, nodes, rows = [], [], []
                for shingles in shingle_sets(block.column(1), size):
                    counts.append(len(shingles))
                    nodes.append(_digest(shingles))
                    rows.append(_samples(shingles))
                values = np.array(rows, dtype=np.uint64) * _BAND_FACTORS
                bands = mix(values.reshape(len(rows), BANDS, ROWS).sum(axis=2, dtype=np.uint64))
                places = (mix(values) >> np.uint64(56)) + np.arange(len(rows), dtype=np.uint64)[:, None] * np.uint64(256)
                odd = np.bincount(places.ravel().astype(np.int64), minlength=SKETCH_BITS * len(rows)) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(rows), 4)
                yield pa.RecordBatch.from_arrays([
                    block.column(0), pa.array(counts, pa.int64()), pa.array(signed(np.array(nodes, dtype=np.uint64))),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), signed(bands.ravel())),
                    *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(4))],
                    names=["id", "n_shingles", "node", "bands", "s0", "s1", "s2", "s3"])
    return work


def _differing_bits(similarity: float) -> int:
    """The most differing sketch bits that a pair at the threshold shows, with a wide margin."""
    apart = SAMPLES * (1 - similarity)
    apart += 6 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-4 * apart / SKETCH_BITS))
    return math.ceil(expected + 2 * math.sqrt(SKETCH_BITS) / 2)


def _compare(size: int, similarity: float):
    """Compare each group's members with its leaders, which come first in the sorted partition.

    Yields links between different parts, one at most for each pair of parts in a group.
    """
    ratio, limit = Fraction(str(similarity)), _differing_bits(similarity)

    def work(batches):
        group, nodes, parts, sketches, sets, joined, seen = None, [], [], [], [], None, set()
        for batch in batches:
            for block in blocks(batch, "text"):
                columns = [block.column(c).to_pylist() for c in ("key", "left", "right", "member", "node", "part")]
                signs = np.stack([block.column(f"s{i}").to_numpy() for i in range(4)], axis=1).view(np.uint64)
                links = []
                for row, shingles in enumerate(shingle_sets(block.column("text"), size)):
                    *place, member, node, part = (c[row] for c in columns)
                    if _digest(shingles).astype(np.int64) != node:  # another text under the same id
                        continue
                    if place != group:
                        group, nodes, parts, sketches, sets, joined, seen = place, [], [], [], [], None, set()
                    if not member:
                        nodes.append(node)
                        parts.append(part)
                        sketches.append(signs[row])
                        sets.append(shingles)
                        continue
                    if not nodes:
                        continue
                    if joined is None:
                        joined = np.concatenate(sets), np.cumsum([0, *map(len, sets)]), np.array(parts), np.array(sketches)
                    every, bounds, of, signed_as = joined
                    near = (np.bitwise_count(signed_as ^ signs[row]).sum(axis=1) <= limit) & (of != part)
                    if not near.any():
                        continue
                    at = np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)
                    common = np.add.reduceat((shingles[at] == every).astype(np.int64), bounds[:-1])
                    union = np.diff(bounds) + len(shingles) - common
                    for i in np.flatnonzero(near & (common * ratio.denominator >= union * ratio.numerator)):
                        if (parts[i], part) not in seen:
                            seen.add((parts[i], part))
                            links.append((nodes[i], node))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
    return work


def _links(leaders: DataFrame, members: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the leaders and members ``(key, node, part)`` of each key.

    Both sides are cut into blocks, every block of leaders meets every block of members, and
    each meeting is a group of its own. So keys of any size spread over many tasks, and a
    task holds one block of leaders.
    """
    def dealt(rows: DataFrame, name: str, most: int) -> tuple[DataFrame, DataFrame]:
        sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / most).alias(name + "s"))
        rows = rows.join(sizes, "key").withColumn(name, F.pmod(F.xxhash64("node"), F.col(name + "s")))
        return rows.drop(name + "s"), sizes

    def copied(rows: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(name + "s") - 1))
        return rows.join(sizes, "key").withColumn(name, each).drop(name + "s")

    leaders, lefts = dealt(stage(leaders, "leaders"), "left", 100)
    members, rights = dealt(stage(members, "members"), "right", 500)
    rows = copied(leaders, rights, "right").withColumn("member", F.lit(False)).unionByName(
        copied(members, lefts, "left").withColumn("member", F.lit(True)))
    return (rows.join(texts, "node").repartition("key", "left", "right")
            .sortWithinPartitions("key", "left", "right", "member")
            .mapInArrow(_compare(size, similarity), "a bigint, b bigint"))


def _xor_bits() -> F.Column:
    return sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(4)), F.lit(0))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Words are split at ASCII white space and A-Z are lower-cased. Returns, for each input
    row, its id, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (true for that smallest id). A text with fewer words
    than a shingle is one shingle; a null or empty text has none and is linked with
    nothing. Rows with equal ids and texts all appear; a row without id takes part in no
    link and has a null component. Other columns are ignored.

    Equal sets are one node. In each band's bucket, members are first compared with one
    centre; that joins nearly all copies. Members that are still apart from their bucket's
    main component are then compared, in blocks, with that whole component and with each
    other, so no candidate pair between components is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed_docs = stage(source.mapInArrow(
        _signatures(shingle_words, ["id", "text"]),
        "id bigint, n_shingles bigint, node bigint, bands array<bigint>, s0 bigint, s1 bigint, s2 bigint, s3 bigint"),
        "signatures")
    signs = ["bands", "s0", "s1", "s2", "s3"]
    nodes = stage(signed_docs.where("n_shingles > 0 AND id IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in signs)), "sets")
    firsts = nodes.select("node", "id")
    in_band = nodes.select("node", "s0", "s1", "s2", "s3", F.explode("bands").alias("band"))
    centres = in_band.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = stage(in_band.join(centres.drop("n"), "band"), "buckets")

    sketches = shared.select("node", "s0", "s1", "s2", "s3").distinct()
    texts = stage(source.join(sketches.join(firsts, "node"), "id").drop("id"), "candidate-texts")
    stars = shared.where("node <> centre").select(F.col("centre").alias("key"), "node").distinct()
    stars = (stars.join(sketches.alias("x"), F.col("key") == F.col("x.node"))
             .join(sketches.alias("y"), stars["node"] == F.col("y.node"))
             .where(_xor_bits() <= _differing_bits(similarity)).select("key", stars["node"], stars["node"].alias("part")))
    stars = stage(stars, "candidates")
    centres = stars.select("key", F.col("key").alias("node"), F.col("key").alias("part")).distinct()
    links = stage(_links(centres, stars, texts, shingle_words, similarity), "links")

    roots = connected_components(links)
    placed = stage(shared.select("band", "node").join(roots, "node", "left")
                   .select("band", "node", F.coalesce("root", "node").alias("part")), "parts")
    main = (placed.groupBy("band", "part").count().groupBy("band")
            .agg(F.max_by("part", F.struct("count", "part")).alias("key"), F.count("*").alias("parts"),
                 F.sum("count").alias("rows")).where("parts > 1 AND rows > 2"))  # two rows have met already
    apart = stage(placed.join(main, "band").where("part <> key").select("key", "node", "part").distinct(), "apart")
    joined = placed.select(F.col("part").alias("key"), "node", "part").distinct().join(
        apart.select("key").distinct(), "key")
    more = _links(apart, joined.unionByName(apart), texts, shingle_words, similarity)
    roots = connected_components(roots.union(more))

    grouped = (firsts.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "component_id")
    result = signed_docs.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    result = result.join(named, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))

