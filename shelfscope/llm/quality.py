"""A quality classifier trained on weak labels.

Several cheap heuristics, and reviewers where they have judged a document, vote on whether it
is junk and whether it is abusive, or abstain. Expectation-maximisation over the votes of all
documents estimates how far each voter can be trusted and, from that, each document's
probability. These probabilities are the labels for two linear scorers over hashed words
and style marks, which then judge every document by its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

from .staging import stage
from .texthash import ALPHANUMERIC, blocks, mix, prefix_sums, span_hashes, split_words, text_bytes

#: Hashed features of the scorers, and documents that they are trained on at most.
FEATURES, TRAINING_ROWS = 1 << 18, 20_000

#: Words that make a text suspicious of abuse.
ABUSE = ("idiot", "moron", "imbecile", "stupid", "dumb", "loser", "pathetic", "worthless", "disgusting", "scum")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~!")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[0x41:0x5B] = True
_LETTER = _CAPITAL.copy()
_LETTER[0x61:0x7B] = True

#: Votes on each question: the heuristics' columns, then the reviewers'. Junk has many forms, so a
#: heuristic that sees no sign of its own form abstains; only "plain" speaks for a text.
QUESTIONS = {"junk": ("symbols", "capitals", "repetition", "plain", "reviewed_junk"), "toxic": ("abuse", "reviewed_toxic")}


def _style(texts: pa.Array):
    """The words of the texts, and per text the shares of symbols, capitals and repeated word pairs."""
    words = split_words(texts, ALPHANUMERIC, fold=True)
    offsets = text_bytes(texts)[1]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (part, whole)]
        return sums[0] / np.maximum(1, sums[1])

    symbols = share(_SYMBOL[words.data], words.data > 0x20)
    capitals = share(_CAPITAL[words.data], _LETTER[words.data])
    begins = np.arange(max(0, len(words.hashes) - 1))
    pairs = span_hashes(prefix_sums(words.hashes), begins, begins + 2)
    repeated = np.zeros(len(texts))
    for row, (lo, hi) in enumerate(zip(words.rows[:-1], words.rows[1:])):
        if hi - lo > 10:
            repeated[row] = 1 - len(np.unique(pairs[lo:hi - 1])) / (hi - lo - 1)
    return words, symbols, capitals, repeated


def _votes(batches):
    abuse = split_words(pa.array([" ".join(ABUSE)]), ALPHANUMERIC).hashes
    for batch in batches:
        for part in blocks(batch, "text"):
            words, symbols, capitals, repeated = _style(part.column("text"))
            found = np.diff(np.concatenate([[0], np.cumsum(np.isin(words.hashes, abuse))])[words.rows])
            plain = (symbols < 0.01) & (capitals < 0.1) & (repeated < 0.3)
            votes = (symbols > 0.04, capitals > 0.3, repeated > 0.5, -1 * plain, np.where(found, 1, -1))
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x.astype(np.int8)) for x in votes)],
                                             names=["id", "symbols", "capitals", "repetition", "plain", "abuse"])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed features, in a row, and their bounds."""
    words, symbols, capitals, repeated = _style(texts)
    places = (mix(words.hashes) >> np.uint64(46)).astype(np.int64)
    style = np.stack([np.minimum(9, x * 20).astype(np.int64) + 10 * i for i, x in enumerate((symbols, capitals, repeated))])
    found = [np.unique(np.concatenate([places[lo:hi], style[:, row]]))
             for row, (lo, hi) in enumerate(zip(words.rows[:-1], words.rows[1:]))]
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def _examples(batches):
    for batch in batches:
        for part in blocks(batch, "text"):
            features, bounds = _features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(bounds.astype(np.int32), features.astype(np.int32))],
                names=["id", "features"])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes`` has a row for each pattern and a column for each voter: 1 yes, -1 no, 0 no
    opinion. Returns each pattern's probability of yes, and each voter's chances of the
    votes -1, 0 and 1, given no and given yes.
    """
    yes = np.clip(0.5 + votes.mean(axis=1), 0.05, 0.95)
    table = np.zeros((votes.shape[1], 2, 3))
    for _ in range(rounds):
        for vote in (-1, 0, 1):
            cast = (votes == vote) * counts[:, None]
            table[:, 1, vote + 1] = yes @ cast + 0.1
            table[:, 0, vote + 1] = (1 - yes) @ cast + 0.1
        table /= table.sum(axis=2, keepdims=True)
        prior = np.clip((yes @ counts + 1) / (counts.sum() + 2), 1e-6, 1 - 1e-6)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for voter in range(votes.shape[1]):
            chances = table[voter][:, votes[:, voter] + 1]
            odds += np.where(votes[:, voter] != 0, np.log(chances[1] / chances[0]), 0)
        yes = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return yes, table


def _totals(values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[places]`` between successive bounds, read in portions of about a million places."""
    sums, filled = np.zeros(len(bounds) - 1), np.flatnonzero(np.diff(bounds))
    begins = np.append(bounds[filled], bounds[-1])
    cuts = np.unique(np.append(np.searchsorted(begins, np.arange(0, bounds[-1], 1_000_000)), len(filled)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        part = values[places[begins[low]: begins[high]]]
        sums[filled[low:high]] = np.add.reduceat(part, begins[low:high] - begins[low])
    return sums


def train_scorer(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
                 rounds: int = 120, sparsity: float = 5e-4) -> np.ndarray:
    """Weights of a logistic scorer with an L1 penalty; the last weight is the constant.

    Features of fewer than three rows keep the weight 0.
    """
    result = np.zeros(FEATURES + 1)
    if not len(labels):
        return result
    common = np.bincount(features, minlength=FEATURES) >= 3
    used = np.flatnonzero(common)
    kept = common[features]
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    places = (np.cumsum(common, dtype=np.int32) - 1)[features[kept]]
    # The same entries by feature: each one's rows, for the slopes.
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(bounds))[np.argsort(places, kind="stable")]
    row_bounds = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(used)))])

    weights, sums = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8)
    for _ in range(rounds):
        odds = _totals(weights, places, bounds) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        slope = np.append(_totals(error, rows, row_bounds), error.sum()) / len(labels)
        sums += slope ** 2
        step = 0.5 / np.sqrt(sums)
        weights -= step * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - step[:-1] * sparsity)
    result[used], result[-1] = weights[:-1], weights[-1]
    return result


def _score(weights, columns: list[str], at: int):
    def work(batches):
        for batch in batches:
            for part in blocks(batch, columns[at]):
                features, bounds = _features(part.column(at))
                scores = []
                for name in QUESTIONS:
                    own = weights.value[name]
                    odds = np.add.reduceat(own[features], bounds[:-1], dtype=np.float64) + own[-1]
                    scores.append(pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))
                yield pa.RecordBatch.from_arrays([*part.columns, *scores], names=[*columns, *QUESTIONS])
    return work


def score_quality(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text", training_rows: int = TRAINING_ROWS, limit: float = 0.5) -> DataFrame:
    """Add the probabilities ``junk`` and ``toxic`` to each document, and ``kept`` if both are under ``limit``.

    ``labels`` may hold reviewers' judgements as ``quality`` and ``toxic`` (0 or 1, or null)
    by id; contradicting judgements of one id count as none. The voters' reliability is
    estimated over all documents; the scorers are fitted on up to ``training_rows`` of them,
    chosen by a hash of the id. A null or empty text has no words and is judged by the
    constant alone. Repeated rows are judged each. Input columns named like a result are replaced.
    """
    docs = docs.drop("junk", "toxic", "kept")
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    votes = texts.mapInArrow(_votes, f"id {kind}, symbols byte, capitals byte, repetition byte, plain byte, abuse byte")
    if labels is None:
        votes = votes.withColumns({"reviewed_junk": F.lit(0), "reviewed_toxic": F.lit(0)})
    else:
        def judged(name: str, yes: int):
            agreed = F.when(F.min(name) == F.max(name), F.max(name))
            return F.coalesce(F.when(agreed == yes, 1).when(agreed == 1 - yes, -1), F.lit(0))

        judged_ids = labels.groupBy(F.col(id_column).alias("id")).agg(
            judged("quality", 0).alias("reviewed_junk"), judged("toxic", 1).alias("reviewed_toxic"))
        votes = votes.join(judged_ids, "id", "left").fillna(0, ["reviewed_junk", "reviewed_toxic"])
    votes = stage(votes, "votes")
    voters = [v for names in QUESTIONS.values() for v in names]
    patterns = votes.groupBy(*voters).count().collect()  # three values per voter: a few hundred rows at most

    # With reviewers, a row without their vote trains a scorer only if a heuristic found a sign:
    # the silence of word lists says little about abuse in other languages.
    reviewed = any(p["reviewed_junk"] or p["reviewed_toxic"] for p in patterns)
    signs = {name: [v for v in own if v != "plain"] for name, own in QUESTIONS.items()}
    if reviewed:
        spoken = [v for own in signs.values() for v in own]
        votes = votes.where(" OR ".join(f"{v} = 1" for v in spoken) + " OR reviewed_junk <> 0 OR reviewed_toxic <> 0")
    total = votes.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, 0.95 * training_rows / max(1, total)))
    rows = (texts.where(share).mapInArrow(_examples, f"id {kind}, features array<int>")
            .join(votes.where(share).dropDuplicates(["id"]), "id").limit(training_rows).toArrow())
    found = rows.column("features").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())]) if len(found) else np.zeros(1, int)
    weights = {}
    for name, own in QUESTIONS.items():
        votes_of = np.array([[p[v] for v in own] for p in patterns], dtype=int).reshape(-1, len(own))
        chances, _ = estimate(votes_of, np.array([p["count"] for p in patterns], dtype=float)) if patterns else ([], None)
        known = {tuple(v): c for v, c in zip(votes_of.tolist(), chances)}
        labels_of = np.array([known[v] for v in zip(*(rows.column(v).to_pylist() for v in own))])
        used = np.ones(len(labels_of), dtype=bool)
        if reviewed:
            used = np.any([rows.column(v).to_numpy() == 1 for v in signs[name]], axis=0)
            used |= rows.column(own[-1]).to_numpy() != 0
        features, sizes = found.flatten().to_numpy(), np.diff(bounds)
        weights[name] = train_scorer(features[np.repeat(used, sizes)], np.concatenate([[0], np.cumsum(sizes[used])]),
                                     labels_of[used]).astype(np.float32)

    names = docs.columns
    columns = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, docs.schema))
    score = _score(spark.sparkContext.broadcast(weights), columns, names.index(text_column))
    scored = docs.toDF(*columns).mapInArrow(score, schema + ", junk double, toxic double")
    return scored.toDF(*names, "junk", "toxic").withColumn("kept", (F.col("junk") < limit) & (F.col("toxic") < limit))
