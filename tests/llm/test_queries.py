"""The corpus jobs over the small tables, against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from shelfscope.llm import queries

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE = "\t\n\v\f\r "


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def first_columns(df, count):
    return {r[0]: tuple(r)[1:count] for r in df.collect()}


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    starts = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if starts[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        want[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert first_columns(queries.cut_repeated_passages(spark, folder), 4) == want


def test_shared_lines(spark, folder, texts):
    def key(line):
        return line.strip(SPACE).translate(FOLD)
    lines = {i: t.split("\n") for i, t in texts.items()}
    seen = Counter(k for x in lines.values() for k in set(map(key, x)) if k)
    kept = {i: [x for x in own if seen[key(x)] < 10] for i, own in lines.items()}
    want = {i: (len(x), len(x) - len(kept[i]), sha("\n".join(kept[i]))) for i, x in lines.items()}
    assert first_columns(queries.drop_shared_lines(spark, folder), 4) == want


def test_secrets(spark, folder, texts):
    patterns = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    want = {}
    for i, text in texts.items():
        found = [(*m.span(), order, kind) for order, (kind, pattern, group, least) in enumerate(patterns)
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        found.sort(key=lambda x: (x[0], x[2]))
        counts = Counter(x[3] for x in found)
        want[i] = (*(counts[k] for k, *_ in patterns), sha(",".join(f"{k}:{a}:{b}" for a, b, _, k in found)))
    assert first_columns(queries.scan_secrets(spark, folder), 5) == want


def test_benchmark_overlap(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(r.text)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[j:j + 13])].add(str(r.item_id))
    want = {}
    for i, text in texts.items():
        w, hit, names = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    names |= windows[tuple(w[j:j + n])]
        want[i] = (len(w), len(hit), len(names), sha(",".join(sorted(names))), 0 < len(hit) and 20 * len(hit) >= len(w))
    assert first_columns(queries.benchmark_overlap(spark, folder), 6) == want


def test_conversations(spark, folder):
    rows = spark.read.parquet(f"{folder}/conversations.parquet")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((r.turn, r.role, r.text or ""))
    want = {}
    for i, own in turns.items():
        own.sort()
        learned = "".join(t for _, role, t in own if role == "assistant")
        want[i] = (len(own), sha("".join(f"{role}\n{t}\n" for _, role, t in own)), len(learned), sha(learned))
    assert first_columns(queries.conversation_digests(rows), 5) == want
