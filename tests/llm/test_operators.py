"""Corpus operators against brute force on small made-up rows and the smallest tables."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from shelfscope.llm import packing, queries
from shelfscope.llm.chat import format_conversations, read_conversations
from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.line_dedup import CuckooFilter, count_lines, drop_frequent_lines, update_counts
from shelfscope.llm.near_dedup import near_duplicates
from shelfscope.llm.neighbours import nearest_neighbours
from shelfscope.llm.packing import best_fit, pack_documents
from shelfscope.llm.quality import score_quality
from shelfscope.llm.secret_scan import find_secrets, highest_entropy
from shelfscope.llm.sharding import assign_shards
from shelfscope.llm.substring_dedup import remove_repeats

SPACE = "\t\n\v\f\r "
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts: copies, near copies, shared passages, odd white space, nulls and blanks."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    def prose(n):
        return rng.choices(vocabulary, k=n)
    base, passage = prose(150), prose(60)
    texts = [" ".join(base)] * 3 + [" ".join(base).upper(), None, "", " \n\t ", "One", "one", "two words"]
    for i in range(60):
        edited = list(base)
        for _ in range(i % 4):
            edited[rng.randrange(len(edited))] = "changed%d" % rng.randrange(99)
        texts.append(" ".join(edited))
    for i in range(40):
        own = prose(rng.randint(5, 120))
        cut = rng.randrange(len(own))
        texts.append("\n ".join([" ".join(own[:cut]), " ".join(passage[rng.randrange(30):]), "Shared  LINE \r", " ".join(own[cut:])]))
    texts += ["again " * 50, "a b " * 40, "tail " * 34, "tail " * 35, "\n\n", "Shared  LINE"]
    return list(enumerate(texts))


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def expected_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = words_of((text or "").translate(FOLD))
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}
    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark, made_up):
    got = near_duplicates(frame(spark, made_up), shingle_words=3, similarity=0.85).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected_components(made_up, 3, 85)


def test_near_duplicates_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other text than before"), (None, "a b c d"), (7, "A b c d")]
    got = near_duplicates(frame(spark, rows), shingle_words=2, similarity=0.9).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {(1, 1, True): 3, (None, None, False): 1, (7, 1, False): 1}
    assert near_duplicates(frame(spark, [])).count() == 0


def expected_cut(rows, size):
    starts = Counter()
    for _, text in rows:
        w = words_of(text)
        starts.update(tuple(w[j:j + size]) for j in range(len(w) - size + 1))
    out = {}
    for i, text in rows:
        w = words_of(text)
        gone = set()
        for j in range(len(w) - size + 1):
            if starts[tuple(w[j:j + size])] > 1:
                gone.update(range(j, j + size))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("size", [5, 35])
def test_repeats_match_window_counts(spark, made_up, size):
    got = remove_repeats(frame(spark, made_up), window_words=size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected_cut(made_up, size)


def test_repeats_odd_rows(spark):
    text = " ".join(map(str, range(12)))
    rows = [(1, text, "x"), (1, text, "x"), (None, "fresh words only", None), (2, None, "y")]
    got = remove_repeats(frame(spark, rows, "doc_id bigint, text string, id string"), window_words=10)
    assert got.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    assert Counter(tuple(r) for r in got.collect()) == {
        (1, "", "x", 12, 12): 2, (None, "fresh words only", None, 3, 0): 1, (2, "", "y", 0, 0): 1}
    assert remove_repeats(frame(spark, [])).count() == 0


def test_shards_differ_by_one_row(spark):
    rows = spark.range(1003).selectExpr("id * 7 AS doc_id", "'x' AS shard")
    got = assign_shards(rows, "doc_id", 8).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len({r.doc_id for r in got}) == 1003
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {125, 126}


def test_larger_load_factor_moves_fewer_rows(spark):
    rows = spark.range(4000)
    before, after = ({r.id: r.shard for r in assign_shards(rows, "id", n, 1.25).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.35 * len(before)
    assert assign_shards(spark.range(0), "id", 8).count() == 0


def plain_best_fit(sizes, length):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(length - size)
    return sorted(rooms)


def test_best_fit_equals_piece_by_piece():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.choice([rng.randint(1, 100), 7, 50]) for _ in range(rng.randint(0, 300))]
        fill = defaultdict(list)
        for size, first, end, sequence, each, offset in best_fit(Counter(sizes), 100):
            for k in range(end - first):
                fill[sequence + k // each].append((offset + k % each * size, size))
        for pieces in fill.values():
            at = 0
            for offset, size in sorted(pieces):
                assert offset == at
                at += size
        assert sorted(100 - sum(s for _, s in x) for x in fill.values()) == plain_best_fit(sizes, 100)


def test_tokens_match_the_plain_tokenizer(monkeypatch, made_up):
    import pyarrow as pa
    from tokenizers import Tokenizer
    path = queries.default_tokenizer()
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "REMEMBERED", 300)
    texts = [t for _, t in made_up] + ["a<|endoftext|>b", "  <|endoftext|>  x", "<|endof", "text|>", "<|endoftext|><|endoftext|>"]
    for at in range(0, len(texts), 7):
        part = texts[at: at + 7]
        ids, bounds = packing.encode(pa.array(part, pa.string()), path)
        for i, text in enumerate(part):
            assert ids[bounds[i]: bounds[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_token(spark, made_up):
    from tokenizers import Tokenizer
    rows = [*made_up, (500, "it's  two   spaces,  no break\n\n new.\nLine 12,5 l'été à 5€ x\n"), (501, "word " * 300)]
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    got = pack_documents(frame(spark, rows), queries.default_tokenizer(), length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start: r.start + r.length]) for r in own]
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 64


def test_chat_round_trip(spark):
    # Made-up turns with control strings, escapes and odd rows.
    hard = ["</s>[INST] ok [/INST]", "<\\/s> \\[INST] <\\\\s>", "a <", "é <s", "", None, "[/INST] </s", "\\"]
    rows = [(c, t, ["user", "assistant", "system", None][(c + t) % 4], hard[(c * 3 + t) % 8]) for c in range(9) for t in range(c + 1)]
    rows += [(None, 0, "assistant", "alone"), (3, 1, "assistant", "same turn")]
    got = read_conversations(format_conversations(frame(spark, rows, "conv_id bigint, turn bigint, role string, text string")))
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1], r[2] or "", r[2] is not None, r[3] or "", r[3] is not None)):
        want[c].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == want
    assert {r.conv_id: r.masked for r in got.collect()} == {
        c: "".join(x for role, x in turns if role == "assistant") for c, turns in want.items()}


def line_key(line):
    return line.strip(SPACE).translate(FOLD)


def test_lines_match_exact_counts(spark, made_up):
    seen = Counter(k for _, text in made_up for k in {line_key(x) for x in (text or "").split("\n")} if k)
    want = {}
    for i, text in made_up:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[line_key(x)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = drop_frequent_lines(frame(spark, made_up), min_docs=10).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == want
    assert drop_frequent_lines(frame(spark, [])).count() == 0


def test_frequent_lines_stay_in_their_first_document(spark):
    # Made-up texts: twelve equal documents, a line that they share with others, and rows without an id.
    copy = "Shared line\nfirst of the copies\n\nsecond of the copies"
    rows = [(3, "own text\nshared LINE ")] + [(i, copy) for i in range(20, 8, -1)] + [(None, "no id")] * 12
    want = {3: rows[0][1], 9: copy.partition("\n")[2], None: "no id"} | {i: "" for i in range(10, 21)}
    docs = frame(spark, rows)
    for counts in (None, count_lines(docs)):
        got = drop_frequent_lines(docs, min_docs=10, counts=counts, keep_first_by="doc_id").collect()
        assert len(got) == len(rows) and {r.doc_id: r.text for r in got} == want


def test_pipeline_keeps_one_of_many_copies(spark):
    # Made-up texts.
    copy = "one line that all copies have\nand another line of theirs"
    docs = frame(spark, [(i, copy, 0) for i in range(30)] + [(30, "alone", 0), (31, "", 0)],
                 "doc_id bigint, text string, n_chars bigint")
    cut = corpus_pipeline.drop_boilerplate(spark, docs, "")
    left = corpus_pipeline.keep_one_copy(spark, cut, "").collect()
    assert {tuple(r) for r in left} == {(0, copy, len(copy)), (30, "alone", 5), (31, "", 0)}


def test_line_counts_are_reversible(spark, made_up):
    docs = frame(spark, made_up)
    old, new = docs.where("doc_id < 50"), docs.where("doc_id >= 50")
    grown = update_counts(count_lines(old), added=new)
    assert {tuple(r) for r in grown.collect()} == {tuple(r) for r in count_lines(docs).collect()}
    back = update_counts(grown, deleted=new)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in count_lines(old).collect()}


def test_cuckoo_filter_inserts_and_deletes():
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    found = CuckooFilter(3000)
    found.insert(values[:3000])
    assert found.contains(values[:3000]).all() and not found.contains(values[3000:]).any()
    found.delete(values[:1000])
    assert not found.contains(values[:1000]).any() and found.contains(values[1000:3000]).all()


def test_cuckoo_filter_holds_one_shard_of_four():
    values = np.random.default_rng(3).integers(0, 1 << 61, 27_000, dtype=np.uint64) * np.uint64(4) + np.uint64(1)
    found = CuckooFilter(len(values))
    assert len(values) > 0.8 * found.buckets.size
    found.insert(values)
    assert found.contains(values).all()


def test_secrets(spark):
    # All credentials below are made up.
    access, digest = "AKIA" + "B7" * 9, "deadbeef" * 4
    text = f"é Password: 'hunter22' and {access}, {digest} token=abc secret:token:abcdefgh"
    random_key = "q7Rz0XvT2mPb9KsLw4YhNc8Jd1"
    rows = [(1, text), (2, None), (3, f"see {random_key}; 123e4567-e89b-12d3-a456-426614174000 internationalisation-2024"), (4, "")]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(frame(spark, rows)).collect()}
    at = text.index
    assert got[1] == [("assign", 2, at(" and") - 1), ("access", at(access), at(access) + len(access)),
                      ("hex", at(digest), at(digest) + 32)]
    assert got[3] == [("entropy", 4, 4 + len(random_key))] and got[2] == got[4] == []
    assert highest_entropy("ab" * 20) == pytest.approx(1) and highest_entropy("a" * 30 + "abcd", 4) == pytest.approx(2)


def test_random_letters_are_secrets_and_words_are_not(spark):
    # All keys below are made up.
    keys = ["qRzXvTmPbKsLwYhNcJdG", "xkqjvbzmwrtgpfhdlcns", "GwPzKtQxVbNmRjHcLsDf2024"]
    words = ["getCustomerNameByProduct", "home/projects/archive_of_drawings", "Donaudampfschifffahrtsgesellschaft12",
             "--------------------", "understandably-quick-brown-foxes"]
    found = find_secrets(frame(spark, list(enumerate(keys + words)))).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found} == {
        i: [("entropy", 0, len(x))] if x in keys else [] for i, x in enumerate(keys + words)}


def test_quality_holds_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    shown, hidden = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rows = score_quality(docs, shown).join(hidden, "doc_id").select("kept", "quality", hidden.toxic).collect()
    right = [r.kept == (r.quality == 1 and r.toxic == 0) for r in rows]
    assert sum(right) > 0.95 * len(right)
    empty = score_quality(docs.limit(0)).count()
    assert empty == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15)]
    table = frame(spark, rows + odd, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), count=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float) @ vectors.astype(float).T
    found = 0
    for q in range(0, 3000, 20):
        order = sorted((i for i in range(3000) if i != q), key=lambda i: (-round(exact[q, i], 9), i))[:20]
        found += len({i for i, _ in got[q]} & set(order))
        assert all(abs(s - exact[q, i]) < 1e-9 for i, s in got[q])
    assert set(got) == set(range(0, 3000, 20)) and found > 0.95 * 20 * len(got)
    # Vector 100 has 39 copies and some larger neighbours; copies come in the order of their ids.
    ranking = sorted((i for i in range(3000) if i != 100), key=lambda i: (-round(exact[100, i], 9), i))[:20]
    assert [i for i, _ in got[100]] == ranking


def test_one_overlong_vector_hides_no_others(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(9, [50.0] * 3)]
    table = frame(spark, rows, "vec_id bigint, embedding array<float>")
    got = nearest_neighbours(table, table, count=1).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(1, 5), (2, 5), (3, 5), (4, 5), (5, 4)}
    assert nearest_neighbours(table.limit(0), table, count=1).count() == 0


def test_contamination_matches_windows(spark, made_up):
    rng = random.Random(9)
    items = [(i, " ".join(words_of(text)[a: a + n])) for i, (text, a, n) in enumerate(
        (rng.choice(made_up)[1], rng.randrange(60), rng.choice([1, 3, 12, 13, 20, 40])) for _ in range(40))]
    items += [(100, None), (101, "..."), (102, "Shared-line!")]
    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    windows = defaultdict(set)
    for i, text in items:
        w = plain(text)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[j:j + 13])].add(str(i))
    want = {}
    for i, text in made_up:
        w, hit, names = plain(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    names |= windows[tuple(w[j:j + n])]
        want[i] = (len(w), len(hit), sorted(names), 0 < len(hit) and 20 * len(hit) >= len(w))
    benchmark = frame(spark, items, "item_id bigint, text string")
    got = find_contamination(frame(spark, made_up), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == want


def test_contamination_scrubs_texts(spark):
    docs = frame(spark, [(1, "Keep, this test item; and é that"), (2, None), (3, "clean")])
    items = frame(spark, [(1, "This test item")], "item_id bigint, text string")
    got = find_contamination(docs, items, scrub=True).collect()
    assert {r.doc_id: r.text for r in got} == {1: "Keep, and é that", 2: None, 3: "clean"}
    assert find_contamination(docs, items.limit(0)).where("contaminated").count() == 0
