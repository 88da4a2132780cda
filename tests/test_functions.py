import pytest
from pyspark.sql import functions as F

from shelfscope.functions import clean_text, flag_probability, risk_flag, to_number, to_time, word_count

CLEAN_CASES = [
    ("See HTTPS://a.b/c?d=1 now", "see now"),
    ('<a href="http://x.y">link</a> ok', "a href ok"),
    ("3 < 5 but 9 > 7", "3 7"),
    ("a<b\nc>d", "a b c d"),
    ("a<b\rc>d", "a d"),
    ("Don't CAFÉ &amp; co", "don t caf amp co"),
    ("www.x.com\xa0nice", "nice"),
    ("awww.so cute", "a cute"),
    ("Love it, SO smooth!", "love it so smooth"),
    ("Nice but <b>too</b> greasy", "nice but too greasy"),
    ("Broke me out www.x.com/a", "broke me out"),
    ("İstanbul", "i stanbul"),
    (None, ""),
    ("   ", ""),
]


def test_clean_text_golden(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r["i"]: (r["c"], r["n"]) for r in df.select("i", clean_text("t").alias("c"))
           .withColumn("n", word_count("c")).collect()}
    for i, (_, expected) in enumerate(CLEAN_CASES):
        assert got[i][0] == expected, CLEAN_CASES[i]
        assert got[i][1] == (len(expected.split()) if expected else 0)


def test_clean_text_is_idempotent_and_case_blind(spark):
    texts = ["Hello WORLD <i>x</i> http://a.b", "ÀÉÎ mixed 123 \t tabs", "line\r\nbreak", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text("t").alias("a"), clean_text(clean_text("t")).alias("b"),
                     clean_text(F.upper("t")).alias("u")).collect()
    for r in rows:
        assert r["a"] == r["b"]
        assert r["a"] == r["u"]
        assert all(ch.isdigit() or ("a" <= ch <= "z") or ch == " " for ch in r["a"])


@pytest.mark.parametrize("raw,expected", [
    ("24", 24.0), ("24.00", 24.0), (" 24 ", 24.0), ("1e2", 100.0), ("-5", -5.0), (".5", 0.5), ("5.", 5.0),
    ("$24.00", None), ("ask", None), ("NaN", None), ("25d", None), ("4,5", None), ("1e400", None),
    ("0x1p3", None), ("Infinity", None), (None, None), ("", None),
])
def test_to_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(to_number("v").alias("x")).first()["x"]
    assert got == expected


@pytest.mark.parametrize("raw,ok", [
    ("2020-01-02", True), ("2020-01-02 03:04:05", True), ("2019-02-30", False), ("13/14/2020", False),
    ("last week", False), ("2020-01-02T03:04:05", False), (None, False),
])
def test_to_time(spark, raw, ok):
    got = spark.createDataFrame([(raw,)], "v string").select(to_time("v").alias("x")).first()["x"]
    assert (got is not None) == ok


def test_risk_flag_boundaries(spark):
    cases = [((0.25, -0.25), "High"), ((0.9, -0.24), "Medium"), ((0.24, -0.9), "Medium"), ((0.15, 0.0), "Medium"),
             ((0.0, -0.15), "Medium"), ((0.3, None), "Medium"), ((0.14, -0.14), "Low"), ((None, None), "Low")]
    df = spark.createDataFrame([(i, a, b) for i, ((a, b), _) in enumerate(cases)], "i int, r double, g double")
    got = {r["i"]: r["f"] for r in df.select("i", risk_flag("r", "g").alias("f")).collect()}
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]


def test_flag_probability_threshold(spark):
    df = spark.createDataFrame([(0.5,), (0.499,), (0.9,)], "p double")
    assert [r[0] for r in df.select(flag_probability("p")).collect()] == [1, 0, 1]


def test_a_final_line_break_is_not_a_number_or_time(spark):
    from shelfscope.functions.parsing import to_number, to_time
    df = spark.createDataFrame([("24\n", "2020-01-01\n"), ("24", "2020-01-01")], "n string, t string")
    assert [(r[0], r[1] is None) for r in df.select(to_number("n"), to_time("t")).collect()] == [(None, True), (24.0, False)]
