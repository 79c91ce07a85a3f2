from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions.numeric import py_round, rating_average
from folio.functions.text import WHITESPACE, contains_pattern, fold, integer_text, like, normalize_alnum, strip


def test_py_round_matches_python_on_ties_and_randoms(spark):
    values = [17 / 8, 107 / 40, 2.675, 0.125, 0.375, -2.5, 1.005, 2.5, 0.0, 4.999999, 3.0]
    values += [s / c for c in range(1, 60) for s in range(c, 5 * c + 1)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", py_round(F.col("x"), 2).alias("r"), py_round(F.col("x"), 4).alias("r4")).collect()
    for row in got:
        assert row.r == round(row.x, 2), row
        assert row.r4 == round(row.x, 4), row


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_py_round_property(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for row in df.select("x", py_round(F.col("x"), 4).alias("r")).collect():
        assert row.r == round(row.x, 4) or (row.r == 0 and round(row.x, 4) == 0)


def test_rating_average_examples(spark):
    df = spark.createDataFrame([(17, 8), (107, 40), (5, 0)], "t long, n long")
    got = [r.a for r in df.select(rating_average(F.col("t"), F.col("n")).alias("a")).collect()]
    assert got == [2.12, 2.67, None]


def test_fold_is_ascii_only(spark):
    df = spark.createDataFrame([("ÉCOLE Abc",)], "s string")
    assert df.select(fold("s")).first()[0] == "École abc"


def test_strip_removes_python_whitespace(spark):
    padded = "\t\n \u001f x y  　"
    df = spark.createDataFrame([(padded,), (WHITESPACE,), (None,)], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == [padded.strip(), "", None]
    assert all(ch.isspace() or ch in "\x1c\x1d\x1e\x1f" for ch in WHITESPACE)


def test_like_wildcards_live_and_backslash_literal(spark):
    df = spark.createDataFrame([("a\\b",), ("axb",), ("ab",), ("a%b",)], "s string")

    def matches(term):
        return sorted(r.s for r in df.filter(like(F.col("s"), contains_pattern(F.lit(term)))).collect())

    assert matches("a\\b") == ["a\\b"]
    assert matches("a_b") == ["a%b", "a\\b", "axb"]
    assert matches("a%b") == ["a%b", "a\\b", "ab", "axb"]


def test_normalize_and_integer_text(spark):
    df = spark.createDataFrame([("Ré-d Wïdget! 42", " +12 "), ("???", "1.5"), (None, "-0007")], "t string, n string")
    rows = df.select(normalize_alnum("t").alias("a"), integer_text("n").alias("i")).collect()
    assert [r.a for r in rows] == ["rdwdget42", "", ""]
    assert [None if r.i is None else int(r.i) for r in rows] == [12, None, -7]
