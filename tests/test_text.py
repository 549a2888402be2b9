"""Tokenising, tag tests, number checks and hashing expressions."""

import time

import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_value, term_bucket
from kestrel.functions.text import finite_double, is_hashtag, is_mention, java_trim, split_fields, tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a  b  ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        (None, []),
        ("@a\tb #c\r", ["@a\tb", "#c\r"]),
        ("x", ["x"]),
    ],
)
def test_tokens_follow_java_split(spark, text, expected):
    assert one(spark, tokens(F.col("v")), text) == expected


def test_split_fields_drops_trailing_empty_fields(spark):
    assert one(spark, split_fields(F.col("v"), ","), "a,b,1,2,") == ["a", "b", "1", "2"]
    assert one(spark, split_fields(F.col("v"), ","), "a,,b,,") == ["a", "", "b"]
    assert one(spark, split_fields(F.col("v"), ","), ",,,") == []


def test_tags_are_exact_prefix_tests(spark):
    df = spark.createDataFrame([("@",), ("#",), ("a@b",), ("#Aurora,",)], "t string")
    got = df.select("t", is_mention("t").alias("m"), is_hashtag("t").alias("h")).collect()
    assert [(r.t, r.m, r.h) for r in got] == [("@", True, False), ("#", False, True), ("a@b", False, False), ("#Aurora,", False, True)]


# Made-up number strings, deliberately including malformed ones.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.3456", 12.3456),
        ("1.234560e+01", 12.3456),
        ("-5", -5.0),
        ("+2.5", 2.5),
        ("NaN", None),
        ("-Infinity", None),
        ("n/a", None),
        ("12.3.4", None),
        ("--1", None),
        ("", None),
        ("1e999", None),
        (None, None),
    ],
)
def test_finite_double(spark, text, expected):
    assert one(spark, finite_double(F.col("v")), text) == expected


def test_java_trim_removes_control_characters(spark):
    assert one(spark, java_trim(F.col("v")), " \t 12.5\r ") == "12.5"


@pytest.mark.parametrize("token, bucket", [("good", 11168), ("movie", 11305), ("Movie", 13733), ("bad", 12086), ("", 3372)])
def test_term_bucket_matches_known_values(spark, token, bucket):
    assert one(spark, term_bucket(F.col("v")), token) == bucket


def test_split_value_is_md5_prefix(spark):
    import hashlib

    for key in (1, 42, 123456789):
        expected = int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) / 2**32
        assert one(spark, split_value(F.col("v"), 123), key, "v long") == pytest.approx(expected, abs=1e-15)


def test_trailing_separators_before_a_line_end_are_kept(spark):
    # In Java regex "$" also matches before a final line terminator; the rules must not.
    assert one(spark, tokens(F.col("v")), "a \r") == ["a", "\r"]
    assert one(spark, split_fields(F.col("v"), ","), ",\r") == ["", "\r"]
    assert one(spark, split_fields(F.col("v"), "\t"), "x\t\n") == ["x", "\n"]
    assert one(spark, finite_double(F.col("v")), "12.5\n") is None


def test_long_runs_of_separators_are_split_in_linear_time(spark):
    """Made up: 200,000 spaces inside, as many at the end, and control characters around."""
    gap = " " * 200_000
    df = spark.createDataFrame([(f"a{gap}b{gap}", f"\t{gap}a{gap}b\r\n{gap}")], "x string, y string")
    start = time.monotonic()
    row = df.select(tokens("x").alias("t"), java_trim("y").alias("y")).first()
    assert (len(row.t), row.t[0], row.t[-1], row.y) == (200_001, "a", "b", f"a{gap}b")
    assert time.monotonic() - start < 10
