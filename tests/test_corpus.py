import os

import pytest
from pyspark.sql import functions as F

from cadence.functions.text import digit_count, glob_regex, is_five_char_word, non_space_chars, tokens
from cadence.operators import text as ops


SPLIT_CASES = [
    ("", [""], 0),
    ("   ", [], 0),
    ("a b ", ["a", "b"], 2),
    (" a", ["", "a"], 1),
    ("a  b", ["a", "", "b"], 2),
    ("a\tb", ["a\tb"], 3),
    ("x y z", ["x y", "z"], 3),
]


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(c[0],) for c in SPLIT_CASES], "line string")
    got = df.select(tokens("line").alias("t"), non_space_chars("line").alias("n")).collect()
    assert [r.t for r in got] == [c[1] for c in SPLIT_CASES]
    assert [r.n for r in got] == [c[2] for c in SPLIT_CASES]


def test_digits_are_unicode_decimal_digits(spark):
    df = spark.createDataFrame([("a1 ١٢٣ １２ x",), ("Ⅻ ½",)], "line string")
    assert [r[0] for r in df.select(digit_count("line")).collect()] == [6, 0]


def test_five_char_filter(spark):
    words = ["spark", "a-b-c", "élève", "Spark", "word,", "1abcd", "DisCo", "disco", "abcdef"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    kept = [r.w for r in df.where(is_five_char_word(F.col("w"), ("Spark", "DisCo"))).collect()]
    assert kept == ["spark", "a-b-c", "élève", "disco"]


def test_corpus_statistics_on_built_lines(spark):
    rows = [("a/x", 1, "Hello world hello"), ("a/x", 2, ""), ("a/x", 3, "  "), ("a/x", 4, "DisCo disco 42 WORLD")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    r = ops.corpus_statistics(df).collect()[0]
    assert (r.lines, r.words, r.digits) == (4, 3 + 1 + 0 + 4, 2)
    assert r.five_char_words == 5  # Hello, world, hello, disco, WORLD
    assert (r.top_five_char_word, r.top_five_char_word_count) == ("hello", 2)
    counts = {x.word: x["count"] for x in ops.word_counts(df).collect()}
    assert sum(counts.values()) == r.words and counts[""] == 1


def test_corpus_statistics_without_five_char_words(spark):
    df = spark.createDataFrame([("p", 1, "ab cd")], "path string, line_no long, line string")
    r = ops.corpus_statistics(df).collect()[0]
    assert (r.lines, r.words, r.five_char_words, r.top_five_char_word, r.top_five_char_word_count) == (1, 2, 0, None, 0)


def test_glob_stays_within_folder():
    import re

    rx = re.compile(glob_regex("articles/*"))
    assert rx.match("articles/a.txt") and not rx.match("articles/sub/a.txt") and not rx.match("lyrics/a.txt")
