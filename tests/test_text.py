"""Tests for tokenization and decoding. The malformed byte strings are synthetic test data."""

from __future__ import annotations

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import make_df, reference_split_words
from wordtide.functions.text import (
    decode_utf8,
    digest,
    is_malformed,
    lines_of_file,
    words_of,
)


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", ([value] for value in values))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def all_strings(alphabet, max_length):
    return [
        alphabet[0][:0].join(symbols)
        for length in range(max_length + 1)
        for symbols in itertools.product(alphabet, repeat=length)
    ]


def test_splits_lines_into_expected_words(spark):
    cases = {
        "a,b,a": ["a", "b", "a"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,": [],
        "A, a": ["A", " a"],
        "a b": ["a b"],
        '"a,b"': ['"a', 'b"'],
        "a,\n": ["a", "\n"],
        None: [],
    }
    assert evaluate(spark, "STRING", cases, words_of) == list(cases.values())


@pytest.mark.parametrize("delimiter", [",", "|", ".", "\\", " ", "::", "aa"])
def test_word_splitting_matches_python_reference(spark, delimiter):
    lines = all_strings([delimiter[0], "b", "\n"], 6)
    actual = evaluate(spark, "STRING", lines, lambda line: words_of(line, delimiter))
    assert actual == [reference_split_words(line, delimiter) for line in lines]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text()).map(",".join), min_size=1))
def test_split_and_join_round_trips_except_trailing_commas(spark, lines):
    joined = evaluate(
        spark, "STRING", lines, lambda line: F.array_join(words_of(line), ",")
    )
    assert joined == [line.rstrip(",") for line in lines]


def test_rejects_empty_delimiter(spark):
    with pytest.raises(ValueError, match="delimiter"):
        words_of(F.col("line"), "")


def test_invalid_utf8_replacement_matches_python(spark):
    single_bytes = [
        bytes([byte]) for byte in b"a\x80\x9f\xbd\xbf\xc2\xe0\xed\xef\xf0\xf4"
    ]
    values = all_strings(single_bytes, 4)
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, "BINARY", values, decode_utf8) == expected
    assert evaluate(spark, "BINARY", values, is_malformed) == [
        text.encode() != value for text, value in zip(expected, values)
    ]


def test_null_input_decodes_to_null_and_is_not_malformed(spark):
    assert evaluate(spark, "BINARY", [None], decode_utf8) == [None]
    assert evaluate(spark, "BINARY", [None], is_malformed) == [False]


def test_line_splitting_matches_python_reference(spark):
    def reference_split_lines(data):
        lines = re.split("\r\n|\n|\r", data.decode("utf-8-sig"))
        return lines if lines[-1] else lines[:-1]

    alphabet = ["a", "\n", "\r", "\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"]
    files = [text.encode() for text in all_strings(alphabet, 5)]
    actual = evaluate(spark, "BINARY", files, lines_of_file)
    assert [lines or [] for lines in actual] == [
        reference_split_lines(data) for data in files
    ]


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("abc", ""),
        ("abc ", ""),
    ]
    digests = make_df(spark, "a STRING, b STRING", pairs).select(
        digest(F.col("a"), F.col("b"))
    )
    assert digests.distinct().count() == len(pairs)
