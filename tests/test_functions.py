"""Tests for column expressions. All text, including the malformed JSON, is synthetic test data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from askloom.functions import chat, clock, hashing, strict_json, text, vectors
from tests.support import at, create_df


def apply_column_function(spark, function, data_type, *values):
    df = create_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        row.result
        for row in df.orderBy("n")
        .select(function(F.col("value")).alias("result"))
        .collect()
    ]


def test_tokens_are_distinct_lowercase_alphanumeric_sequences(spark):
    result = apply_column_function(
        spark,
        text.tokens,
        "string",
        "Rotate ROTATE a_b 42x",
        "Ve\u0301lo ЗОТЕ",
        "🚧 ...",
        None,
    )
    assert result == [["rotate", "a", "b", "42x"], ["ve", "lo", "зоте"], [], []]


def test_sentences_keep_punctuation_and_trim_only_ascii_whitespace(spark):
    result = apply_column_function(
        spark,
        text.sentences,
        "string",
        "?One.  Two\nlines!? .\xa0three\x0b",
        " \n",
        None,
    )
    assert result == [["One.", "Two\nlines!?", ".", "\xa0three"], [], []]


def test_question_key_normalizes_case_and_whitespace(spark):
    result = apply_column_function(
        spark, text.question_key, "string", " How\t\nSO? ", "a\xa0b", " \t", None
    )
    assert result == ["how so?", "a\xa0b", None, None]


def test_duplicate_json_key_resolves_to_last_value(spark):
    line = '{"a": "first", "m": {"x": 1, "x": 2}, "a": 2}'

    def extract_from_object(value):
        return strict_json.get_typed_value(
            strict_json.parse_object(value, ["a"])["a"], "bigint"
        )

    def extract_from_value(value):
        return strict_json.get_typed_value(
            strict_json.get_json_field(strict_json.parse_value(value), "$.a"), "bigint"
        )

    assert (
        apply_column_function(spark, extract_from_object, "string", line)
        == apply_column_function(spark, extract_from_value, "string", line)
        == [2]
    )


@pytest.mark.parametrize(
    "parse",
    [strict_json.parse_value, lambda value: strict_json.parse_object(value, ["a"])],
)
def test_non_standard_json_parses_to_null(spark, parse):
    malformed = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"b": "\\q"}',
        '{"a": 1}, 2',
        '{"a": 1}}',
        "",
    ]
    assert apply_column_function(
        spark,
        lambda value: parse(value).isNull(),
        "string",
        *malformed,
        ' {"a": 1}\r\n',
    ) == [
        *[True] * len(malformed),
        False,
    ]


def test_labelled_value_ends_at_next_marker_or_end_of_text(spark):
    def extract_value(reply, to_end=False):
        return chat.extract_labelled_value(reply, F.lit("A.*:"), to_end)

    replies = "Hm\nA.*: one\nA.*: two", "A.*:", " A.*: indented", "Ab: other", None
    assert apply_column_function(spark, extract_value, "string", *replies) == [
        "one",
        "",
        None,
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda reply: extract_value(reply, to_end=True), "string", replies[0]
    ) == ["one\nA.*: two"]


def test_day_and_week_truncation_uses_utc_including_before_epoch(spark):
    timestamps = (
        at(microseconds=-1),
        at(days=2),
        dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.UTC),
    )
    days = apply_column_function(spark, clock.utc_day, "timestamp", *timestamps)
    assert days == [dt.date(2025, 2, 28), dt.date(2025, 3, 3), dt.date(1969, 12, 31)]
    assert apply_column_function(spark, clock.utc_week, "timestamp", *timestamps) == [
        day - dt.timedelta(day.weekday()) for day in days
    ]


def test_only_finite_nonzero_vectors_are_usable(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
        [1.0, -math.inf],
    )
    assert apply_column_function(
        spark,
        vectors.is_usable,
        "array<float>",
        [-1e-40, 0.0],
        [3e38, 3e38],
        *invalid_vectors,
    ) == [
        True,
        True,
        *[False] * len(invalid_vectors),
    ]


def test_uniform_hash_is_evenly_distributed_and_uncorrelated_across_seeds(spark):
    hashes_df = spark.range(20_000).select(
        hashing.uniform_hash(1, "id").alias("a"),
        hashing.uniform_hash(2, "id").alias("b"),
    )
    bucket_counts = (
        hashes_df.groupBy(F.floor(F.col("a") * 10).alias("tenth")).count().collect()
    )
    assert sorted(row.tenth for row in bucket_counts) == list(range(10))
    assert all(abs(row["count"] - 2_000) < 200 for row in bucket_counts)
    assert abs(hashes_df.corr("a", "b")) < 0.03
