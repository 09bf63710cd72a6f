"""Expressions for chat messages, labelled lines and request bodies.

A request body is a JSON array of messages, either at the top level or under the ``messages`` key.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, is_true, length_or_zero, let
from askloom.functions.strict_json import (
    get_json_elements,
    get_json_field,
    parse_value,
    get_typed_value,
)
from askloom.functions.text import trim_whitespace

ROLES = ("system", "user", "assistant")


def make_message(role: str, content: Column) -> Column:
    """Build a chat message struct with ``role`` and ``content`` fields."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def format_labelled_lines(*fields: tuple[Column | str, Column]) -> Column:
    """Format ``(prefix, value)`` pairs as newline-separated ``<prefix> <value>`` lines, skipping nulls."""
    return F.concat_ws(
        "\n", *[F.concat(F.lit(prefix), F.lit(" "), value) for prefix, value in fields]
    )


def extract_labelled_value(
    text: Column, prefix: Column, to_end: bool = False
) -> Column:
    """Extract the trimmed text after the first ``prefix`` that starts a line, or null if there is none.

    The value ends at the next line that starts with the prefix, unless ``to_end`` is set.
    """
    padded_text = F.concat(F.lit("\n"), text)
    delimiter = F.concat(F.lit("\n"), prefix)
    if to_end:
        value = F.substr(
            padded_text, F.position(delimiter, padded_text) + F.length(delimiter)
        )
    else:
        value = F.split_part(padded_text, delimiter, F.lit(2))
    return F.when(F.contains(padded_text, delimiter), trim_whitespace(value))


def get_last_message(messages: ColumnOrName) -> Column:
    """Return the last message regardless of role, or null if the array is null or empty."""
    return F.try_element_at(messages, F.lit(-1))


def _extract_messages(body: Column) -> Column:
    return get_json_elements(F.coalesce(get_json_field(body, "$.messages"), body))


def _extract_content(item: Column) -> Column:
    return get_typed_value(get_json_field(item, "$.content"), "string")


def _has_known_role(item: Column) -> Column:
    return is_true(F.try_variant_get(item, "$.role", "string").isin(*ROLES))


def _get_rejection_reason(body: Column, messages: Column) -> Column:
    return (
        F.when(body.isNull(), "malformed_json")
        .when(length_or_zero(messages) == 0, "no_messages")
        .when(~F.forall(messages, _has_known_role), "bad_role")
        .when(
            F.exists(messages, lambda item: _extract_content(item).isNull()),
            "bad_content",
        )
    )


@cache
def request_question(request_json: str) -> Column:
    """Extract the last message's content from a raw request body; null unless it is a string in valid JSON."""
    return let(
        let(
            parse_value(request_json),
            lambda body: get_last_message(_extract_messages(body)),
        ),
        _extract_content,
    )


@cache
def inspect_request(request_json: str) -> Column:
    """Parse a raw request body once into ``question``, ``n_messages`` and a rejection ``reason`` (null if valid)."""

    def summarize_request(body: Column) -> Column:
        return let(
            _extract_messages(body),
            lambda messages: F.struct(
                _extract_content(get_last_message(messages)).alias("question"),
                F.array_size(messages).cast("bigint").alias("n_messages"),
                _get_rejection_reason(body, messages).alias("reason"),
            ),
        )

    return let(parse_value(request_json), summarize_request)
