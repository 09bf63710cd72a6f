"""Text tokenization, normalization and overlap metrics. Whitespace always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, as_column, is_true, let

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_SEPARATOR = r"[^\p{L} \p{N}]"
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
# Like SENTENCE_PATTERN, with a capture group that excludes leading and trailing whitespace.
_TRIMMED_SENTENCE_PATTERN = r"(?=[^.!?])\s*+([^.!?]*+[.!?]++|[^.!?]*\S|)"


def _extract_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return is_true(as_column(text).rlike(r"\S"))


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether the text contains only ASCII characters; false for null."""
    return is_true((F.length(text) == F.octet_length(text)) & F.is_valid_utf8(text))


def words(text: ColumnOrName) -> Column:
    """Split the text on whitespace, preserving case and punctuation."""
    return _extract_matches(text, WORD_PATTERN)


def spaced_tokens(text: ColumnOrName) -> Column:
    """Return the ``token_runs`` as one string, with at least one space before and after each token.

    This is cheaper than building the array.
    """
    return F.concat(
        F.lit(" "),
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _SEPARATOR, " "),
        F.lit(" "),
    )


def token_runs(text: ColumnOrName) -> Column:
    """Return the lowercase alphanumeric tokens, including duplicates; empty for null."""
    return _extract_matches(F.lower(text), TOKEN_PATTERN)


def tokens(text: ColumnOrName) -> Column:
    """Return the distinct lowercase alphanumeric tokens; empty for null."""
    return F.array_distinct(token_runs(text))


def sentences(text: ColumnOrName) -> Column:
    """Split the text into trimmed, non-empty sentences, keeping terminal punctuation; empty for null."""
    return F.array_remove(_extract_matches(text, _TRIMMED_SENTENCE_PATTERN, 1), "")


def intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the distinct elements that two arrays have in common."""
    return F.array_size(F.array_intersect(left, right))


def token_overlap(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of ``shared`` tokens in two texts and the ``total`` of their distinct token counts.

    These represent F1 as the exact fraction ``2 * shared / total``.
    """
    return let(
        F.struct(tokens(left).alias("left"), tokens(right).alias("right")),
        lambda pair: F.struct(
            intersection_size(pair["left"], pair["right"])
            .cast("bigint")
            .alias("shared"),
            (F.size(pair["left"]) + F.size(pair["right"]))
            .cast("bigint")
            .alias("total"),
        ),
    )


def token_f1(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the F1 score of two texts' token sets, or 0 if either has no tokens."""
    return set_f1(tokens(left), tokens(right))


def set_f1(left: Column, right: Column) -> Column:
    """Compute the F1 score of two arrays of distinct elements, or 0 if either is empty.

    Pass the shorter array as ``left`` for better performance.
    """

    def compute_f1(pair: Column) -> Column:
        total = F.size(pair["left"]) + F.size(pair["right"])
        return (
            2
            * intersection_size(pair["right"], pair["left"])
            / F.greatest(total, F.lit(1))
        )

    return let(F.struct(left.alias("left"), right.alias("right")), compute_f1)


def question_key(question: ColumnOrName) -> Column:
    """Normalize a question for matching by lowercasing, trimming and collapsing whitespace; null if blank."""
    normalized = F.trim(F.regexp_replace(F.lower(question), r"\s+", " "))
    return let(normalized, lambda key: F.when(key != "", key))
