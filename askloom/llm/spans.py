"""Column expressions for text spans: structs with a ``kind``, a ``start`` and an exclusive ``end``.

Offsets are zero-based and measured in code points. Runtime is near-linear regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import let

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# The UTF-32 decoder strips one leading byte order mark, so one is prepended to preserve any in the text itself.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative numbers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def find_spans(
    text: Column, kind: str, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """Return spans for the leftmost non-overlapping matches of a pattern, dropping those that fail ``accept``."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(offset_deltas, lambda a, b: a + b)

        def to_span(match: Column, end: Column) -> Column:
            fields = (
                F.lit(kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            )
            return F.when(accept(match), F.struct(*fields))

        return F.when(
            F.exists(matches, accept),
            F.array_compact(F.zip_with(matches, ends, to_span)),
        ).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def with_substring_lookup(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that extracts ``[start, end)`` from the text without scanning from its start."""

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(substring)

    return let(F.encode(text, "UTF-32"), apply_body)


def placeholder(kind: Column) -> Column:
    """Return the placeholder for a redacted span, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def redact(
    text: Column,
    spans: Column,
    substitute: Callable[[Column, Column], Column] = lambda kind, _: placeholder(kind),
) -> Column:
    """Replace each span with ``substitute(kind, span_text)``. A text without spans is unchanged.

    Overlapping spans are merged and use the replacement of the earliest span, with ties going to the longest.
    """
    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], (-span["end"]).alias("back"), span.alias("span")
        ),
    )

    def replace_spans(
        sorted_spans: Column,
        max_ends: Column,
        substring: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            replacement = substitute(
                span["kind"], substring(span["start"], span["end"])
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(substring(prev_end, span["start"]), replacement),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            substring(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: with_substring_lookup(
                text, lambda substring: replace_spans(sorted_spans, max_ends, substring)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans)["span"], redact_sorted)
    ).otherwise(text)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving span order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )
