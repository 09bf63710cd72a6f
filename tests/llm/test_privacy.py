"""Tests for PII detection and redaction, checked against reference regexes. All names and numbers are synthetic."""

import math
import re

import pytest

from askloom.llm.jobs import find_personal_data
from askloom.llm.privacy import DisclosurePolicy, find_private_spans, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_concatenations,
    sha256,
    format_spans,
    write_corpus,
)
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in match if digit.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    candidates = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def test_entities_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.cd",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀",
        "﻿",
        "+",
        "0",
        "256",
        "10.0.0.1",
        "00000000000",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (702) 555-0742",
        "99999999999.1.1.1",
    ]
    texts = random_concatenations(fragments, 1_500)
    rows = collect_sorted_by_id(
        find_personal_data(spark, write_corpus(tmp_path, enumerate(texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = reference_spans(text)
        assert row["spans"].startswith(format_spans(expected)) and row[
            "base_sha256"
        ] == sha256(format_spans(expected)), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            [s[0] for s in expected].count(k) for k in REFERENCE_DETECTORS
        ]


def test_handles_overlapping_spans_many_matches_and_clean_texts(spark):
    expected_by_input = {
        "﻿😀 call +4222222222222 now﻿": "﻿😀 call [PHONE] now﻿",
        "10.0.0.1@host.example.": "[EMAIL].",
        "é 10.0.0.1," * 20_000: "é [IP]," * 20_000,
    }
    rows = collect_sorted_by_id(
        sanitise(
            create_documents_df(spark, [*expected_by_input, *EDGE_CASE_TEXTS]),
            DisclosurePolicy(max_disclosure=1),
        )
    )
    assert [row["text"] for row in rows] == [
        *expected_by_input.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_large_address_book_avoids_quadratic_runtime(spark):
    address_book = "".join(f"name{n} u{n}@example.com\n" for n in range(20_000))
    assert (
        collect_sorted_by_id(
            sanitise(create_documents_df(spark, [address_book] + ["name"] * 9))
        )[0]["text"]
        == "na* [EMAIL]\n" * 20_000
    )


@pytest.fixture
def letters(spark):
    """Documents in which two surnames occur only with one email address. Only the second has a common prefix."""
    texts_with_pii = [
        f"Dear Øystad, write to Marlow at ann@example.com by day {n}. Yours, MARLOW"
        for n in range(3)
    ]
    return create_documents_df(
        spark,
        texts_with_pii
        + [f"dear man, write to us at noon by day {n % 3}, yours" for n in range(60)],
    )


def test_identifying_terms_are_generalised_or_removed(letters):
    rows = collect_sorted_by_id(sanitise(letters))
    assert (
        rows[0]["text"]
        == "Dear [REMOVED], write to ma* at [EMAIL] by day 0. Yours, ma*"
    )
    assert rows[3:] == collect_sorted_by_id(letters)[3:]


@pytest.mark.parametrize(("margin", "n_spans"), [(-0.01, 2), (0.01, 1)])
def test_threshold_applies_to_pointwise_mutual_information(spark, margin, n_spans):
    texts = [
        "a Quill 10.0.0.1",
        "b Quill 10.0.0.1",
        "c 10.0.0.1",
        "quill",
        "quill pen",
    ] + ["a b c"] * 34
    disclosure = math.log((2 / 40) / (3 / 40 * 4 / 40)) / math.log(40 / 3)
    rows = collect_sorted_by_id(
        find_private_spans(
            create_documents_df(spark, texts),
            DisclosurePolicy(max_disclosure=disclosure + margin),
        )
    )
    assert [len(row["spans"]) for row in rows[:5]] == [n_spans, n_spans, 1, 0, 0]


@pytest.mark.parametrize(("min_texts", "name"), [(1, "ma*"), (2, "Marlow")])
def test_duplicate_texts_count_once_towards_min_texts(spark, min_texts, name):
    docs_df = create_documents_df(
        spark, ["Marlow has ann@example.com"] * 5 + ["a man has a hat"] * 30
    )
    assert (
        collect_sorted_by_id(sanitise(docs_df, DisclosurePolicy(min_texts=min_texts)))[
            0
        ]["text"]
        == f"{name} has [EMAIL]"
    )


def test_terms_are_scored_regardless_of_distance_to_entity(spark):
    gaps = [" ", " many" * 500 + " "]
    docs_df = create_documents_df(
        spark,
        [f"marsh{gap}maple 10.0.0.1 mango{gap}march" for gap in gaps] + ["many"] * 30,
    )
    assert [row["text"] for row in collect_sorted_by_id(sanitise(docs_df))[:2]] == [
        f"ma*{gap}ma* [IP] ma*{gap}ma*" for gap in gaps
    ]


def test_distant_mentions_count_towards_disclosure(spark):
    gaps = [" many" * n for n in (0, 1, 2, 3, 4, 5, 50, 60, 70, 80)]
    docs_df = create_documents_df(
        spark, [f"Marlow{gap} ann@example.com" for gap in gaps] + ["many"] * 90
    )
    assert [row["text"] for row in collect_sorted_by_id(sanitise(docs_df))[:10]] == [
        f"ma*{gap} [EMAIL]" for gap in gaps
    ]


@pytest.mark.parametrize(
    ("min_texts", "limits"), [(1, {}), (2, {"entitiesPerSalt": 1})]
)
def test_flagged_terms_match_brute_force_cooccurrence_counts(
    spark, set_limits, min_texts, limits
):
    fragments = (
        [f"w{n} " for n in range(90)]
        + [f"w{n}@example.com " for n in range(12)]
        + ["and " * 20] * 20
    )
    texts = random_concatenations([*fragments, "10.0.0.1 twin 10.0.0.2 "], 70, 8)
    texts += texts[:9]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    entities = [
        {text[start:end] for _, start, end in reference_spans(text)} for text in texts
    ]

    def discloses_entity(term, entity):
        texts_with_both = [
            text
            for n, text in enumerate(texts)
            if term in terms[n] and entity in entities[n]
        ]
        inverse_entity_frequency = (len(texts) + 1) / sum(
            entity in doc_entities for doc_entities in entities
        )
        p_entity_given_term = len(texts_with_both) / sum(
            term in doc_terms for doc_terms in terms
        )
        return (
            len(set(texts_with_both)) >= min_texts
            and 1 + math.log(p_entity_given_term, inverse_entity_frequency) > 0.95
        )

    set_limits(**limits)
    rows = collect_sorted_by_id(
        find_private_spans(
            create_documents_df(spark, texts), DisclosurePolicy(min_texts=min_texts)
        )
    )
    flagged_offsets = [
        sorted(
            span["start"]
            for span in row["spans"]
            if span["kind"] not in REFERENCE_DETECTORS
        )
        for row in rows
    ]
    words = [re.finditer(r"(?<!\S)\w+(?!\S)", text) for text in texts]
    assert any(flagged_offsets) and flagged_offsets == [
        [
            word.start()
            for word in words[n]
            if any(discloses_entity(word[0], entity) for entity in doc_entities)
        ]
        for n, doc_entities in enumerate(entities)
    ]


def test_salted_joins_match_unsalted_and_use_no_python_udfs(
    letters, set_limits, capsys
):
    expected = collect_sorted_by_id(sanitise(letters))
    set_limits(broadcastKeys=0, rowsPerSalt=2)
    salted_df = sanitise(letters)
    assert collect_sorted_by_id(salted_df) == expected
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(salted_df, capsys))
