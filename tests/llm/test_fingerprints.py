"""Tests that fingerprint similarity tracks edit distance and that banding finds edited copies. All typos are synthetic."""

import random
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from askloom.llm.fingerprints import (
    EditDistance,
    EditEmbedding,
    compare_fingerprints,
    compare_texts,
    group_by_edit_distance,
    fingerprint_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_concatenations,
    random_sentence,
)
from tests.support import create_df


def add_random_typos(text, n_typos, seed):
    rng = random.Random(seed)
    for _ in range(n_typos):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "#"), (1, "#")]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def test_fingerprint_is_independent_of_batch():
    texts = [random_sentence(n, n * 3) for n in range(40)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    texts += [random_sentence(n, 10_000) for n in range(14)]
    batched = EditEmbedding().embed(pa.array(texts)).to_strings().to_pylist()
    assert batched == [
        EditEmbedding().embed(pa.array([text])).to_strings()[0].as_py()
        for text in texts
    ]
    assert len(set(batched)) == len(set(texts))


def test_similarity_decreases_with_edit_count():
    texts = [random_sentence(n, 300) for n in range(40)]
    original_fingerprints = EditEmbedding().embed(pa.array(texts))
    edited_batches = (
        [add_random_typos(text, n_typos, n) for n, text in enumerate(texts)]
        for n_typos in (0, 1, 10, 100, 1_000)
    )
    similarities = [
        original_fingerprints.likeness(EditEmbedding().embed(pa.array(batch))).mean()
        for batch in edited_batches
    ]
    assert similarities[0] == 1 and similarities[1] > 0.9 and similarities[-1] < 0.2
    assert all(previous > current for previous, current in pairwise(similarities))


def test_verification_matches_levenshtein_distance():
    texts = [text + "b" * 3 for text in random_concatenations("ab", 600, 9)]
    query = "SELECT levenshtein(unnest($left), unnest($right))"
    distances = np.ravel(
        duckdb.execute(query, {"left": texts[:-1], "right": texts[1:]}).fetchall()
    )
    for limit in range(4):
        assert [
            EditDistance(limit, 100).within(*pair) for pair in pairwise(texts)
        ] == list(distances <= limit)


def test_groups_edited_copies_only_within_distance_threshold(spark):
    originals = [random_sentence(n, 100 + 2 * n) for n in range(100)]
    copies = [add_random_typos(text, 1 + n % 10, n) for n, text in enumerate(originals)]
    n_replaced = [len(text) // 50 + 1 for text in originals]
    over_threshold = [
        text[:-n] + "%" * n for text, n in zip(originals, n_replaced, strict=True)
    ]
    grouped_df = group_by_edit_distance(
        create_documents_df(spark, originals + copies + over_threshold)
    )
    components = [row["component_id"] for row in collect_sorted_by_id(grouped_df)]
    assert components[:100] == list(range(100)) and components[200:] == list(
        range(200, 300)
    )
    assert sum(component == n for n, component in enumerate(components[100:200])) >= 97


def add_evenly_spaced_typos(text, n_typos, replacement):
    positions = set(np.linspace(0, len(text) - 1, n_typos).astype(int))
    return "".join(
        replacement if position in positions else character
        for position, character in enumerate(text)
    )


def test_edit_threshold_scales_with_text_length(spark):
    text = random_sentence(1, 4_000)[:20_000]
    variants = [
        add_evenly_spaced_typos(text, n_typos, "#") for n_typos in (11, 400, 401)
    ] + [text + "#" * n for n in (400, 401)]
    pairs_df = create_df(
        spark,
        "doc_id int, text string, other string",
        [(n, text, variant) for n, variant in enumerate(variants)],
    )
    near_copy_flags = [
        row["comparisons"]["other"]["is_near_copy"]
        for row in collect_sorted_by_id(compare_texts(pairs_df, "other"))
    ]
    assert near_copy_flags == [True, True, False, True, False]


def test_groups_long_copies_at_edit_threshold(spark):
    originals = [random_sentence(n, 100 + 150 * n) for n in range(20)] + [
        "again and again " * 500
    ]
    copies = [
        (
            add_evenly_spaced_typos(text, len(text) // 51, "")
            if n % 2
            else add_evenly_spaced_typos(text, len(text) // 50, "#")
        )
        for n, text in enumerate(originals)
    ]
    rows = collect_sorted_by_id(
        group_by_edit_distance(create_documents_df(spark, originals + copies))
    )
    assert [row["component_id"] for row in rows] == list(range(len(originals))) * 2


def test_groups_identical_edge_case_texts_unless_null_or_empty(spark):
    rows = collect_sorted_by_id(
        group_by_edit_distance(create_documents_df(spark, EDGE_CASE_TEXTS * 2))
    )
    assert [row["kept"] for row in rows] == [True] * len(EDGE_CASE_TEXTS) + [
        not text for text in EDGE_CASE_TEXTS
    ]


def test_stored_fingerprint_comparison_matches_text_comparison(spark):
    text = random_sentence(1, 500)
    variants = [
        text,
        "x" + text,
        text[:2_000] + random_sentence(2, 250),
        text[:1_000],
        random_sentence(3, 500),
        None,
    ]
    pairs_df = create_df(
        spark,
        "doc_id int, text string, other string",
        [(n, text, variant) for n, variant in enumerate(variants)],
    )
    compared_df = compare_texts(pairs_df, "other")
    results = [row["comparisons"]["other"] for row in collect_sorted_by_id(compared_df)]
    assert [result["is_near_copy"] for result in results] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    similarities = [result["likeness"] for result in results]
    assert similarities == sorted(similarities, reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)

    stored_df = fingerprint_texts(
        compared_df.selectExpr("doc_id", "fingerprint AS own", "other AS text")
    )
    assert [
        row["likeness"]
        for row in collect_sorted_by_id(
            compare_fingerprints(stored_df, "own", "fingerprint")
        )
    ] == similarities
    null_fingerprint_df = compare_fingerprints(
        stored_df.withColumn("own", F.lit(None).cast("string")), "own", "fingerprint"
    )
    assert {row["likeness"] for row in collect_sorted_by_id(null_fingerprint_df)} == {
        None
    }
