"""Tests that MinHash near-duplicate groups match a brute-force all-pairs comparison."""

import random

import pytest

from askloom.llm.components import connected_components
from askloom.llm.jobs import group_near_duplicates
from askloom.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from askloom.llm.minhash import (
    ShingleSimilarity,
    TensoredBanding,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    random_sentence,
    brute_force_components,
)
from tests.support import assert_matches_sql, create_df, to_sorted_tuples


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_rows(texts, min_jaccard_percent):
    shingle_sets = list(map(shingles, texts))

    def is_near_duplicate(i, j):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return n_shared and 100 * n_shared >= min_jaccard_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )

    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(
            brute_force_components(len(shingle_sets), is_near_duplicate)
        )
    ]


def make_text_variants(seed, n_variants, max_replacements):
    """Return variants of one text with varying numbers of words replaced, so that only some are near duplicates."""
    rng, variants = random.Random(seed), []
    for _ in range(n_variants):
        words = random_words(seed, 150)
        for _ in range(rng.randint(1, max_replacements)):
            words[rng.randrange(150)] = rng.choice(["x", "y"])
        variants.append(" ".join(words))
    return variants


def test_sample_groups_match_all_pairs_sql(spark, sample_dir):
    assert_matches_sql(
        group_near_duplicates(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )


def test_handles_transitive_chains_threshold_boundaries_and_edge_cases(spark):
    chain = [
        " ".join(random_words(1, 400)[start : start + 100])
        for start in random.Random(1).sample(range(0, 300, 10), 30)
    ]
    boundary_texts = [
        " ".join(random_words(seed, 104)[:length])
        for seed, length in [(2, 104), (2, 84), (3, 104), (3, 83)]
    ]
    texts = [
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " WORD\n",
        "é b",
        "É b",
        "a b c d",
        "a b c d e",
    ]
    assert to_sorted_tuples(
        near_duplicate_groups(create_documents_df(spark, texts))
    ) == expected_rows(texts, 80)


@pytest.mark.parametrize("limits", [{}, {"broadcastKeys": 0, "rowsPerSalt": 40}])
def test_cluster_spanning_many_blocks_matches_brute_force(spark, set_limits, limits):
    set_limits(**limits)
    texts = make_text_variants(4, 250, 6) + [random_sentence(5)] * 120
    assert to_sorted_tuples(
        near_duplicate_groups(create_documents_df(spark, texts), block_weight=2_000)
    ) == expected_rows(texts, 80)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = random_sentence(1)
    b = random_sentence(2)
    c = random_sentence(3)
    expected = [
        (None, c, "s"),
        (1, a, "r"),
        (1, b, "s"),
        (5, None, "s"),
        (6, None, "s"),
    ]
    duplicates = [
        (1, a, "s"),
        (1, a, "r"),
        (2, a + " more", "s"),
        (None, b, "s"),
        (1, b, "t"),
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string, identity string", duplicates + expected
    )
    assert sorted(to_sorted_tuples(drop_near_duplicates(docs_df)), key=str) == sorted(
        expected, key=str
    )


def test_tensored_banding_requires_few_minhashes():
    banding = TensoredBanding(ShingleSimilarity(percent=85))
    assert (
        banding.n_halves == 24
        and TensoredBanding(ShingleSimilarity(percent=100)).n_halves == 2
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
    ]
    components_df = connected_components(
        create_df(spark, "node bigint, other bigint", edges)
    )
    roots = dict(components_df.collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
