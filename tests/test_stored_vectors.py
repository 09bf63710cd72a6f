"""Tests for the shuffle behavior of large searches over stored vectors. All vectors are synthetic."""

import numpy as np
import pytest

from askloom.operators import matrices, neighbors
from askloom.operators.retrieval import build_search_queries, vector_search
from tests.support import create_df, to_sorted_tuples
from tests.test_search_scale import get_shuffle_write_bytes

SEARCH_SCHEMA = (
    "search_id bigint, num_results int, model_id string, query_vector array<float>"
)
INDEX_SCHEMA = "unique_chunk_index bigint, model_id string, embedding array<float>"
KEY_COLUMNS = ["unique_chunk_index"]


def random_vectors(n_vectors, dimension):
    return (
        np.random.default_rng(6)
        .standard_normal((n_vectors, dimension), np.float32)
        .tolist()
    )


def test_heavily_duplicated_vectors_are_pruned_without_shuffling_rest_of_index(
    spark, set_limits, monkeypatch
):
    vectors = random_vectors(4_000, 64)
    searches = create_df(
        spark,
        SEARCH_SCHEMA,
        [(n, 3, "m", vector) for n, vector in enumerate(vectors[:20])],
    )
    index = create_df(
        spark,
        INDEX_SCHEMA,
        [(-n, "m", vector) for n, vector in enumerate(vectors + vectors[:1] * 1_000)],
    )
    expected = to_sorted_tuples(vector_search(searches, index))
    captured_dfs = []
    original_fn = neighbors._entry_stretches

    def spy(entries, max_k):
        captured_dfs.append(original_fn(entries, max_k))
        return captured_dfs[-1]

    monkeypatch.setattr(neighbors, "_entry_stretches", spy)
    set_limits(broadcastNumbers=0)
    bytes_before = get_shuffle_write_bytes(spark)
    assert to_sorted_tuples(vector_search(searches, index)) == expected
    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * 64 * len(vectors) / 4
    assert (
        sum(len(matrices.unpack(block)) for block in captured_dfs[0].toArrow()["held"])
        == len(vectors) + 2
    )


@pytest.mark.parametrize(
    "broadcast_keys, most_hits", [(1_000, 4), (0, 4), (1_000, 2_000)]
)
def test_edge_case_results_match_pruning_entire_index(
    spark, set_limits, broadcast_keys, most_hits
):
    edge_case_vectors = [
        None,
        [],
        [0.0] * 3,
        [float("nan"), 1.0, 1.0],
        [None, 1.0, 1.0],
        [1.0, 2.0],
        [1.0, -0.0, 3.0],
    ]
    vectors = list(enumerate(random_vectors(30, 3) + edge_case_vectors))
    search_rows = [
        (n, (None, 0, 1, most_hits, 2)[n % 5], "m", vector) for n, vector in vectors
    ]
    index_rows = [(n, model, vector) for n, vector in vectors for model in ("m", None)]
    duplicate_rows = [
        (100 + n, "m", vector)
        for n, vector in enumerate([vectors[0][1], *edge_case_vectors] * 9)
    ]
    searches = create_df(
        spark,
        SEARCH_SCHEMA,
        search_rows + search_rows[:4] + [(None, 2, None, [1.0, 0.5, 0.0])],
    )
    index = create_df(
        spark,
        INDEX_SCHEMA,
        index_rows + index_rows[:6] + duplicate_rows + [(None, "m", vectors[0][1])],
    )
    set_limits(broadcastNumbers=0, broadcastKeys=broadcast_keys)
    expected = neighbors.nearest_neighbors(
        build_search_queries(searches),
        neighbors.as_entries(index, KEY_COLUMNS),
        KEY_COLUMNS,
    )
    assert to_sorted_tuples(vector_search(searches, index)) == to_sorted_tuples(
        expected
    )
    assert vector_search(searches, create_df(spark, INDEX_SCHEMA, [])).isEmpty()
