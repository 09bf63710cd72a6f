"""Tests that cone pruning computes fewer scores without changing the top-k results. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from askloom.operators import matrices
from askloom.operators.cones import ConeIndex
from askloom.plans import streams, streams_sql
from tests.support import assert_matches_sql, at, to_sorted_tuples, write_tables
from tests.test_search_scale import (
    brute_force_top_k,
    search_top_k,
    measure_peak_memory,
    create_vector_table,
)


def make_clustered_vectors(n_queries, n_entries, length=32, spread=0.5):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((30, length), np.float32)
    n_vectors = n_queries + n_entries
    vectors = centroids[
        rng.integers(30, size=n_vectors)
    ] + spread * rng.standard_normal((n_vectors, length), np.float32)
    return np.split(vectors, [n_queries])


def test_pruning_skips_most_pairs_and_scales_sublinearly(monkeypatch):
    query_vectors, index_vectors = make_clustered_vectors(2_500, 60_000)
    score_counts = []
    original_scores = ConeIndex._scores

    def count_scores(cone_index, queries, mask):
        for block in original_scores(cone_index, queries, mask):
            score_counts[-1] += block[-1].size
            yield block

    monkeypatch.setattr(ConeIndex, "_scores", count_scores)
    monkeypatch.delattr(matrices._TopKAccumulator, "_contenders")
    for entries in (index_vectors[:6_000], index_vectors):
        score_counts.append(0)
        assert search_top_k(query_vectors, entries, 5)[::50] == brute_force_top_k(
            query_vectors[::50], entries, 5
        )
    assert score_counts[1] < min(
        len(query_vectors) * len(index_vectors) / 5, 7 * score_counts[0]
    )


@pytest.mark.parametrize("k", [1, 5, 20, 100])
@pytest.mark.parametrize(
    "length, spread", [(1, 1), (2, 0.001), (3, 0.3), (32, 0.5), (32, 50)]
)
def test_pruning_is_exact_with_ties_duplicates_and_extreme_norms(k, length, spread):
    query_vectors, index_vectors = make_clustered_vectors(2_100, 12_000, length, spread)
    index_vectors[::5], index_vectors[1::50], index_vectors[2::50] = (
        query_vectors[0],
        1e30 * index_vectors[1::50],
        1e-30 * index_vectors[2::50],
    )
    query_vectors[10::30] *= -1
    assert search_top_k(query_vectors, index_vectors, k)[::10] == brute_force_top_k(
        query_vectors[::10], index_vectors, k
    )


def test_pruning_matches_full_scan_with_invalid_vectors_and_duplicate_keys(monkeypatch):
    query_vectors, index_vectors = make_clustered_vectors(2_400, 9_000)
    query_vectors[:32], index_vectors[3_000:5_000] = (
        np.eye(32),
        index_vectors[3_000:5_000].round(),
    )
    for vectors in (query_vectors, index_vectors):
        vectors[40::100], vectors[41::100, 0], vectors[42::100, 1] = 0, np.nan, np.inf
    keys = pa.array(
        [None if n % 11 == 0 else n // 2 for n in range(len(index_vectors))]
    )
    queries = create_vector_table(query_vectors, "query_id", k=3)
    entries = create_vector_table(index_vectors, "part").set_column(0, "part", keys)

    def run_search():
        return to_sorted_tuples(
            pa.Table.from_batches(
                matrices.find_top_k_matches(
                    queries, entries.to_batches(1_000), ["part"]
                )
            )
        )

    hits_with_pruning = run_search()
    monkeypatch.setattr(matrices, "MAX_HITS_BY_CONES", 0)
    assert hits_with_pruning == run_search()


def test_peak_memory_is_independent_of_index_size():
    query_vectors, index_vectors = make_clustered_vectors(2_500, 300_000)

    def measure_search_memory(entries):
        queries = create_vector_table(query_vectors, "query_id", k=5)
        batches = create_vector_table(entries, "part").to_batches(4_096)
        return measure_peak_memory(
            lambda: sum(
                map(len, matrices.find_top_k_matches(queries, batches, ["part"]))
            )
        )[1]

    assert measure_search_memory(index_vectors) < 1.2 * measure_search_memory(
        index_vectors[:70_000]
    )


def test_high_volume_stream_logs_exact_hits_with_edge_case_vectors(spark, tmp_path):
    query_vectors, index_vectors = (
        vectors.tolist() for vectors in make_clustered_vectors(2_200, 6_000, length=8)
    )
    edge_case_vectors = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, 2.0]]
    searches = [
        (n, at(), None, None if n % 100 else n // 100, "m", vector)
        for n, vector in enumerate(query_vectors + edge_case_vectors)
    ]
    entries = [
        (n, None, None, "m", vector)
        for n, vector in enumerate(
            index_vectors + edge_case_vectors + index_vectors[:50]
        )
    ]
    data_dir = write_tables(tmp_path, search_requests=searches, index_entries=entries)
    assert_matches_sql(
        streams.stream_vector_search(spark, data_dir), streams_sql.SEARCH_LOG, data_dir
    )
