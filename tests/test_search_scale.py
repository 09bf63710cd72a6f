"""Tests for the shuffle, memory and compute cost of search. All vectors and texts are synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from askloom.functions.text import tokens
from askloom.models import embedders
from askloom.models.embedders import HashEmbedder, hash_tokens
from askloom.operators import matrices, neighbors, retrieval, term_bits, term_sums
from askloom.operators.approximate import (
    build_cell_index,
    compute_recall_curve,
    search_cells,
)
from askloom.operators.index import embed_text
from askloom.operators.neighbors import Queries, nearest_neighbors
from askloom.operators.term_sums import QueryTerms
from tests.support import (
    create_arrow_table,
    create_df,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.test_search import (
    ENTRY_SCHEMA,
    KEY_COLUMNS,
    QUERY_SCHEMA,
    brute_force_search,
)


def random_rows(n_queries, n_entries, length=32, k=5):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(n_queries + n_entries, length))
        .astype(np.float32)
        .tolist()
    )
    queries = [(n, "m", vector, k) for n, vector in enumerate(vectors[:n_queries])]
    return queries, [
        ("p", n, "m", vector) for n, vector in enumerate(vectors[n_queries:])
    ]


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_query_is_not_shuffled_once_per_probed_cell(spark, set_limits):
    queries, entries = random_rows(2_000, 2_500)
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
    entries_df = create_df(spark, ENTRY_SCHEMA, entries)
    index = build_cell_index(entries_df, KEY_COLUMNS).with_effort(10**6)
    exact_hits = to_sorted_tuples(nearest_neighbors(query_set, entries_df, KEY_COLUMNS))
    set_limits(broadcastNumbers=0)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    vector_bytes = 4 * 32 * (len(queries) + len(entries))
    assert to_sorted_tuples(search_cells(query_set, index)) == exact_hits
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 3 * vector_bytes


def test_merges_hits_across_index_shards(spark, set_limits):
    set_limits(broadcastNumbers=0, numbersPerBlock=300)
    queries, entries = random_rows(6, 4_000)
    hits_df = nearest_neighbors(
        Queries.of(create_df(spark, QUERY_SCHEMA, queries)),
        create_df(spark, ENTRY_SCHEMA, entries),
        KEY_COLUMNS,
    )
    assert to_sorted_tuples(hits_df) == brute_force_search(queries, entries)


def test_queries_are_not_broadcast_when_hits_exceed_size_limit(
    spark, set_limits, monkeypatch
):
    set_limits(broadcastNumbers=20_000)
    queries, entries = random_rows(50, 300, length=4, k=200)
    monkeypatch.delattr(neighbors, "nearest_in_place")
    hits_df = nearest_neighbors(
        Queries.of(create_df(spark, QUERY_SCHEMA, queries)),
        create_df(spark, ENTRY_SCHEMA, entries),
        KEY_COLUMNS,
    )
    assert to_sorted_tuples(hits_df) == brute_force_search(queries, entries)


def make_count_vector_rows(max_count):
    """Return sparse signed queries and entries with counts up to ``max_count``. Some entries match a query's signs."""
    rng = np.random.default_rng(5)
    query_vectors = rng.integers(-2, 3, (40, 64)) * (rng.random((40, 64)) < 0.1)
    entry_vectors = rng.integers(-max_count, max_count + 1, (2_500, 64)) * (
        rng.random((2_500, 64)) < 0.3
    )
    entry_vectors[-40:] = np.sign(query_vectors) * max_count
    queries = [
        (n, "m", vector, (1, 5, 30)[n % 3])
        for n, vector in enumerate(query_vectors.astype(float).tolist())
    ]
    return queries, [
        ("p", -n, "m", vector)
        for n, vector in enumerate(entry_vectors.astype(float).tolist())
    ]


def assert_best_matches_are_exact(queries, entries):
    entry_batches = create_arrow_table(ENTRY_SCHEMA, entries).to_batches(1_200)
    match_batches = matrices.find_top_k_matches(
        create_arrow_table(QUERY_SCHEMA, queries), entry_batches, KEY_COLUMNS
    )
    hits = [
        (row["query_id"], row["part"], row["score"])
        for batch in match_batches
        for row in batch.to_pylist()
    ]
    assert sorted(hits) == sorted(
        (hit[0], *hit[3:]) for hit in brute_force_search(queries, entries)
    )


@pytest.mark.parametrize("largest", [1, 3, 127])
def test_sparse_count_queries_are_exact_without_matrix_multiplication(
    spark, monkeypatch, largest
):
    monkeypatch.delattr(matrices._TopKAccumulator, "_contenders")
    assert_best_matches_are_exact(*make_count_vector_rows(largest))


def test_count_vectors_can_be_mixed_with_fractional_large_and_dense_vectors(spark):
    queries, entries = make_count_vector_rows(3)
    edge_cases = [
        [0.5] + [0.0] * 63,
        [257.0, 1.0] + [0.0] * 62,
        [-128.0] + [0.0] * 63,
        [1.0] * 64,
    ]
    queries += [(100 + n, "m", vector, 5) for n, vector in enumerate(edge_cases)] + [
        (200, "m", queries[0][2], 2_400)
    ]
    assert_best_matches_are_exact(
        queries,
        entries + [("q", n, "m", vector) for n, vector in enumerate(edge_cases, 1)],
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hash_tokens_peak_memory_is_under_twice_output_size():
    token_lists = pa.array(
        [
            [f"w{(n + position) % 500}" for position in range(n % 200)]
            for n in range(10_000)
        ]
    )
    matrix, peak_bytes = measure_peak_memory(lambda: hash_tokens(token_lists, 256))
    assert peak_bytes < 2 * matrix.nbytes
    for n in (0, 511, 512, 9_999):
        assert (
            matrix[n].tolist() == hash_tokens(token_lists[n : n + 1], 256)[0].tolist()
        )


def test_terms_shared_by_many_queries_are_summed_once(spark):
    queries, entries = make_count_vector_rows(3)
    queries = [
        (n, space, [1.0, -1.0, 1.0, 1.0] + vector[4:], 5)
        for n, space, vector, _ in queries
    ]
    terms = QueryTerms(np.array([query[2] for query in queries], dtype=np.float32))
    assert terms.n_terms.tolist() == [sum(map(abs, query[2])) - 3 for query in queries]
    assert_best_matches_are_exact(queries, entries)


def create_vector_table(matrix, id_col, **constants):
    vectors = pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
    constant_columns = {
        name: [value] * len(matrix) for name, value in constants.items()
    }
    return pa.table(
        {
            id_col: np.arange(len(matrix)),
            "space": ["m"] * len(matrix),
            "vector": vectors,
            **constant_columns,
        }
    )


@pytest.mark.parametrize("n_entries", [1_000, 10_000])
def test_search_task_does_not_copy_query_matrix_at_any_index_size(n_entries):
    query_vectors, entry_vectors = np.split(
        np.random.default_rng(3).standard_normal((20_000 + n_entries, 512), np.float32),
        [20_000],
    )
    accumulator = matrices._TopKAccumulator(
        matrices.VectorBlock(create_vector_table(query_vectors, "query_id", k=1)),
        1,
        ["part"],
    )
    blocks = [
        matrices.VectorBlock(pa.table(batch))
        for batch in create_vector_table(entry_vectors, "part").to_batches(1_000)
    ]

    def run_search():
        for block in blocks:
            accumulator.consider(
                accumulator.visitors(None), block, np.zeros(len(block))
            )
        return sum(map(len, accumulator.matches()))

    n_hits, peak_bytes = measure_peak_memory(run_search)
    assert n_hits == len(query_vectors)
    assert peak_bytes < query_vectors.nbytes / 2


def make_hashed_count_vectors(n_queries, n_entries, n_slots):
    """Return query and entry count vectors that simulate hashed texts of a few common phrases plus random words."""
    rng = np.random.default_rng(11)

    def random_word_counts(n_texts, n_words):
        counts = np.zeros((n_texts, n_slots), np.int8)
        for _ in range(n_words):
            signs = rng.choice(np.int8([-1, -1, 0, 1, 1]), n_texts)
            counts[np.arange(n_texts), rng.integers(n_slots, size=n_texts)] += signs
        return counts

    phrases = random_word_counts(12, 6)
    query_vectors = phrases[rng.integers(3, size=n_queries)] + random_word_counts(
        n_queries, 4
    )
    return query_vectors, phrases[
        rng.integers(12, size=n_entries)
    ] + random_word_counts(n_entries, 20)


def search_top_k(query_vectors, entry_vectors, k):
    entry_batches = create_vector_table(entry_vectors, "part").to_batches(500)
    match_batches = matrices.find_top_k_matches(
        create_vector_table(query_vectors, "query_id", k=k), entry_batches, ["part"]
    )
    return (
        pa.Table.from_batches(match_batches)["part"].to_numpy().reshape(-1, k).tolist()
    )


def brute_force_top_k(query_vectors, entry_vectors, k):
    query_vectors = query_vectors.astype(float)
    entry_vectors = entry_vectors.astype(float)
    similarities = (
        query_vectors
        @ entry_vectors.T
        / np.sqrt(
            np.outer(
                np.square(query_vectors).sum(axis=1),
                np.square(entry_vectors).sum(axis=1),
            )
        )
    )
    return np.argsort(-similarities.round(6), kind="stable")[:, :k].tolist()


def test_large_search_prunes_most_pairs_before_scoring(monkeypatch):
    query_vectors, entry_vectors = make_hashed_count_vectors(12_000, 200_000, 256)
    pair_counts = []
    original_add_up = term_sums._add_up

    def add_up_spy(by_term, steps):
        pair_counts.append(by_term.shape[1] * len(steps[0]))
        return original_add_up(by_term, steps)

    monkeypatch.setattr(term_sums, "_add_up", add_up_spy)
    assert search_top_k(query_vectors, entry_vectors, 5)[::400] == brute_force_top_k(
        query_vectors[::400], entry_vectors, 5
    )
    assert sum(pair_counts) < len(query_vectors) * len(entry_vectors) / 3


@pytest.mark.parametrize("k", [1, 5, 60])
def test_pruning_does_not_drop_or_duplicate_hits(monkeypatch, k):
    monkeypatch.setattr(term_sums, "PAIRS_PER_TILE", 0)
    monkeypatch.setattr(term_sums, "PAIRS_PER_PICK", 0)
    query_vectors, entry_vectors = make_hashed_count_vectors(1_200, 5_000, 64)
    # Cover entries that match on a single repeated term, dot products that overflow a byte, and duplicate vectors.
    entry_vectors[-128:] = np.vstack([9 * np.eye(64), -128 * np.eye(64)])
    entry_vectors[3_000:3_100], entry_vectors[4_000:4_100] = (
        np.sign(query_vectors[:100]) * 100,
        query_vectors[100],
    )
    assert search_top_k(query_vectors, entry_vectors, k) == brute_force_top_k(
        query_vectors, entry_vectors, k
    )


def test_count_vector_queries_need_fewer_index_scans(spark, set_limits):
    set_limits(broadcastNumbers=0, numbersPerBlock=10_000)
    query_vectors, entry_vectors = (
        counts.astype(float).tolist()
        for counts in make_hashed_count_vectors(88, 50, 256)
    )
    queries = [(n, "m", vector, 5) for n, vector in enumerate(query_vectors)]
    entries = [("p", n, "m", vector) for n, vector in enumerate(entry_vectors)]

    def count_query_blocks(fill_value):
        queries_df = create_df(
            spark, QUERY_SCHEMA, [*queries, (-1, "m", [fill_value] * 256, 5)]
        )
        return neighbors._build_query_blocks(
            Queries.of(queries_df)
        ).rdd.getNumPartitions()

    assert [
        count_query_blocks(fill_value)
        for fill_value in (-128.0, 0.5, 128.0, float("nan"))
    ] == [4, 12, 12, 12]
    hits_df = nearest_neighbors(
        Queries.of(create_df(spark, QUERY_SCHEMA, queries)),
        create_df(spark, ENTRY_SCHEMA, entries),
        KEY_COLUMNS,
    )
    assert to_sorted_tuples(hits_df) == brute_force_search(queries, entries)


def test_recall_curve_does_not_shuffle_cell_id_arrays(spark, capsys):
    queries, entries = random_rows(50, 400)
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
    entries_df = create_df(spark, ENTRY_SCHEMA, entries)
    index = build_cell_index(entries_df, KEY_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        curve_df = compute_recall_curve(query_set, index)
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", get_physical_plan(curve_df, capsys)
        )
        assert exchange_inputs and not any(
            "cell_ids" in columns for columns in exchange_inputs
        )
        assert to_sorted_tuples(curve_df)[-1][2:] == (1.0, 1.0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skips_candidate_selection_when_block_cannot_improve_top_k(monkeypatch):
    query_vectors, entry_vectors = np.split(
        np.random.default_rng(3).standard_normal((50_100, 16), np.float32), [100]
    )
    pair_counts = []
    original_contenders = matrices._TopKAccumulator._contenders

    def contenders_spy(accumulator, query_indices, entries):
        pair_counts.append(len(query_indices) * len(entries))
        return original_contenders(accumulator, query_indices, entries)

    monkeypatch.setattr(matrices._TopKAccumulator, "_contenders", contenders_spy)
    assert search_top_k(query_vectors, entry_vectors, 3) == brute_force_top_k(
        query_vectors, entry_vectors, 3
    )
    assert sum(pair_counts) < len(query_vectors) * len(entry_vectors) / 3


def test_large_search_scores_under_10_percent_of_pairs(monkeypatch):
    query_vectors, entry_vectors = make_hashed_count_vectors(3_000, 200_000, 256)
    pair_counts = []
    original_add_up = term_sums._add_up

    def add_up_spy(by_term, steps):
        pair_counts.append(by_term.shape[1] * len(steps[0]))
        return original_add_up(by_term, steps)

    monkeypatch.setattr(term_sums, "_add_up", add_up_spy)
    assert search_top_k(query_vectors, entry_vectors, 5)[::200] == brute_force_top_k(
        query_vectors[::200], entry_vectors, 5
    )
    assert sum(pair_counts) < len(query_vectors) * len(entry_vectors) / 10


@pytest.mark.parametrize("n_slots", [50, 700])
def test_bit_packed_counting_preserves_hits_from_repeated_terms(monkeypatch, n_slots):
    monkeypatch.setattr(term_sums, "PAIRS_PER_TILE", 0)
    monkeypatch.setattr(term_sums, "PAIRS_PER_PICK", 0)
    query_vectors, entry_vectors = make_hashed_count_vectors(900, 9_000, n_slots)
    rng = np.random.default_rng(2)
    query_vectors[:30, :8], query_vectors[30:90] = 1, 2 * query_vectors[30:90]
    entry_vectors[-1_800:] += np.tile(np.sign(query_vectors), (2, 1)) * rng.choice(
        np.int8([0, 0, 0, 1, 1, 2, 4]), (1_800, n_slots)
    )
    assert search_top_k(query_vectors, entry_vectors, 3) == brute_force_top_k(
        query_vectors, entry_vectors, 3
    )


def test_query_blocks_are_partitioned_by_sort_key(spark):
    rows = [(*query, "abcd"[query[0] % 4]) for query in random_rows(80, 0)[0]]
    blocks = neighbors._build_query_blocks(
        Queries.of(create_df(spark, f"{QUERY_SCHEMA}, sort_key string", rows))
    ).toArrow()
    key_groups_per_block = [
        {n % 4 for n in matrices.unpack(block)["query_id"].to_pylist()}
        for block in blocks["asked"]
    ]
    assert key_groups_per_block == [{0}, {1}, {2}, {3}]


@pytest.mark.parametrize("n_entries", [150_000, 450_000])
def test_count_vector_search_memory_is_bounded_at_any_index_size(n_entries):
    query_vectors, entry_vectors = make_hashed_count_vectors(1_000, n_entries, 256)
    queries = create_vector_table(query_vectors, "query_id", k=5)
    entries = create_vector_table(entry_vectors, "part").to_batches(4_096)
    n_hits, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, matrices.find_top_k_matches(queries, entries, ["part"])))
    )
    assert n_hits == 5 * len(query_vectors)
    assert peak_bytes < 4 * matrices.COUNT_BATCH_SIZE


def test_hash_tokens_ignores_duplicate_and_empty_tokens():
    raw_tokens = pa.array([["", "a", "b", "", "a", "зоте", ""], ["", ""], [], ["b"]])
    distinct_tokens = pa.array([["a", "b", "зоте"], [], [], ["b"]])
    assert (
        hash_tokens(raw_tokens, 256).tolist()
        == hash_tokens(distinct_tokens, 256).tolist()
    )


def test_query_terms_peak_memory_is_under_query_matrix_size():
    query_vectors, _ = make_hashed_count_vectors(30_000, 1, 256)
    terms, peak_bytes = measure_peak_memory(lambda: QueryTerms(query_vectors))
    assert terms.n_terms.all()
    assert peak_bytes < query_vectors.nbytes


def test_full_query_block_peak_memory_is_under_40_mib():
    query_vectors, entry_vectors = make_hashed_count_vectors(30_000, 140_000, 256)
    queries = create_vector_table(query_vectors, "query_id", k=8)
    entries = create_vector_table(entry_vectors, "part").to_batches(4_096)
    n_hits, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, matrices.find_top_k_matches(queries, entries, ["part"])))
    )
    assert n_hits == 8 * len(query_vectors)
    assert peak_bytes < 40 * 2**20


@pytest.mark.parametrize("highest", [0, 7, 8])
def test_four_bit_sums_detect_threshold_without_overflow(highest):
    rng = np.random.default_rng(4)
    initial_values = rng.integers(0, highest + 1, (5, 64))
    terms = rng.integers(0, 3, (20, 64))
    terms[:, ::3], terms[:, 1::3] = 2, 0
    values = np.vstack([initial_values, terms])
    initial_rows = rng.integers(0, 5, 130)
    steps = [rng.integers(5, 25, n_sums) for n_sums in range(120, 0, -10)]
    sums = values[initial_rows]
    for rows in steps:
        sums[: len(rows)] += values[rows]
    threshold_mask = term_bits.reach_goal(
        term_bits.pack_fields(values), initial_rows, steps, highest
    )
    assert (term_bits.find_set_bits(threshold_mask) // 4).tolist() == np.flatnonzero(
        sums >= 8
    ).tolist()


@pytest.mark.parametrize("too_many", [0.5, 16])
@pytest.mark.parametrize("size", [1, 3, 8])
def test_hits_are_independent_of_bundle_size(monkeypatch, size, too_many):
    monkeypatch.setattr(term_sums, "PAIRS_PER_TILE", 0)
    monkeypatch.setattr(term_sums, "TOO_MANY_OPENED", too_many)
    monkeypatch.setattr(term_sums.BundleSizeTuner, "at", lambda tuner, norm: size)
    query_vectors, entry_vectors = make_hashed_count_vectors(900, 9_001, 128)
    rng = np.random.default_rng(2)
    query_vectors[:30, :8], query_vectors[30:90, 9], query_vectors[90:120, 10] = (
        1,
        2,
        -3,
    )
    entry_vectors[-1_800:] += np.tile(np.sign(query_vectors), (2, 1)) * rng.choice(
        np.int8([0, 0, 0, 1, 1, 2, 4]), (1_800, 128)
    )
    entry_vectors[5_000:5_256] = np.vstack([9 * np.eye(128), -128 * np.eye(128)])
    assert search_top_k(query_vectors, entry_vectors, 3) == brute_force_top_k(
        query_vectors, entry_vectors, 3
    )


def test_large_search_scans_low_norm_entries_first(spark, set_limits, monkeypatch):
    texts = [
        (n, " ".join(f"w{n + position}" for position in range(1 + n % 60)))
        for n in range(3_000)
    ] + [(-1, None)]
    index = embed_text(
        create_df(spark, "unique_chunk_index bigint, text string", texts),
        "text",
        HashEmbedder(),
    )
    questions_df = create_df(
        spark, "id bigint, question string", [(n, f"w{n} w{7 * n}") for n in range(40)]
    )
    broadcast_hits = to_sorted_tuples(
        retrieval.retrieve_topk(questions_df, "id", index, HashEmbedder())
    )
    captured_dfs = []
    original_entry_stretches = neighbors._entry_stretches

    def entry_stretches_spy(entries, max_k):
        captured_dfs.append(original_entry_stretches(entries, max_k))
        return captured_dfs[-1]

    monkeypatch.setattr(neighbors, "_entry_stretches", entry_stretches_spy)
    set_limits(broadcastNumbers=0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert (
            to_sorted_tuples(
                retrieval.retrieve_topk(questions_df, "id", index, HashEmbedder())
            )
            == broadcast_hits
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    scanned_vectors = np.vstack(
        [
            matrices.as_matrix(matrices.unpack(block)["vector"])
            for block in captured_dfs[0].toArrow()["held"]
        ]
    )
    first_norms, _, last_norms = np.array_split(
        np.linalg.norm(scanned_vectors, axis=1), 3
    )
    assert len(scanned_vectors) == index.filter("norm2 > 0").count()
    assert first_norms.max() < last_norms.min()


def test_addition_count_grows_sublinearly_with_index_size(monkeypatch):
    query_vectors, entry_vectors = make_hashed_count_vectors(1_500, 400_000, 256)
    packed_word_counts = []
    original_reach_goal = term_sums.reach_goal

    def reach_goal_spy(fields, first, steps, highest):
        packed_word_counts[-1] += fields.shape[1] * len(first)
        return original_reach_goal(fields, first, steps, highest)

    monkeypatch.setattr(term_sums, "reach_goal", reach_goal_spy)
    for entries in (entry_vectors[:100_000], entry_vectors):
        packed_word_counts.append(0)
        entries = entries[
            np.einsum("ij,ij->i", entries, entries, dtype=np.int32).argsort()
        ]
        assert search_top_k(query_vectors, entries, 5)[::150] == brute_force_top_k(
            query_vectors[::150], entries, 5
        )
    assert packed_word_counts[1] < 3.5 * packed_word_counts[0]


def test_ascii_fast_path_produces_same_embedding_without_regex(spark, monkeypatch):
    ascii_texts = [f"Ab{chr(code)}9z {chr(code)}" for code in range(128)] + [""]
    other_texts = [None, "Zår—É_x", "ΟΔΟΣ.Α İ²", "ユゾ、ケ\xa0K"]

    def assert_embeddings_match_hashed_tokens(texts):
        embedded_df = HashEmbedder().embed(
            create_df(spark, "text string", zip(texts)), "text"
        )
        result = embedded_df.select(
            "embedding", tokens("text").alias("tokens")
        ).toArrow()
        assert (
            result["embedding"].to_pylist()
            == hash_tokens(result["tokens"].combine_chunks(), 256).tolist()
        )

    assert_embeddings_match_hashed_tokens(ascii_texts + other_texts)
    monkeypatch.setattr(embedders, "spaced_tokens", lambda text: F.raise_error(text))
    assert_embeddings_match_hashed_tokens(ascii_texts)


def test_duplicate_count_and_float_vectors_are_detected_by_binary_encoding(
    spark, set_limits, monkeypatch
):
    queries, entries = make_count_vector_rows(3)
    edge_cases = [
        [0.5] + [0.0] * 63,
        [257.0, 1.0] + [0.0] * 62,
        [-128.0] + [0.0] * 63,
        [0.0] * 64,
    ]
    queries += [(100 + n, "m", vector, 30) for n, vector in enumerate(edge_cases)] + [
        (200, "s", [1.0, 2.0], 2)
    ]
    entries += [("q", n, "m", vector) for n, vector in enumerate(edge_cases * 40)]
    entries += [("r", n, "s", [n / 2, 1.0]) for n in range(6)]
    vector_dtypes = []
    original_deduplicate = neighbors.without_surplus_copies

    def deduplicate_spy(df, keys, query_set):
        vector_dtypes.append(dict(df.dtypes)["vector"])
        return original_deduplicate(df, keys, query_set)

    monkeypatch.setattr(neighbors, "without_surplus_copies", deduplicate_spy)
    set_limits(broadcastNumbers=0)
    invalid_entries = [
        ("u", 1, "s", [float("nan"), 1.0]),
        ("u", 2, "s", [None, 1.0]),
        ("u", 3, "none", None),
    ]
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
    entries_df = create_df(spark, ENTRY_SCHEMA, entries + invalid_entries)
    assert to_sorted_tuples(
        nearest_neighbors(query_set, entries_df, KEY_COLUMNS)
    ) == brute_force_search(queries, entries)
    assert vector_dtypes == ["binary"]
    assert nearest_neighbors(
        query_set, create_df(spark, ENTRY_SCHEMA, invalid_entries), KEY_COLUMNS
    ).isEmpty()
