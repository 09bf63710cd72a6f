"""Tests for exact search against a brute-force baseline, IVF cell training and approximate search."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from askloom.models import OFFLINE_MODELS
from askloom.operators import retrieval
from askloom.operators.approximate import (
    build_cell_index,
    compute_recall_curve,
    search_cells,
)
from askloom.operators.cells import train_cells
from askloom.operators.neighbors import (
    Queries,
    nearest_neighbors,
    without_surplus_copies,
)
from askloom.plans import indexing, search, stored_cells
from askloom.plans.inputs import load_searchable_entries
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

QUERY_SCHEMA = "query_id bigint, space string, vector array<float>, k bigint"
ENTRY_SCHEMA = "page string, part bigint, space string, vector array<float>"
KEY_COLUMNS = ["page", "part"]
parametrize_search_strategies = pytest.mark.parametrize(
    "limits",
    [{}, {"broadcastNumbers": 0, "numbersPerBlock": 2_000}],
    ids=["broadcast", "tiles"],
)


@pytest.fixture(scope="module")
def tied_vectors():
    """Return queries and entries with short integer vectors, so scores often tie. A third of the entries are duplicates of one vector."""
    rng = np.random.default_rng(7)

    def random_vector(n):
        dim = 3 if n % 10 == 0 else 5
        return f"m/{dim}", rng.integers(-2, 3, dim).astype(float).tolist()

    queries = [
        (
            n,
            *random_vector(n),
            int(rng.choice([1, 5, 40, 10**6], p=[0.3, 0.5, 0.15, 0.05])),
        )
        for n in range(120)
    ]
    entries = [
        (f"p{n % 17}", -n, *(("m/5", [1.0] * 5) if n % 3 == 0 else random_vector(n)))
        for n in range(1500)
    ]
    return queries, entries


def cosine_similarity(left, right):
    left = np.array(left, dtype=float)
    right = np.array(right, dtype=float)
    return float(left @ right / math.sqrt((left @ left) * (right @ right)))


def brute_force_search(queries, entries):
    hits = []
    for query_id, space, query_vector, k in queries:
        candidates = [
            entry
            for entry in entries
            if entry[2] == space and any(entry[3]) and any(query_vector)
        ]
        ranked = sorted(
            (-round(cosine_similarity(query_vector, entry_vector), 6), page, part)
            for page, part, _, entry_vector in candidates
        )
        hits += [
            (query_id, rank, page, part, -score)
            for rank, (score, page, part) in enumerate(ranked[:k], 1)
        ]
    return hits


def squared_centroid_distances(vectors, cluster_ids):
    """Return each normalized vector's squared distance to its assigned centroid and to the nearest centroid."""
    normalized = np.array(vectors, dtype=float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    labels, assignments = np.unique(cluster_ids, return_inverse=True)
    centroids = np.array(
        [normalized[assignments == n].mean(axis=0) for n in range(len(labels))]
    )
    distances = np.square(normalized[:, None] - centroids).sum(axis=2)
    return distances[np.arange(len(normalized)), assignments], distances.min(axis=1)


@parametrize_search_strategies
def test_nearest_neighbors_match_brute_force(spark, tied_vectors, set_limits, limits):
    set_limits(**limits)
    queries, entries = tied_vectors
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
        entries_df = create_df(spark, ENTRY_SCHEMA, entries)
        assert to_sorted_tuples(
            nearest_neighbors(query_set, entries_df.repartition(3), KEY_COLUMNS)
        ) == brute_force_search(queries, entries)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_capping_duplicate_vectors_preserves_hits(spark, tied_vectors, set_limits):
    set_limits(broadcastNumbers=0)
    queries = [query for query in tied_vectors[0] if query[3] <= 40] + [
        (1_000, "m/5", [2.0] * 5, 40)
    ]
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
    entries_df = create_df(spark, ENTRY_SCHEMA, tied_vectors[1])
    assert (
        without_surplus_copies(entries_df, KEY_COLUMNS, query_set)
        .groupBy("vector")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 40
    )
    exact_hits = brute_force_search(queries, tied_vectors[1])
    assert (
        to_sorted_tuples(nearest_neighbors(query_set, entries_df, KEY_COLUMNS))
        == exact_hits
    )
    assert (
        to_sorted_tuples(
            search_cells(
                query_set, build_cell_index(entries_df, KEY_COLUMNS).with_effort(10**6)
            )
        )
        == exact_hits
    )


def test_retrieval_prunes_index_columns_and_avoids_cross_joins(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(search.retrieve_topk(spark, sample_dir), capsys)
    assert "ReadSchema: struct<unique_chunk_index:bigint,page_content:string>" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_single_query_search_matches_batch_retrieval(spark, sample_dir):
    index = load_searchable_entries(spark, sample_dir, OFFLINE_MODELS)
    embedder = OFFLINE_MODELS.embedder
    single_query_df = search.similarity_search(
        spark, sample_dir, "BUCKET default, quota", ["source"], 12
    )
    assert single_query_df.columns == ["rank", "unique_chunk_index", "score", "source"]
    questions_df = create_df(
        spark, "id bigint, question string", [(1, "default quota bucket")]
    )
    assert_same_rows(
        single_query_df.drop("source"),
        retrieval.retrieve_topk(questions_df, "id", index, embedder, k=12).drop("id"),
    )
    assert search.similarity_search(spark, sample_dir, "?!").isEmpty()


@parametrize_search_strategies
def test_probing_all_cells_is_exact_and_recall_curve_is_accurate(
    spark, tied_vectors, set_limits, limits
):
    set_limits(**limits)
    queries, entries = tied_vectors
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, queries))
    index = build_cell_index(create_df(spark, ENTRY_SCHEMA, entries), KEY_COLUMNS)
    exact_hits = brute_force_search(queries, entries)
    assert (
        to_sorted_tuples(search_cells(query_set, index.with_effort(10**6)))
        == exact_hits
    )
    curve = to_sorted_tuples(compute_recall_curve(query_set, index))
    min_effort_hits = to_sorted_tuples(
        search_cells(query_set, index.with_effort(curve[0][1]))
    )
    assert Counter(hit[0] for hit in min_effort_hits) == Counter(
        hit[0] for hit in exact_hits
    )
    for space in ("m/3", "m/5"):
        ground_truth = {
            (hit[0], hit[3]) for hit in exact_hits if queries[hit[0]][1] == space
        }
        points = [point[2:] for point in curve if point[0] == space]
        assert points[0][0] == pytest.approx(
            len(ground_truth & {(hit[0], hit[3]) for hit in min_effort_hits})
            / len(ground_truth)
        )
        assert points[0][0] < 1 and points[-1] == (1.0, 1.0)


def test_large_k_query_is_ranked_across_partitions(spark, set_limits):
    set_limits(rowsPerSalt=100)
    rng = np.random.default_rng(1)
    entries = [
        ("p", n, "m/4", rng.normal(size=4).astype(np.float32).tolist())
        for n in range(4_000)
    ]
    queries = [
        (1, "m/4", [1.0, 2.0, 3.0, 4.0], 3_000),
        (2, "m/4", [1.0, 0.0, 0.0, 0.0], 5),
    ]
    hits_df = nearest_neighbors(
        Queries.of(create_df(spark, QUERY_SCHEMA, queries)),
        create_df(spark, ENTRY_SCHEMA, entries),
        KEY_COLUMNS,
    )
    assert to_sorted_tuples(hits_df) == brute_force_search(queries, entries)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert (
            max(
                row["count"]
                for row in hits_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def recall_by_score(hits, exact_hits):
    kth_scores = {search_id: score for search_id, _, _, score in exact_hits}
    return np.mean([score >= kth_scores[search_id] for search_id, _, _, score in hits])


def test_approximate_search_reaches_90_percent_recall_for_each_k_and_space(
    spark, tmp_path, workspace
):
    rng = np.random.default_rng(2)
    k_values = (1, 5, 50, 1_000)
    topic_centroids = rng.normal(size=(6, 30, 16))

    def random_vector(model):
        return (
            topic_centroids[model, rng.integers(30)] + 0.5 * rng.normal(size=16)
        ).tolist()

    entries = [
        (n, None, None, f"m{n % 6}", random_vector(n % 6)) for n in range(24_000)
    ]
    searches = [
        (n, at(), None, k_values[n // 6 % 4], f"m{n % 6}", random_vector(n % 6))
        for n in range(480)
    ]
    data_dir = write_tables(tmp_path, index_entries=entries, search_requests=searches)
    exact_hits = to_sorted_tuples(search.vector_search_exact(spark, data_dir))
    hits = to_sorted_tuples(search.vector_search_approx(spark, data_dir, workspace))
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
    for k in k_values:
        assert (
            recall_by_score(
                [hit for hit in hits if searches[hit[0]][3] == k], exact_hits
            )
            >= 0.9
        )
    for model in range(6):
        assert (
            recall_by_score([hit for hit in hits if hit[0] % 6 == model], exact_hits)
            >= 0.9
        )
    stored_index = stored_cells.load_or_build_cell_index(
        spark, stored_cells.cell_index_path(spark, data_dir, workspace), None
    )
    assert [
        n_cells > 50
        for _, n_cells in stored_index.centres.table.groupBy("space").count().collect()
    ] == [True] * 6


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "odd_dir"])
def test_approximate_search_returns_exact_scores_and_90_percent_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_hits = to_sorted_tuples(search.vector_search_exact(spark, data_dir))
    hits = to_sorted_tuples(search.vector_search_approx(spark, data_dir))
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert len({(hit[0], hit[2]) for hit in hits}) == len(hits)
    query_vectors = {
        row["search_id"]: row["query_vector"]
        for row in read_table_rows(data_dir, "search_requests")
    }
    entry_vectors = {
        row["unique_chunk_index"]: row["embedding"]
        for row in read_table_rows(data_dir, "index_entries")
    }
    assert all(
        score
        == round(cosine_similarity(query_vectors[search_id], entry_vectors[key]), 6)
        for search_id, _, key, score in hits
    )
    assert recall_by_score(hits, exact_hits) >= 0.9


def test_approximate_retrieval_uses_cell_index_for_weakly_clustered_vectors(
    spark, large_dir
):
    exact_hits = set(
        to_sorted_tuples(search.retrieve_topk(spark, large_dir).drop("rank"))
    )
    approx_hits = set(
        to_sorted_tuples(search.retrieve_topk_approx(spark, large_dir).drop("rank"))
    )
    assert 0.95 * len(exact_hits) <= len(exact_hits & approx_hits) < len(exact_hits)


def test_tuning_persists_lowest_sufficient_effort_and_searches_skip_retraining(
    spark, large_dir, workspace, monkeypatch
):
    tuning_df = search.tune_search_recall(
        spark, large_dir, workspace, target_recall=0.8
    )
    curve = sorted(tuning_df.filter("space = 'embed-v2/64'").collect())
    assert [row.recall for row in curve] == sorted(row.recall for row in curve)
    cheapest = next(row for row in curve if row.recall >= 0.8)
    assert [row for row in curve if row.chosen] == [cheapest]
    assert cheapest.share_read < 0.25
    monkeypatch.delattr(stored_cells, "build_cell_index")
    hits = set(
        to_sorted_tuples(
            search.vector_search_approx(spark, large_dir, workspace).drop("rank")
        )
    )
    exact_hits = set(
        to_sorted_tuples(search.vector_search_exact(spark, large_dir).drop("rank"))
    )
    assert len(hits & exact_hits) / len(exact_hits) == pytest.approx(
        cheapest.recall, abs=0.01
    )


def test_stored_cell_index_is_invalidated_when_entries_change(
    spark, tmp_path, workspace
):
    append_table_file(
        tmp_path, "search_requests", [(1, at(), None, 5, "m", [1.0, 0.0])]
    )
    for key in (1, 2):
        append_table_file(
            tmp_path, "index_entries", [(key, None, None, "m", [1.0, key])]
        )
        assert (
            search.vector_search_approx(spark, str(tmp_path), workspace).count() == key
        )


def test_index_cells_converge_and_are_reused_by_searches(
    spark, sample_dir, workspace, monkeypatch
):
    entries = [
        entry
        for entry in read_table_rows(sample_dir, "index_entries")
        if entry["model_id"] == "embed-v2"
    ]
    vectors = {
        entry["unique_chunk_index"]: entry["embedding"]
        for entry in entries
        if any(entry["embedding"] or [])
    }
    result_df = indexing.train_index_cells(spark, sample_dir, workspace)
    keys, cell_ids, distances = zip(*to_sorted_tuples(result_df), strict=True)
    n_cells = math.ceil(math.sqrt(len(vectors)))
    assert list(keys) == sorted(vectors)
    assert set(cell_ids) <= set(range(n_cells)) and len(set(cell_ids)) >= n_cells / 2
    assigned_distances, nearest_distances = squared_centroid_distances(
        [vectors[key] for key in keys], cell_ids
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    monkeypatch.delattr(stored_cells, "build_cell_index")
    hits = to_sorted_tuples(search.vector_search_approx(spark, sample_dir, workspace))
    assert (
        recall_by_score(
            hits, to_sorted_tuples(search.vector_search_exact(spark, sample_dir))
        )
        >= 0.9
    )


def test_paging_centroids_preserves_cell_assignments_and_hits(
    spark, tied_vectors, set_limits
):
    query_set = Queries.of(create_df(spark, QUERY_SCHEMA, tied_vectors[0]))
    entries_df = create_df(spark, ENTRY_SCHEMA, tied_vectors[1])
    single_page_index = build_cell_index(entries_df, KEY_COLUMNS)
    expected = to_sorted_tuples(
        search_cells(query_set, single_page_index.with_effort(1))
    )
    set_limits(numbersPerBlock=150)
    multi_page_index = build_cell_index(entries_df, KEY_COLUMNS)
    assert_same_rows(multi_page_index.entries, single_page_index.entries)
    assert (
        to_sorted_tuples(search_cells(query_set, multi_page_index.with_effort(1)))
        == expected
    )


def test_cell_assignment_ignores_row_order_and_colocates_duplicates(
    spark, tied_vectors
):
    entries_df = create_df(
        spark, ENTRY_SCHEMA, [entry for entry in tied_vectors[1] if any(entry[3])]
    )
    first_df, second_df = (
        train_cells(df).members
        for df in (entries_df.coalesce(1), entries_df.repartition(5))
    )
    assert_same_rows(first_df, second_df)
    assert (
        first_df.groupBy("vector")
        .agg(F.count_distinct("cell_id").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_topics_converge_and_typical_query_is_nearest_to_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    searches = {
        row["search_id"]: row for row in read_table_rows(data_dir, "search_requests")
    }
    rows = search.cluster_search_topics(spark, data_dir).collect()
    vectors = [searches[row.search_id]["query_vector"] for row in rows]
    assigned_distances, nearest_distances = squared_centroid_distances(
        vectors, [row.topic_id for row in rows]
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    members = defaultdict(list)
    for row, distance in zip(rows, assigned_distances, strict=True):
        members[row.topic_id].append((distance, searches[row.search_id]["query_text"]))
    assert set(members) <= set(range(20)) and len(members) >= (
        10 if tables == "sample_dir" else 3
    )
    for row in rows:
        min_distance = min(distance for distance, _ in members[row.topic_id])
        assert row.topic_size == len(members[row.topic_id])
        assert row.typical_query in [
            text
            for distance, text in members[row.topic_id]
            if distance <= min_distance + 1e-12
        ]
