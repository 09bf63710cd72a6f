"""Exact and approximate vector search jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.vectors import is_usable
from askloom.models import OFFLINE_MODELS, Models
from askloom.operators import approximate, retrieval
from askloom.operators.chunks import chunk_documents
from askloom.operators.index import embed_text
from askloom.operators.neighbors import space_and_vector
from askloom.operators.topics import cluster_topics
from askloom.plans.inputs import CURRENT_SPACE, load_searchable_entries
from askloom.plans.stored_cells import (
    cell_index_path,
    save_efforts,
    load_or_build_cell_index,
)
from askloom.program import DEFAULT_K
from askloom.session import materialize
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace


def similarity_search(
    spark: SparkSession,
    data_dir: str,
    query_text: str = "rotate gateway token",
    columns: Sequence[str] = ("page_content",),
    num_results: int = DEFAULT_K,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Return the chunks most similar to a single query, as a smoke test for the index."""
    index = load_searchable_entries(spark, data_dir, models)
    return retrieval.similarity_search(
        index, query_text, models.embedder, columns, num_results
    )


def retrieve_topk(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Retrieve the top five chunks for each curated question."""
    index = load_searchable_entries(spark, data_dir, models)
    return retrieval.retrieve_topk(
        read_table(spark, data_dir, "qa_pairs"), "qa_id", index, models.embedder
    )


def retrieve_topk_approx(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Retrieve the approximate top five chunks per curated question. Cells are cached per index version and model."""
    path = cell_index_path(
        spark, data_dir, open_workspace(spark, workspace), models.embedder.model_id
    )
    cell_index = load_or_build_cell_index(
        spark, path, lambda: load_searchable_entries(spark, data_dir, models)
    )
    questions = read_table(spark, data_dir, "qa_pairs")
    return retrieval.retrieve_topk(
        questions, "qa_id", cell_index.entries, models.embedder, method=cell_index
    )


def search_raw_documents(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Chunk and embed raw documents, then retrieve the top five chunks for each benchmark text."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents", spread=True))
    index = embed_text(chunks, "page_content", models.embedder)
    questions = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "text", "question"
    )
    return retrieval.retrieve_topk(
        questions, "item_id", index, models.embedder, keys=["doc_id", "chunk_no"]
    )


def vector_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact nearest-neighbor search for each request against stored vectors from the same embedding model."""
    index = read_table(spark, data_dir, "index_entries", spread=True)
    return retrieval.vector_search(
        read_table(spark, data_dir, "search_requests"), index
    )


def vector_search_approx(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run approximate search by probing each request's nearest cells. Cells are cached per index version."""
    path = cell_index_path(spark, data_dir, open_workspace(spark, workspace))
    cell_index = load_or_build_cell_index(
        spark, path, lambda: read_table(spark, data_dir, "index_entries")
    )
    return retrieval.vector_search(
        read_table(spark, data_dir, "search_requests"),
        cell_index.entries,
        method=cell_index,
    )


def tune_search_recall(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    target_recall: float = approximate.TARGET_RECALL,
) -> DataFrame:
    """Compute recall versus fraction scanned, and save each embedding space's lowest effort that meets the target."""
    path = cell_index_path(spark, data_dir, open_workspace(spark, workspace))
    cell_index = load_or_build_cell_index(
        spark, path, lambda: read_table(spark, data_dir, "index_entries")
    )
    queries = retrieval.build_search_queries(
        read_table(spark, data_dir, "search_requests")
    )
    recall_curve = materialize(approximate.compute_recall_curve(queries, cell_index))
    min_efforts = approximate.select_min_efforts(recall_curve, target_recall)
    save_efforts(cell_index.with_effort(min_efforts), path)
    return recall_curve.join(
        min_efforts.withColumn("chosen", F.lit(True)), ["space", "effort"], "left"
    ).fillna({"chosen": False})


def cluster_search_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search requests into 20 topics, each with a representative query."""
    searches = read_table(spark, data_dir, "search_requests")
    searches = searches.select(
        "search_id", "query_text", *space_and_vector("query_vector")
    )
    return cluster_topics(
        searches.filter((F.col("space") == CURRENT_SPACE) & is_usable("vector"))
    )
