"""Jobs that build and monitor the vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.vectors import is_usable
from askloom.models import OFFLINE_MODELS, Models
from askloom.operators import cells, index, retrieval
from askloom.operators.approximate import index_cells
from askloom.operators.changes import latest_changes
from askloom.operators.chunks import (
    CHUNK_COLUMNS,
    CHUNK_KEY,
    summarize_keys,
    deduplicate_chunks,
    get_rejected_chunks,
    filter_valid_keys,
)
from askloom.operators.neighbors import as_entries
from askloom.operators.requests import extract_last_message
from askloom.operators.skew import KeySet
from askloom.plans.inputs import CURRENT_MODEL, CURRENT_SPACE
from askloom.plans.stored_cells import cell_index_path, save_cell_index
from askloom.session import materialize
from askloom.sources.catalog import overwrite_table
from askloom.sources.folders import write_version
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace


def store_index(chunks: DataFrame, workspace: Workspace, models: Models) -> DataFrame:
    """Index a chunk table and quarantine rows with invalid keys. Replace the old index only if the new one is ready."""
    key_summary = materialize(summarize_keys(chunks))
    write_version(
        get_rejected_chunks(chunks, key_summary), workspace.path("quarantine/chunks")
    )
    return overwrite_table(
        index.index_entries(filter_valid_keys(key_summary), models.embedder),
        workspace,
        workspace.index_table,
        check=lambda new_index: index.require_ready(
            filter_valid_keys(key_summary), new_index, models.embedder.model_id
        ),
    )


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Build a keyed vector index from the chunk table. Return its entries with the squared norm of each vector."""
    entries = store_index(
        read_table(spark, data_dir, "doc_chunks"),
        open_workspace(spark, workspace),
        models,
    )
    return entries.select(
        *CHUNK_COLUMNS, F.round("norm2").cast("bigint").alias("norm2")
    )


def embed_text(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Embed each search query and return one row per non-zero vector component."""
    searches = read_table(spark, data_dir, "search_requests").select(
        "search_id", "query_text"
    )
    return (
        index.embed_text(searches, "query_text", models.embedder)
        .select("search_id", F.posexplode("embedding").alias("slot", "weight"))
        .filter(F.col("weight") != 0)
        .withColumn("slot", F.col("slot").cast("bigint"))
        .withColumn("weight", F.col("weight").cast(models.embedder.number_type))
    )


def index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report index readiness, with counts of current, missing, stale and orphaned entries."""
    return index.index_status(
        read_table(spark, data_dir, "doc_chunks"),
        read_table(spark, data_dir, "index_entries"),
        CURRENT_MODEL,
    )


def plan_index_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the refresh action for each key, reusing existing vectors, and write the texts that need embedding."""
    chunks = read_table(spark, data_dir, "doc_chunks")
    entries = read_table(spark, data_dir, "index_entries")
    plan = materialize(
        index.plan_refresh(deduplicate_chunks(chunks), entries, CURRENT_MODEL)
    )
    to_embed = KeySet.of(
        plan.filter(F.col("action") == "embed").select(CHUNK_KEY)
    ).keep(chunks)
    write_version(
        to_embed.select("page_content").distinct(),
        open_workspace(spark, workspace).path("texts_to_embed"),
    )
    return plan


def retrieval_shift_after_sync(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Return the evaluation questions whose top five hits would change if the pending chunk changes were applied."""
    questions = extract_last_message(read_table(spark, data_dir, "eval_set")).select(
        "eval_id", "question"
    )
    changes = latest_changes(read_table(spark, data_dir, "chunk_changes"))
    entries = read_table(spark, data_dir, "index_entries", spread=True)
    return retrieval.compute_retrieval_shift(
        questions, "eval_id", entries, changes, models.embedder
    )


def train_index_cells(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Cluster all usable vectors into cells and save them for approximate search. Return the current model's assignments."""
    entries = as_entries(read_table(spark, data_dir, "index_entries"), [CHUNK_KEY])
    trained_cells = cells.train_cells(
        materialize(entries.filter(is_usable("vector"))), settled_space=CURRENT_SPACE
    )
    path = cell_index_path(spark, data_dir, open_workspace(spark, workspace))
    cell_index = save_cell_index(index_cells(trained_cells, [CHUNK_KEY]), path)
    return cell_index.entries.filter(F.col("space") == CURRENT_SPACE).select(
        CHUNK_KEY, "cell_id", "distance"
    )
