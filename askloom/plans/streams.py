"""Streaming jobs over the service's tables. Rerun a job in the same workspace to process new files incrementally."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import join_with_commas
from askloom.models import OFFLINE_MODELS, Models
from askloom.operators.chunks import CHUNK_COLUMNS
from askloom.plans.corpus import ingest_chunk_files
from askloom.plans.inputs import load_searchable_entries
from askloom.plans.release import load_released_program
from askloom.session import create_single_row_df
from askloom.sources.folders import (
    latest_version_folder,
    read_latest_version,
    write_version,
)
from askloom.sources.tables import read_table, stream_table, table_version
from askloom.sources.uploads import filter_chunk_export_lines
from askloom.streaming import corpus, feedback, monitoring, serving
from askloom.workspace import Workspace, open_workspace

INDEX_SYNC = "streams/index_sync"
SERVING = "streams/serving"


def _stream_path(spark: SparkSession, workspace: Workspace | None, name: str) -> str:
    return open_workspace(spark, workspace).path("streams", name)


def _load_or_embed_entries(
    spark: SparkSession, data_dir: str, workspace: Workspace, models: Models
) -> DataFrame:
    """Return the embedded index entries, cached in the workspace per index version and embedding model."""
    version = table_version(spark, data_dir, "index_entries")
    encoded_model_id = quote(models.embedder.model_id, safe="")
    path = workspace.path("embedded", version, encoded_model_id)
    if latest_version_folder(spark, path):
        return read_latest_version(spark, path)
    return write_version(load_searchable_entries(spark, data_dir, models), path)


def ingest_chunk_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert incoming export lines into a keyed chunk table."""
    lines = filter_chunk_export_lines(stream_table(spark, data_dir, "upload_lines"))
    return corpus.ingest_lines(lines, _stream_path(spark, workspace, "ingestion")).drop(
        "line_id"
    )


def sync_index_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Sync the vector index from the chunk table's change feed."""
    changes = stream_table(spark, data_dir, "chunk_changes")
    chunks = read_table(spark, data_dir, "doc_chunks")
    index = corpus.sync_index(
        changes,
        chunks,
        models.embedder,
        open_workspace(spark, workspace).path(INDEX_SYNC),
    )
    return index.select(
        *CHUNK_COLUMNS, "commit_version", F.round("norm2").cast("bigint").alias("norm2")
    )


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Validate, answer and log each incoming chat request once, using the workspace's released program."""
    workspace = open_workspace(spark, workspace)
    requests = stream_table(spark, data_dir, "inference_log")
    program = load_released_program(spark, workspace)
    index = _load_or_embed_entries(spark, data_dir, workspace, models)
    response_log = serving.answer_stream(
        requests, program, index, models, workspace.path(SERVING)
    )
    return response_log.select("request_id", "valid", "response")


def serve_newest_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Ingest the export if it is new, sync its changes to the index, and answer pending requests.

    Only updated and inserted chunks are embedded, and none if the export is unchanged since the last trigger.
    """
    workspace = open_workspace(spark, workspace)
    path = workspace.path(
        "streams/export_sync", quote(models.embedder.model_id, safe="")
    )
    version = table_version(spark, data_dir, "upload_lines")
    marker_path = f"{path}/loaded"
    if (
        not latest_version_folder(spark, marker_path)
        or read_latest_version(spark, marker_path).first().version != version
    ):
        corpus.sync_index_from_snapshot(
            ingest_chunk_files(spark, data_dir, workspace), models.embedder, path
        )
        write_version(
            create_single_row_df(spark, F.lit(version).alias("version")), marker_path
        )
    index = corpus.repair_index(spark, models.embedder, path)
    requests = stream_table(spark, data_dir, "inference_log")
    program = load_released_program(spark, workspace)
    response_log = serving.answer_stream(
        requests, program, index, models, workspace.path(SERVING)
    )
    chunk_ids = join_with_commas("hits.chunk_id").alias("chunk_ids")
    return response_log.select(
        "request_id", "program_id", "status_code", chunk_ids, "response"
    )


def stream_vector_search(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run incoming search requests against the stored index and log their hits."""
    searches = stream_table(spark, data_dir, "search_requests")
    index = read_table(spark, data_dir, "index_entries", spread=True)
    return serving.search_stream(
        searches, index, _stream_path(spark, workspace, "searches")
    )


def stream_serving_health(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain hourly traffic, failure and latency metrics per program."""
    inference_log = stream_table(spark, data_dir, "inference_log")
    return monitoring.aggregate_serving_health(
        inference_log, _stream_path(spark, workspace, "health")
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sessionize incoming chat requests by user."""
    inference_log = stream_table(spark, data_dir, "inference_log")
    return monitoring.sessionize_requests(
        inference_log, _stream_path(spark, workspace, "sessions")
    )


def stream_trace_assembly(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Assemble out-of-order spans into one trace per request and report missing steps."""
    spans = stream_table(spark, data_dir, "request_spans")
    return monitoring.assemble_traces(spans, _stream_path(spark, workspace, "traces"))


def stream_token_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Aggregate the chat model's token usage over one-hour windows sliding every 15 minutes."""
    spans = stream_table(spark, data_dir, "request_spans")
    return monitoring.aggregate_token_usage(
        spans, _stream_path(spark, workspace, "token_load")
    )


def stream_latest_feedback(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain vote counts per request as votes are added and updated."""
    votes = stream_table(spark, data_dir, "review_feedback")
    return feedback.aggregate_votes(votes, _stream_path(spark, workspace, "votes"))


def stream_feedback_join(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join incoming feedback to the logged answer it rates, regardless of arrival order."""
    inference_log = stream_table(spark, data_dir, "inference_log")
    review_feedback = stream_table(spark, data_dir, "review_feedback")
    return feedback.join_feedback_to_answers(
        inference_log, review_feedback, _stream_path(spark, workspace, "rated_answers")
    )
