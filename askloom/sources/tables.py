"""Schemas and batch and streaming readers for the service's input tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askloom.session import apply_job_defaults, get_task_slots
from askloom.sources.folders import get_size_bytes

# Set the session config ``<prefix>.<table>`` to a catalog table or view to override that input table.
TABLE_OVERRIDE_PREFIX = "spark.askloom.tables"
SMALL_TABLE_MB_PER_TASK = 4
MICRO_BATCH_MB_PER_TASK = 256
# By default a file stream skips a file that arrives with a modification time over a week old.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "upload_lines": "line_id bigint, feed string, file_name string, line_text string",
    "doc_chunks": "unique_chunk_index bigint, page_content string, source string",
    "chunk_changes": """
        change_id bigint, unique_chunk_index bigint, commit_version bigint, change_type string,
        page_content string, source string, committed_at timestamp, delivered_at timestamp""",
    "index_entries": """
        unique_chunk_index bigint, page_content string, source string, model_id string,
        embedding array<float>""",
    "search_requests": """
        search_id bigint, requested_at timestamp, query_text string, num_results int, model_id string,
        query_vector array<float>""",
    "qa_pairs": "qa_id bigint, question string, answer string",
    "eval_set": """
        eval_id bigint, messages array<struct<role: string, content: string>>,
        expected_response string, expected_doc_uris array<string>""",
    "judged_responses": """
        attempt_id bigint, run_id bigint, program_id bigint, eval_id bigint, response string,
        retrieved_uris array<string>, verdict string, error_text string, finished_at timestamp""",
    "saved_programs": "program_id bigint, saved_at timestamp, state_json string",
    "inference_log": """
        request_id bigint, user_id bigint, conversation_id bigint, program_id bigint,
        requested_at timestamp, logged_at timestamp, request_json string, status_code int,
        latency_ms bigint, hits array<struct<chunk_id: bigint, score: double>>, response string""",
    "review_feedback": """
        feedback_id bigint, request_id bigint, reviewer_id bigint, given_at timestamp,
        positive boolean, corrected_response string, remark string""",
    "request_spans": """
        span_id bigint, request_id bigint, parent_span_id bigint, user_id bigint, step string,
        started_at timestamp, ended_at timestamp, inputs string, outputs string, error_text string""",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def _read_table_override(spark: SparkSession, name: str) -> DataFrame | None:
    override_name = spark.conf.get(f"{TABLE_OVERRIDE_PREFIX}.{name}", None)
    return (
        spark.table(override_name).to(StructType.fromDDL(SCHEMAS[name]))
        if override_name
        else None
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), or the override table set in the session.

    Set ``spread`` before expensive per-row work: a table too small to give every core an input split
    is then repartitioned across all cores. Larger tables are never repartitioned.
    """
    if (override := _read_table_override(spark, name)) is not None:
        apply_job_defaults(spark)
        return override
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], spread)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a short fingerprint that changes whenever any of the table's files does, without reading rows."""
    if (override := _read_table_override(spark, name)) is not None:
        fingerprint = sorted(override.inputFiles()) or override.semanticHash()
    else:
        files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
        fingerprint = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    return hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read Parquet from ``path`` with the given schema. See ``read_table`` for ``spread``."""
    apply_job_defaults(spark)
    table = spark.read.schema(schema).parquet(path)
    task_slots = get_task_slots(spark)
    has_few_files = spread and len(table.inputFiles()) < task_slots
    if (
        has_few_files
        and get_size_bytes(spark, path) < task_slots * SMALL_TABLE_MB_PER_TASK * 2**20
    ):
        return table.repartition(task_slots)
    return table


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in micro-batches sized to the cluster."""
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    # A glob may match nothing, so the batch read is needed to fail fast if the table does not exist.
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option(
            "maxBytesPerTrigger",
            MICRO_BATCH_MB_PER_TASK * 2**20 * get_task_slots(spark),
        )
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
