"""Jobs that analyse questions, user activity and retrieved context in the inference log."""

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import changes, demand, logged_context, requests
from askloom.sources.catalog import overwrite_table
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace


def _read_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log")


def unpack_inference_log(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite the ``requests`` table with the flattened, deduplicated inference log."""
    return overwrite_table(
        requests.flatten_log(_read_inference_log(spark, data_dir)),
        open_workspace(spark, workspace),
        "requests",
    )


def chunk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retrievals per indexed chunk, including chunks that are never retrieved."""
    return logged_context.usage_by_chunk(
        _read_inference_log(spark, data_dir),
        read_table(spark, data_dir, "index_entries"),
    )


def context_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much retrieved context is wasted on passages duplicated for each cloud in the corpus."""
    return logged_context.redundancy_by_day(
        _read_inference_log(spark, data_dir),
        read_table(spark, data_dir, "index_entries"),
    )


def response_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each response is supported by its retrieved chunks, to detect hallucinations."""
    return logged_context.groundedness(
        _read_inference_log(spark, data_dir),
        read_table(spark, data_dir, "index_entries"),
    )


def stale_context_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that used a deleted chunk, or a chunk whose latest update was not yet indexed."""
    return changes.find_stale_hits(
        _read_inference_log(spark, data_dir),
        read_table(spark, data_dir, "chunk_changes"),
    )


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that never retrieve a high-scoring chunk, which indicates gaps in the documentation."""
    return demand.find_unanswered_questions(_read_inference_log(spark, data_dir))


def frequent_questions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent questions, as candidates for curated answers."""
    return demand.find_frequent_questions(_read_inference_log(spark, data_dir))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users, and daily conversations."""
    return demand.estimate_active_users(_read_inference_log(spark, data_dir))
