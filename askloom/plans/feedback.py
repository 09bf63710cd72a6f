"""Jobs that build reports, training data and a review queue from votes and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.models.learned import with_risk_features
from askloom.operators import feedback
from askloom.operators.cross_fit import cross_fit
from askloom.operators.requests import succeeded
from askloom.sources.folders import write_version
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace

RISK_MODEL_PATH = "models/negative_feedback"


def _read_log_and_feedback(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "inference_log"), read_table(
        spark, data_dir, "review_feedback"
    )


def feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate answer quality by day and program, using the latest vote on each request."""
    return feedback.build_feedback_report(*_read_log_and_feedback(spark, data_dir))


def logs_to_trainset(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the approved interactions as training examples, deduplicated by question."""
    examples = feedback.logs_to_trainset(*_read_log_and_feedback(spark, data_dir))
    return write_version(
        examples, open_workspace(spark, workspace).path("examples/approved")
    ).select(
        "question_key",
        F.col("example_id").alias("request_id"),
        "inputs.question",
        "labels.response",
        "n_approved",
    )


def merge_corrections_into_qa(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert corrected answers into the curated set and write the result as a new version."""
    merged = feedback.merge_corrections(
        read_table(spark, data_dir, "qa_pairs"),
        *_read_log_and_feedback(spark, data_dir)
    )
    return write_version(merged, open_workspace(spark, workspace).path("curated_set"))


def document_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate votes by retrieved documentation page, so authors can fix pages linked to poorly rated answers."""
    return feedback.aggregate_votes_by_page(
        *_read_log_and_feedback(spark, data_dir),
        read_table(spark, data_dir, "index_entries")
    )


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's agreement rate with other reviewers, to validate votes before using them as labels."""
    return feedback.compute_vote_agreement(
        read_table(spark, data_dir, "review_feedback")
    )


def sample_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample unrated answers for expert review, stratified by day and program."""
    return feedback.review_queue(*_read_log_and_feedback(spark, data_dir))


def predict_negative_feedback(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save a negative-vote classifier. Return the out-of-fold risk score for each served answer."""
    served_requests = with_risk_features(
        read_table(spark, data_dir, "inference_log", spread=True).filter(succeeded())
    )
    requests_with_votes = feedback.join_latest_votes(
        served_requests, read_table(spark, data_dir, "review_feedback"), "features"
    )
    examples = requests_with_votes.select(
        "request_id", (~F.col("positive")).alias("label"), "features"
    )
    predictions, model = cross_fit(examples, group="request_id")
    model.save(spark, open_workspace(spark, workspace).path(RISK_MODEL_PATH))
    return predictions.withColumnsRenamed({"label": "negative", "chance": "risk"})
