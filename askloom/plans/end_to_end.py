"""End-to-end pipelines that run multiple stages in sequence, from corpus ingestion to evaluation."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.models import OFFLINE_MODELS, Models
from askloom.plans.corpus import BAD_LINES_PATH, ingest_chunk_files
from askloom.plans.evaluation import record_evaluation, synthesize_eval_set
from askloom.plans.indexing import store_index
from askloom.program import BASELINE_PROGRAM
from askloom.session import create_single_row_df
from askloom.sources.catalog import (
    CHANGE_TRACKING_PROPERTIES,
    restore_table,
    scan_table,
)
from askloom.sources.folders import (
    latest_version_folder,
    read_latest_version,
    write_version,
)
from askloom.sources.tables import read_table, table_version
from askloom.workspace import Workspace, open_workspace

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, str, Workspace, Models], DataFrame]


def _run_ingest_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace, models: Models
) -> DataFrame:
    chunks = ingest_chunk_files(spark, data_dir, workspace)
    n_bad_lines = (
        read_latest_version(spark, workspace.path(BAD_LINES_PATH))
        .agg(F.count("*"))
        .scalar()
    )
    return chunks.agg(F.count("*").alias("n_chunks")).select(
        n_bad_lines.alias("n_bad_lines"), "n_chunks"
    )


def _run_index_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace, models: Models
) -> DataFrame:
    chunks = restore_table(
        spark, workspace, workspace.chunk_table, CHANGE_TRACKING_PROPERTIES
    )
    return store_index(chunks, workspace, models).agg(F.count("*").alias("n_indexed"))


def _run_evaluate_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace, models: Models
) -> DataFrame:
    index = restore_table(spark, workspace, workspace.index_table)
    return record_evaluation(
        read_table(spark, data_dir, "eval_set"),
        BASELINE_PROGRAM,
        index,
        workspace,
        models,
    ).agg(
        F.count("*").alias("n_questions"),
        F.count_if("correct").alias("n_correct"),
        F.avg("doc_recall").alias("mean_doc_recall"),
    )


# Each stage persists its output for the next stage and returns a single row of metrics. The index stage
# fails if the index is not ready, so downstream stages never query an incomplete index.
STAGES: dict[str, Stage] = {
    "ingest": _run_ingest_stage,
    "index": _run_index_stage,
    "evaluate": _run_evaluate_stage,
}


def _fingerprint_inputs(spark: SparkSession, data_dir: str, models: Models) -> str:
    versions = [
        table_version(spark, data_dir, table) for table in ("upload_lines", "eval_set")
    ]
    model_ids = [
        model.model_id
        for model in (models.embedder, models.language_model, models.judge)
    ]
    return hashlib.sha256(repr(versions + model_ids).encode()).hexdigest()[:16]


def run_files_to_evaluation(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
    run_name: str | None = None,
) -> DataFrame:
    """Run the ingest, index and evaluate stages and return their metrics as a single row.

    A stage is complete once its metrics are written. Rerunning with the same workspace and
    ``run_name`` skips completed stages; a new ``run_name`` reruns all of them. ``run_name`` defaults
    to a fingerprint of the input files and models, so a new export starts a new run.
    """
    workspace = open_workspace(spark, workspace)
    run_name = run_name or _fingerprint_inputs(spark, data_dir, models)
    stage_metrics = []
    for stage_name, stage in STAGES.items():
        path = workspace.path("runs", run_name, stage_name)
        if latest_version_folder(spark, path):
            logger.info(
                "Run %s: skipping stage %s, which finished earlier.",
                run_name,
                stage_name,
            )
            stage_metrics.append(read_latest_version(spark, path))
        else:
            logger.info("Run %s: starting stage %s.", run_name, stage_name)
            stage_metrics.append(
                write_version(stage(spark, data_dir, workspace, models), path)
            )
    return create_single_row_df(
        spark,
        *[
            df.select(col).scalar().alias(col)
            for df in stage_metrics
            for col in df.columns
        ]
    )


def evaluate_synthetic_questions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Index an unlabelled corpus, generate synthetic questions from it and evaluate the baseline program on them."""
    workspace = open_workspace(spark, workspace)
    index = store_index(read_table(spark, data_dir, "doc_chunks"), workspace, models)
    synthesize_eval_set(spark, data_dir, workspace, models)
    eval_set = scan_table(
        spark, workspace.catalog, workspace.schema, workspace.eval_table
    )
    results = record_evaluation(eval_set, BASELINE_PROGRAM, index, workspace, models)
    return results.select("eval_id", "question", "response", "correct", "doc_recall")
