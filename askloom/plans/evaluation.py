"""Jobs that build the evaluation set and evaluate programs against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.models import OFFLINE_MODELS, Models
from askloom.models.batch import is_failed_call
from askloom.operators import examples
from askloom.operators.evaluation import evaluate_program, summarize_run
from askloom.operators.requests import extract_last_message
from askloom.plans.inputs import load_searchable_entries
from askloom.program import BASELINE_PROGRAM, Program
from askloom.session import materialize_with_metrics
from askloom.sources import catalog
from askloom.sources.folders import next_version, write_version
from askloom.sources.program_files import get_latest_program
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace

RUN_RESULTS_PATH = "evaluations/results"
RUN_SUMMARIES_PATH = "evaluations/summaries"
MAX_SYNTHESIS_FAILURE_RATE = 0.5


def save_eval_set(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save the nested evaluation records as a catalog table and return a flattened view of that table."""
    saved_eval_set = catalog.save_eval_set(
        spark, read_table(spark, data_dir, "eval_set"), open_workspace(spark, workspace)
    )
    return extract_last_message(saved_eval_set).select(
        "eval_id",
        F.array_size("messages").cast("bigint").alias("n_messages"),
        "question",
        "expected_response",
        F.array_join("expected_doc_uris", "\n").alias("doc_uris"),
    )


def project_eval_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the chunk table to the document schema used to generate evaluation questions."""
    return examples.project_eval_docs(read_table(spark, data_dir, "doc_chunks"))


def synthesize_eval_set(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
    agent_description: str = examples.AGENT_DESCRIPTION,
    guidelines: str | None = None,
) -> DataFrame:
    """Generate 100 questions from the corpus and save them as the evaluation table, so later runs use the same set.

    Rows where question generation failed are quarantined. If any model call fails, or most passages yield
    no question, the job fails and the existing table is left unchanged.
    """
    workspace = open_workspace(spark, workspace)
    docs = project_eval_docs(spark, data_dir)
    generated_evals, failure_rate, n_failed_calls = materialize_with_metrics(
        examples.synthesize_evals(
            docs,
            models.question_writer,
            examples.NUM_EVALS,
            agent_description,
            guidelines,
        ),
        F.avg(F.col("error").isNotNull().cast("int")),
        F.count_if(is_failed_call("error")),
    )
    failures = write_version(
        generated_evals.dropna(subset="error"), workspace.path("quarantine/evals")
    )
    if n_failed_calls or failure_rate > MAX_SYNTHESIS_FAILURE_RATE:
        raise RuntimeError(
            f"The writer failed on {failure_rate:.0%} of the passages: {failures.first().error}"
        )
    saved_eval_set = catalog.save_eval_set(
        spark, generated_evals.filter(F.col("error").isNull()), workspace
    )
    return extract_last_message(saved_eval_set).select(
        F.col("eval_id").alias("eval_no"),
        "question",
        "expected_response",
        F.array_join("expected_doc_uris", "\n").alias("expected_doc_uris"),
    )


def eval_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report evaluation coverage per documentation page: tested, untested, or expected but missing from the corpus."""
    return examples.compute_page_coverage(
        read_table(spark, data_dir, "doc_chunks"),
        read_table(spark, data_dir, "eval_set"),
    )


def record_evaluation(
    eval_set: DataFrame,
    program: Program,
    index: DataFrame,
    workspace: Workspace,
    models: Models,
) -> DataFrame:
    """Evaluate a program under the workspace's next run ID and write the per-question results and run summary."""
    run_id = next_version(eval_set.sparkSession, workspace.path(RUN_RESULTS_PATH))
    results = write_version(
        evaluate_program(eval_set, program, index, models, run_id),
        workspace.path(RUN_RESULTS_PATH),
    )
    write_version(summarize_run(results), workspace.path(RUN_SUMMARIES_PATH))
    return results


def evaluate_plain_program(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Run the baseline program on the evaluation set and score each answer's correctness and document recall."""
    eval_set = read_table(spark, data_dir, "eval_set")
    index = load_searchable_entries(spark, data_dir, models)
    results = record_evaluation(
        eval_set, BASELINE_PROGRAM, index, open_workspace(spark, workspace), models
    )
    return results.select("eval_id", "response", "correct", "doc_recall")


def evaluate_saved_program(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Run the latest valid saved program on the evaluation set. Return an empty DataFrame if there is none."""
    program = get_latest_program(read_table(spark, data_dir, "saved_programs"))
    if program is None:
        return spark.createDataFrame(
            [], "eval_id bigint, program_id bigint, response string, correct boolean"
        )
    eval_set = read_table(spark, data_dir, "eval_set")
    index = load_searchable_entries(spark, data_dir, models)
    results = record_evaluation(
        eval_set, program, index, open_workspace(spark, workspace), models
    )
    return results.select("eval_id", "program_id", "response", "correct")
