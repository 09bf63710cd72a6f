"""Jobs that analyse recorded evaluation runs and calibrate lightweight judges against the recorded verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.text import token_f1
from askloom.models import OFFLINE_MODELS, Models
from askloom.models.learned import with_judge_features
from askloom.operators import evaluation, runs
from askloom.operators.cross_fit import cross_fit
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace

CORRECTNESS_JUDGE_PATH = "models/correctness_judge"


def _read_final_attempts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return runs.get_final_attempts(
        read_table(spark, data_dir, "judged_responses"), *columns
    )


def _read_attempts_with_recall(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    final_attempts = _read_final_attempts(spark, data_dir, "retrieved_uris", *columns)
    return runs.with_expected_pages(
        final_attempts, read_table(spark, data_dir, "eval_set")
    )


def _read_labelled_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = read_table(spark, data_dir, "judged_responses", spread=True)
    return runs.get_labelled_attempts(attempts, read_table(spark, data_dir, "eval_set"))


def judge_correctness(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Re-judge every recorded response and return its token F1, new verdict and recorded verdict."""
    attempts = read_table(spark, data_dir, "judged_responses", spread=True)
    cases = runs.with_expected_response(
        attempts, read_table(spark, data_dir, "eval_set")
    )
    judged = evaluation.judge_correctness(cases, models.judge)
    f1 = (
        F.col("f1")
        if "f1" in judged.columns
        else token_f1("response", "expected_response")
    )
    return judged.select(
        "attempt_id",
        f1.alias("f1"),
        "correct",
        evaluation.is_yes("hosted_verdict").alias("hosted_correct"),
    )


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute question count, error count, accuracy and document recall per run."""
    return evaluation.summarize_run(
        _read_attempts_with_recall(spark, data_dir, "error_text")
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's wins and losses against every earlier run, paired by question."""
    return runs.compare_runs(_read_final_attempts(spark, data_dir))


def accuracy_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy gain over the first run, with a confidence interval and significance flag."""
    return runs.compute_gain_intervals(_read_final_attempts(spark, data_dir))


def retrieval_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall and mean reciprocal rank per run for k from 1 to 5."""
    return runs.compute_recall_at_k(_read_attempts_with_recall(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's outcomes, attributing incorrect answers to errors, retrieval or generation."""
    return runs.compute_outcome_shares(
        _read_attempts_with_recall(spark, data_dir, "verdict", "error_text")
    )


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each evaluation question across runs to identify persistent failures, flakiness and regressions."""
    return runs.build_question_history(
        _read_final_attempts(spark, data_dir), read_table(spark, data_dir, "eval_set")
    )


def judge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token-overlap judge's confusion matrix against the recorded verdicts at each threshold."""
    return runs.threshold_sweep(_read_labelled_attempts(spark, data_dir))


def train_correctness_judge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save a lightweight judge on the recorded verdicts. Returns an out-of-fold prediction per attempt."""
    examples = with_judge_features(_read_labelled_attempts(spark, data_dir))
    scored, model = cross_fit(
        examples.select("attempt_id", "eval_id", "label", "features"), group="eval_id"
    )
    model.save(spark, open_workspace(spark, workspace).path(CORRECTNESS_JUDGE_PATH))
    probability = F.col("chance")
    return scored.select(
        "attempt_id",
        "label",
        probability.alias("p_correct"),
        (probability >= 0.5).alias("predicted"),
    )
