"""Program release jobs. A challenger must win on the evaluation set, which is held out from tuning."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.models import OFFLINE_MODELS, Models
from askloom.operators import optimization
from askloom.operators.evaluation import (
    judged_responses,
    evaluate_release_gate,
    pair_responses,
    build_tuning_and_eval_cases,
)
from askloom.operators.feedback import build_weekly_trainsets
from askloom.plans.inputs import load_curated, load_programs, load_searchable_entries
from askloom.plans.optimization import (
    CURATED_EXAMPLES_PATH,
    OPTIMIZED_PROGRAM_PATH,
    load_curated_examples,
    record_search,
)
from askloom.program import BASELINE_PROGRAM, Program, iterate_programs
from askloom.session import materialize
from askloom.sources.folders import (
    latest_version_folder,
    glob_paths,
    read_latest_version,
    write_version,
)
from askloom.sources.program_files import load_program, get_latest_program, save_program
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace

SERVING_PROGRAM_PATH = "programs/serving"
PROMOTION_SCHEMA = """
    program_id bigint, n_questions bigint, plain_correct bigint, best_correct bigint, n_wins bigint,
    n_losses bigint, promoted boolean"""


def load_released_program(spark: SparkSession, workspace: Workspace) -> Program:
    """Load the workspace's latest released program, or the baseline if nothing has been released."""
    path = workspace.path(SERVING_PROGRAM_PATH)
    return (
        load_program(spark, path)
        if latest_version_folder(spark, path)
        else BASELINE_PROGRAM
    )


def _build_tuning_and_eval_cases(
    examples: DataFrame, data_dir: str, models: Models, k: int
) -> tuple[DataFrame, DataFrame]:
    spark = examples.sparkSession
    eval_set = read_table(spark, data_dir, "eval_set")
    index = load_searchable_entries(spark, data_dir, models)
    return build_tuning_and_eval_cases(examples, eval_set, index, models.embedder, k)


def _has_release(spark: SparkSession, workspace: Workspace) -> bool:
    return (
        latest_version_folder(spark, workspace.path(SERVING_PROGRAM_PATH)) is not None
    )


def _next_program_id(spark: SparkSession, data_dir: str, workspace: Workspace) -> int:
    """Return an ID greater than every saved or released program ID, so releases are distinguishable in logs."""
    folders = glob_paths(
        spark, f"{workspace.path(SERVING_PROGRAM_PATH)}/*/program_id=*"
    )
    released_ids = [int(folder.rpartition("=")[2]) for folder in folders]
    max_saved_id = (
        read_table(spark, data_dir, "saved_programs")
        .agg(F.max("program_id"))
        .first()[0]
    )
    return max(BASELINE_PROGRAM.program_id, max_saved_id or 0, *released_ids) + 1


def _evaluate_challenger(
    incumbent: Program,
    challenger: Program,
    eval_cases: DataFrame,
    workspace: Workspace,
    models: Models,
) -> DataFrame:
    """Write both programs' paired responses and return the release gate result, including the ``promoted`` flag."""
    paired = pair_responses(
        judged_responses(eval_cases, incumbent, models),
        judged_responses(eval_cases, challenger, models),
    )
    gate_result = evaluate_release_gate(
        write_version(paired, workspace.path("promotions"))
    )
    ids = {"incumbent_id": incumbent.program_id, "challenger_id": challenger.program_id}
    return materialize(
        gate_result.select(
            *(F.lit(value).cast("bigint").alias(name) for name, value in ids.items()),
            "*",
        )
    )


def _release_if_better(
    challenger: Program, eval_cases: DataFrame, workspace: Workspace, models: Models
) -> DataFrame:
    """Release the challenger only if it outperforms the serving program, and return the decision."""
    spark = eval_cases.sparkSession
    decision = _evaluate_challenger(
        load_released_program(spark, workspace),
        challenger,
        eval_cases,
        workspace,
        models,
    )
    if decision.first().promoted:
        save_program(spark, challenger, workspace.path(SERVING_PROGRAM_PATH))
    return decision


def promote_best_program(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Select the best saved program on the curated Q&A pairs and release it if it outperforms the baseline.

    If another program is already serving, the candidate must outperform that one too.
    """
    workspace = open_workspace(spark, workspace)
    serving_program, (programs, k) = load_released_program(
        spark, workspace
    ), load_programs(spark, data_dir)
    decision = spark.createDataFrame([], PROMOTION_SCHEMA)
    if not programs.isEmpty():
        tuning_cases, eval_cases = _build_tuning_and_eval_cases(
            load_curated(spark, data_dir),
            data_dir,
            models,
            max(k, serving_program.k, BASELINE_PROGRAM.k),
        )
        scores = optimization.score_candidates(
            iterate_programs(programs), tuning_cases, models
        )
        is_best = F.col("program_id") == optimization.best_program_id(scores)
        best_program = Program.from_row(programs.filter(is_best).first().program)
        gate_result = _evaluate_challenger(
            BASELINE_PROGRAM, best_program, eval_cases, workspace, models
        )
        decision = gate_result.drop("incumbent_id").toDF(*decision.columns)
        if gate_result.first().promoted:
            if serving_program == BASELINE_PROGRAM:
                save_program(spark, best_program, workspace.path(SERVING_PROGRAM_PATH))
            elif serving_program != best_program:
                _release_if_better(best_program, eval_cases, workspace, models)
    if not _has_release(spark, workspace):
        save_program(spark, BASELINE_PROGRAM, workspace.path(SERVING_PROGRAM_PATH))
    return decision


def run_sheets_to_release(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Tune a program on the uploaded CSV sheets, reload it, and release it if it outperforms the serving program."""
    workspace = open_workspace(spark, workspace)
    load_curated_examples(spark, data_dir, workspace)
    examples = read_latest_version(spark, workspace.path(CURATED_EXAMPLES_PATH))
    tuning_cases, eval_cases = _build_tuning_and_eval_cases(
        examples,
        data_dir,
        models,
        max(BASELINE_PROGRAM.k, load_released_program(spark, workspace).k),
    )
    candidates, scores = optimization.optimize_program(
        BASELINE_PROGRAM, tuning_cases, models
    )
    record_search(candidates, scores, workspace, "sheets")
    best_program = load_program(spark, workspace.path(OPTIMIZED_PROGRAM_PATH))
    challenger = replace(
        best_program, program_id=_next_program_id(spark, data_dir, workspace)
    )
    return _release_if_better(challenger, eval_cases, workspace, models)


def optimize_from_feedback(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Tune the serving program on each week's approved answers in turn, keeping only improvements.

    Returns one decision per week and releases the last promoted program, if any. Before the workspace's first
    release, tuning starts from the latest saved program, and the result must also outperform the baseline.
    """
    workspace = open_workspace(spark, workspace)
    initial_program = serving_program = load_released_program(spark, workspace)
    if not _has_release(spark, workspace):
        initial_program = (
            get_latest_program(read_table(spark, data_dir, "saved_programs"))
            or serving_program
        )
    inference_log = read_table(spark, data_dir, "inference_log")
    feedback = read_table(spark, data_dir, "review_feedback")
    tuning_cases, eval_cases = _build_tuning_and_eval_cases(
        materialize(build_weekly_trainsets(inference_log, feedback)),
        data_dir,
        models,
        max(initial_program.k, serving_program.k),
    )
    next_id = _next_program_id(spark, data_dir, workspace)
    best_program, decisions = optimization.optimize_weekly(
        initial_program, tuning_cases, eval_cases, models, next_id
    )
    if best_program != initial_program and initial_program == serving_program:
        save_program(spark, best_program, workspace.path(SERVING_PROGRAM_PATH))
    elif best_program != initial_program:
        _release_if_better(best_program, eval_cases, workspace, models)
    return write_version(decisions, workspace.path("weekly_decisions"))
