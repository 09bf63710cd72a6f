"""Jobs that prepare curated examples and optimize programs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import join_with_commas
from askloom.models import OFFLINE_MODELS, Models
from askloom.operators import candidates, examples, optimization
from askloom.operators.evaluation import build_example_cases, materialize_cases
from askloom.operators.examples import filter_split
from askloom.plans.inputs import load_curated, load_programs, load_searchable_entries
from askloom.program import (
    BASELINE_PROGRAM,
    Program,
    iterate_programs,
    create_programs_df,
)
from askloom.sources.folders import write_version
from askloom.sources.program_files import save_program, state_json
from askloom.sources.qa_sheets import read_qa_csv
from askloom.sources.tables import read_table
from askloom.sources.uploads import land_sheets
from askloom.workspace import Workspace, open_workspace

CURATED_EXAMPLES_PATH = "examples/curated"
OPTIMIZED_PROGRAM_PATH = "programs/optimized"


def _load_curated_cases(
    spark: SparkSession, data_dir: str, models: Models, k: int
) -> DataFrame:
    curated = load_curated(spark, data_dir)
    index = load_searchable_entries(spark, data_dir, models)
    return materialize_cases(
        build_example_cases(curated, index, models.embedder, k), curated.count()
    )


def read_qa_sheets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read the uploaded CSV sheets, assigning each record an ID derived from its sheet and row position."""
    landing_path = open_workspace(spark, workspace).path("landing/sheets")
    return read_qa_csv(
        spark, land_sheets(read_table(spark, data_dir, "upload_lines"), landing_path)
    )


def load_curated_examples(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read the uploaded CSV sheets, apply a 70/30 train/validation split and write the records as examples."""
    workspace = open_workspace(spark, workspace)
    records = examples.split_train_val(
        read_qa_sheets(spark, data_dir, workspace), key="example_id"
    )
    curated = examples.to_examples(
        records, {"Question": "question", "Answer": "response"}
    )
    saved_examples = write_version(curated, workspace.path(CURATED_EXAMPLES_PATH))
    return saved_examples.select("inputs.question", "labels.response", "split")


def split_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the curated pairs 70/30 by key hash, so assignments are stable across clusters and as rows are added."""
    curated = load_curated(spark, data_dir)
    return curated.select(
        F.col("example_id").alias("qa_id"),
        "inputs.question",
        "labels.response",
        "split",
    )


def sample_labeled_demos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three sets of four labelled training pairs to use as few-shot demos."""
    demos = candidates.sample_labeled_demos(
        filter_split(load_curated(spark, data_dir), "train")
    )
    return demos.select(
        "set_no", "demo_no", F.col("example_id").alias("qa_id"), "question", "response"
    )


def bootstrap_demos(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Build three demo sets from the baseline program's correct training answers and write them with their context."""
    train = filter_split(load_curated(spark, data_dir), "train")
    cases = build_example_cases(
        train, load_searchable_entries(spark, data_dir, models), models.embedder
    )
    demos = candidates.bootstrap_demos(
        cases, BASELINE_PROGRAM, models
    ).withColumnRenamed("example_id", "qa_id")
    return write_version(demos, open_workspace(spark, workspace).path("demos")).select(
        "set_no",
        "demo_no",
        "qa_id",
        "question",
        "response",
        join_with_commas("context.chunk_id").alias("chunk_ids"),
    )


def propose_instructions(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Generate three candidate instructions, each based on topics in the training answers."""
    train = filter_split(load_curated(spark, data_dir), "train")
    return candidates.propose_instructions(
        train, BASELINE_PROGRAM, models.instruction_writer
    ).select(
        "candidate_no",
        F.array_join("terms", " ").alias("terms"),
        "instructions",
        "n_supporting",
    )


def record_search(
    programs: list[Program], scores: DataFrame, workspace: Workspace, run_name: str
) -> DataFrame:
    """Write the candidates' scores and serialized state under ``run_name``, and save the best (``chosen``) program."""
    spark = scores.sparkSession
    best_id = optimization.best_program_id(scores)
    save_program(spark, programs[best_id], workspace.path(OPTIMIZED_PROGRAM_PATH))
    states = create_programs_df(spark, programs).select(
        "program_id", state_json(F.col("program")).alias("state_json")
    )
    results = (
        states.join(scores, "program_id")
        .withColumns(
            {"chosen": F.col("program_id") == best_id, "run_name": F.lit(run_name)}
        )
        .withColumnsRenamed({"program_id": "candidate_id", "n_pairs": "n_val"})
    )
    return write_version(results, workspace.path("optimizations", run_name))


def optimize_program(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
    run_name: str = "grid_search",
) -> DataFrame:
    """Grid-search three instructions and three demo sets on the validation split, and save the best program."""
    cases = _load_curated_cases(spark, data_dir, models, BASELINE_PROGRAM.k)
    programs, scores = optimization.optimize_program(BASELINE_PROGRAM, cases, models)
    results = record_search(
        programs, scores, open_workspace(spark, workspace), run_name
    )
    return results.select("candidate_id", "state_json", "n_val", "n_correct", "chosen")


def score_candidates(
    spark: SparkSession, data_dir: str, models: Models = OFFLINE_MODELS
) -> DataFrame:
    """Score every valid saved program on all curated pairs."""
    programs, max_k = load_programs(spark, data_dir)
    cases = _load_curated_cases(spark, data_dir, models, max_k)
    return optimization.score_candidates(
        iterate_programs(programs), cases, models
    ).drop("n_errors")


def race_candidates(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models = OFFLINE_MODELS,
) -> DataFrame:
    """Find a near-optimal saved program, pruning low scorers early to reduce model calls. Write each round's scores."""
    programs, max_k = load_programs(spark, data_dir)
    cases = _load_curated_cases(spark, data_dir, models, max_k)
    round_scores = write_version(
        optimization.race_programs(programs, cases, models),
        open_workspace(spark, workspace).path("races"),
    )
    best_program = (
        round_scores.orderBy(F.desc("round_no"), F.desc("n_correct"), "program_id")
        .limit(1)
        .select("program_id")
    )
    return (
        round_scores.groupBy("program_id")
        .agg(
            F.count("*").alias("n_rounds"),
            F.max("n_pairs").alias("n_scored"),
            F.max("n_correct").alias("n_correct"),
        )
        .withColumn("chosen", F.col("program_id") == best_program.scalar())
    )
