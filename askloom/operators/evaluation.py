"""Run programs on questions with known answers and judge the responses.

A case is a row of ``example_id``, ``question``, ``expected_response`` and retrieved ``context``.
Retrieval does not depend on the prompt, so cases are built once and reused across programs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, is_true
from askloom.functions.text import intersection_size, tokens
from askloom.limits import get_size_limit
from askloom.models import Models
from askloom.models.batch import ModelUnavailable, is_failed_call
from askloom.models.embedders import Embedder
from askloom.models.judges import Judge
from askloom.operators.answering import generate_responses
from askloom.operators.requests import extract_last_message
from askloom.operators.retrieval import retrieve_context
from askloom.program import DEFAULT_K, Program
from askloom.session import materialize, materialize_with_metrics, get_task_slots


def is_yes(verdict_col: str = "verdict") -> Column:
    """Return true only if the verdict is exactly ``YES``."""
    return is_true(F.col(verdict_col) == "YES")


def expected_pages() -> Column:
    """Return a question's distinct expected page URIs as a non-null array."""
    return F.array_distinct(F.array_compact(F.coalesce("expected_doc_uris", F.array())))


def doc_recall(expected: ColumnOrName, retrieved: ColumnOrName) -> Column:
    """Return the fraction of ``expected_pages`` that were retrieved, or null if none are expected."""
    return F.try_divide(
        intersection_size(expected, F.coalesce(retrieved, F.array())),
        F.array_size(expected),
    )


def judge_correctness(df: DataFrame, judge: Judge) -> DataFrame:
    """Add the judge's ``verdict`` and a ``correct`` flag for each ``response``."""
    return judge.assess(df).withColumn("correct", is_yes())


def _normalize_examples(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "question": F.col("inputs.question"),
            "expected_response": F.col("labels.response"),
        }
    )


def _normalize_eval_set(eval_set: DataFrame) -> DataFrame:
    return (
        extract_last_message(eval_set)
        .drop("messages")
        .withColumnRenamed("eval_id", "example_id")
    )


def build_example_cases(
    examples: DataFrame, index: DataFrame, embedder: Embedder, k: int = DEFAULT_K
) -> DataFrame:
    """Build cases from examples. The label is only exposed to the judge."""
    return retrieve_context(
        _normalize_examples(examples), "example_id", index, embedder, k
    )


def _num_case_partitions(cases: DataFrame, n_cases: int) -> int:
    task_slots = get_task_slots(cases.sparkSession)
    return task_slots * max(
        math.ceil(n_cases / (task_slots * get_size_limit(cases, "casesPerTask"))), 1
    )


def materialize_cases(cases: DataFrame, n_cases: int | None = None) -> DataFrame:
    """Materialize cases in balanced partitions, the same number per core, so later passes leave no cores idle.

    ``n_cases`` determines the partition count. Omit it if the cases are already partitioned this way.
    """
    return materialize(
        cases
        if n_cases is None
        else cases.repartition(_num_case_partitions(cases, n_cases), "example_id")
    )


def build_tuning_and_eval_cases(
    examples: DataFrame,
    eval_set: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    k: int,
) -> tuple[DataFrame, DataFrame]:
    """Build materialized cases from examples and from evaluation records in a single pass over the index."""
    string_id = F.col("example_id").cast("string")
    held_out = _normalize_eval_set(eval_set).withColumns(
        {"example_id": string_id, "held_out": F.lit(True)}
    )
    combined = (
        _normalize_examples(examples)
        .withColumn("example_id", string_id)
        .unionByName(held_out, allowMissingColumns=True)
    )
    # Example and evaluation IDs can collide, so assign a surrogate key and materialize to keep it stable.
    numbered, n_cases = materialize_with_metrics(
        combined.withColumn("case_no", F.monotonically_increasing_id())
    )
    with_context = retrieve_context(
        numbered,
        "case_no",
        index,
        embedder,
        k,
        n_parts=_num_case_partitions(numbered, n_cases),
    )
    cases = materialize_cases(with_context.drop("case_no"))
    return cases.filter(F.col("held_out").isNull()), cases.filter("held_out")


def assess_programs(
    cases: DataFrame, programs: Sequence[Program], models: Models
) -> DataFrame:
    """Return one row per case and program, with ``program_id``, ``response``, ``error`` and ``correct``."""
    # Tokenize once for all programs. The column is pruned if the judge does not read it.
    cases = cases.withColumn("expected_tokens", tokens("expected_response"))
    judged = judge_correctness(
        generate_responses(cases, models.language_model, programs), models.judge
    ).drop("expected_tokens")
    return judged.withColumns(
        {
            "program_id": F.col("program.program_id"),
            "error": F.coalesce("error", "judge_error"),
        }
    )


def evaluate_program(
    eval_set: DataFrame, program: Program, index: DataFrame, models: Models, run_id: int
) -> DataFrame:
    """Answer every evaluation question and assess both the response and the retrieval."""
    cases = retrieve_context(
        _normalize_eval_set(eval_set), "example_id", index, models.embedder, program.k
    )
    return assess_programs(cases, [program], models).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("example_id").alias("eval_id"),
        F.xxhash64(F.lit(run_id), "example_id").alias("attempt_id"),
        F.now().alias("finished_at"),
        "program_id",
        "question",
        "response",
        F.col("error").alias("error_text"),
        F.col("context.source").alias("retrieved_uris"),
        "verdict",
        "correct",
        doc_recall(expected_pages(), "context.source").alias("doc_recall"),
    )


def summarize_run(results: DataFrame) -> DataFrame:
    """Compute question and error counts, accuracy and mean document recall per run. Failures count as incorrect."""
    return results.groupBy("run_id").agg(
        F.count("*").alias("n_questions"),
        F.count("error_text").alias("n_errors"),
        F.count_if("correct").alias("n_correct"),
        (F.count_if("correct") / F.count("*")).alias("accuracy"),
        F.avg("doc_recall").alias("mean_doc_recall"),
    )


def judged_responses(cases: DataFrame, program: Program, models: Models) -> DataFrame:
    """Return a program's ``response`` and ``correct`` flag per case, materialized to avoid repeating model calls.

    Release decisions depend on these results, so any failed call raises instead of counting as a wrong answer.
    """
    judged = assess_programs(cases, [program], models).select(
        "example_id", "response", "correct", "error"
    )
    judged, n_failed = materialize_with_metrics(
        judged, F.count_if(is_failed_call("error"))
    )
    if n_failed:
        raise ModelUnavailable(
            f"{n_failed} calls failed under program {program.program_id}."
        )
    return judged.drop("error")


def pair_responses(incumbent: DataFrame, challenger: DataFrame) -> DataFrame:
    """Join two ``judged_responses`` results by case into ``incumbent`` and ``challenger`` structs."""
    outcome = F.struct("response", "correct")
    return incumbent.select("example_id", outcome.alias("incumbent")).join(
        challenger.select("example_id", outcome.alias("challenger")), "example_id"
    )


def evaluate_release_gate(paired_responses: DataFrame) -> DataFrame:
    """Aggregate ``pair_responses`` output into one row. The challenger is ``promoted`` if wins exceed losses."""
    incumbent_correct = F.col("incumbent.correct")
    challenger_correct = F.col("challenger.correct")
    return paired_responses.agg(
        F.count("*").alias("n_questions"),
        F.count_if(incumbent_correct).alias("incumbent_correct"),
        F.count_if(challenger_correct).alias("challenger_correct"),
        F.count_if(challenger_correct & ~incumbent_correct).alias("n_wins"),
        F.count_if(incumbent_correct & ~challenger_correct).alias("n_losses"),
    ).withColumn("promoted", F.col("n_wins") > F.col("n_losses"))
