"""Jobs that call hosted models, where requests are slow, rate-limited and billed.

Endpoints come from the session config (see ``askloom.models.hosted``). If none is configured, the jobs
fall back to a dry-run client, as shown in ``model_id``. Results are checkpointed incrementally, keyed by
a hash of the model input, so a restart only calls the model for missing, changed or failed rows.
"""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import join_with_commas
from askloom.functions.hashing import digest
from askloom.models import Models
from askloom.models.embedders import Embedder
from askloom.models.hosted import hosted_models
from askloom.operators.answering import (
    limit_context,
    generate_responses,
    join_requested_program,
)
from askloom.operators.candidates import build_candidate_grid
from askloom.operators.chunks import CHUNK_COLUMNS, CHUNK_KEY
from askloom.operators.evaluation import build_example_cases, judge_correctness
from askloom.operators.examples import filter_split
from askloom.operators.index import IndexNotReady, build_index, embed_text
from askloom.operators.optimization import guided_search
from askloom.operators.requests import deduplicate_requests, logged_question
from askloom.operators.retrieval import retrieve_context
from askloom.operators.runs import with_expected_response
from askloom.operators.skew import skew_join
from askloom.plans.evaluation import synthesize_eval_set
from askloom.plans.inputs import load_curated, load_programs
from askloom.plans.optimization import record_search
from askloom.program import BASELINE_PROGRAM, programs_literal
from askloom.session import materialize, materialize_with_metrics
from askloom.sources.catalog import overwrite_table
from askloom.sources.folders import next_version, write_version
from askloom.sources.resumable import compute_resumably
from askloom.sources.tables import read_table
from askloom.workspace import Workspace, open_workspace

VECTOR_SCHEMA = "asked binary, embedding array<float>, norm2 double, error string"
ANSWER_SCHEMA = """
    asked binary, request_id bigint, program_id bigint, question string, chunk_ids string, response string,
    error string"""
VERDICT_SCHEMA = (
    "asked binary, attempt_id bigint, verdict string, correct boolean, error string"
)
FINISHED_RUNS_PATH = "hosted/finished_runs"
QUESTION_GUIDELINES = "Ask as a newcomer or a seasoned operator would: briefly, and without quoting the passage."
SEARCH_TRIALS = 6


def _results_path(workspace: Workspace, kind: str, model_id: str) -> str:
    return workspace.path("hosted", kind, quote(model_id, safe=""))


def _input_digest(*columns: str) -> Column:
    return digest(F.to_json(F.struct(*columns))).alias("asked")


@dataclass(frozen=True)
class _CachingEmbedder:
    """Embedder that caches vectors in a workspace, avoiding model calls for duplicate or previously embedded texts."""

    embedder: Embedder
    workspace: Workspace
    number_type = "double"

    @property
    def model_id(self) -> str:
        return self.embedder.model_id

    def embed(self, rows: DataFrame, text_col: str) -> DataFrame:
        def embed_batch(batch: DataFrame) -> DataFrame:
            return self.embedder.embed(batch, text_col).withColumnRenamed(
                "embedding_error", "error"
            )

        keyed_rows = materialize(rows.withColumn("asked", digest(text_col)))
        distinct_texts = keyed_rows.select("asked", text_col).dropna().distinct()
        cache_path = _results_path(self.workspace, "vectors", self.model_id)
        vectors = compute_resumably(
            distinct_texts, "asked", embed_batch, VECTOR_SCHEMA, cache_path
        )
        vectors = vectors.withColumnRenamed("error", "embedding_error")
        return skew_join(
            keyed_rows, vectors, "asked", "left", spread_by=F.struct(*rows.columns)
        ).drop("asked")


def _load_searchable_entries(
    spark: SparkSession, data_dir: str, embedder: Embedder
) -> DataFrame:
    chunks = read_table(spark, data_dir, "index_entries").select(*CHUNK_COLUMNS)
    entries = embed_text(chunks, "page_content", embedder, keep_errors=True)
    index, n_failed = materialize_with_metrics(entries, F.count("embedding_error"))
    if n_failed:
        raise IndexNotReady(
            f"{n_failed} entries could not be embedded. Run again to retry them."
        )
    return index


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Embed and save every valid chunk. Return the vector dimension and squared norm, or the error, for each key."""
    workspace = open_workspace(spark, workspace)
    models = models or hosted_models(spark)
    entries = build_index(
        read_table(spark, data_dir, "doc_chunks"),
        _CachingEmbedder(models.embedder, workspace),
    )
    entries = entries.withColumnRenamed("embedding_error", "error")
    return overwrite_table(entries, workspace, "chunk_vectors").select(
        CHUNK_KEY,
        "model_id",
        F.array_size("embedding").cast("bigint").alias("n_dimensions"),
        "norm2",
        "error",
    )


def answer_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Answer each logged request with its requested program, falling back to the baseline if that one is invalid.

    Responses are not cached across requests or runs: a repeated question is sent to the chat model each time.
    Within a run, checkpointed answers are reused as long as their program and context are unchanged. Omit
    ``run_name`` to resume an interrupted run, or pass the name of a completed run to retry only its failures.
    """
    workspace, models = open_workspace(spark, workspace), models or hosted_models(spark)
    embedder = _CachingEmbedder(models.embedder, workspace)
    model_id = models.language_model.model_id
    index = _load_searchable_entries(spark, data_dir, embedder)
    programs, max_k = load_programs(spark, data_dir)
    requests = deduplicate_requests(
        read_table(spark, data_dir, "inference_log"), "program_id", logged_question()
    )
    retrieved = retrieve_context(
        materialize(requests),
        "request_id",
        index,
        embedder,
        max(max_k, BASELINE_PROGRAM.k),
    )
    program = F.coalesce("program", programs_literal([BASELINE_PROGRAM])[0])
    prompts = limit_context(
        join_requested_program(retrieved, programs, "left").withColumn(
            "program", program
        )
    )

    def answer_batch(batch: DataFrame) -> DataFrame:
        return generate_responses(batch, models.language_model).withColumns(
            {
                "program_id": F.col("program.program_id"),
                "chunk_ids": join_with_commas("context.chunk_id"),
            }
        )

    resolved_run_name = (
        run_name or f"run-{next_version(spark, workspace.path(FINISHED_RUNS_PATH))}"
    )
    keyed_prompts = prompts.select(
        "*", _input_digest("request_id", "question", "program", "context")
    )
    checkpoint_path = (
        f"{_results_path(workspace, 'answers', model_id)}/{resolved_run_name}"
    )
    answers = compute_resumably(
        keyed_prompts, "asked", answer_batch, ANSWER_SCHEMA, checkpoint_path
    ).drop("asked")
    if run_name is None:
        summary = answers.agg(
            F.lit(resolved_run_name).alias("run_name"),
            F.count("error").alias("n_errors"),
        )
        write_version(summary, workspace.path(FINISHED_RUNS_PATH))
    return answers.withColumns(
        {"model_id": F.lit(model_id), "run_name": F.lit(resolved_run_name)}
    )


def judge_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Use the judge model to check each recorded response for semantic equivalence with the expected response."""
    workspace, models = open_workspace(spark, workspace), models or hosted_models(spark)
    responses = read_table(spark, data_dir, "judged_responses")
    attempts = with_expected_response(
        responses, read_table(spark, data_dir, "eval_set")
    )
    input_cols = ("attempt_id", "question", "response", "expected_response")
    verdicts = compute_resumably(
        attempts.select(*input_cols, _input_digest(*input_cols)),
        "asked",
        lambda batch: judge_correctness(batch, models.judge).withColumnRenamed(
            "judge_error", "error"
        ),
        VERDICT_SCHEMA,
        _results_path(workspace, "verdicts", models.judge.model_id),
    )
    return verdicts.drop("asked").withColumn("model_id", F.lit(models.judge.model_id))


def synthesize_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models | None = None,
) -> DataFrame:
    """Generate evaluation questions with the hosted question writer, using an agent description and guidelines."""
    models = models or hosted_models(spark)
    questions = synthesize_eval_set(
        spark, data_dir, workspace, models, guidelines=QUESTION_GUIDELINES
    )
    return questions.withColumn("model_id", F.lit(models.question_writer.model_id))


def optimize_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    models: Models | None = None,
    n_trials: int = SEARCH_TRIALS,
) -> DataFrame:
    """Search instructions and demos over ``n_trials`` trials guided by earlier scores, and save the best program."""
    workspace = open_workspace(spark, workspace)
    models = models or hosted_models(spark)
    embedder = _CachingEmbedder(models.embedder, workspace)
    index = _load_searchable_entries(spark, data_dir, embedder)
    cases = materialize(
        build_example_cases(load_curated(spark, data_dir), index, embedder)
    )
    programs = build_candidate_grid(
        BASELINE_PROGRAM, filter_split(cases, "train"), models
    )
    scores = guided_search(programs, filter_split(cases, "val"), models, n_trials)
    return (
        record_search(programs, scores, workspace, "guided_search")
        .select(
            "trial_no",
            "candidate_id",
            "state_json",
            "n_val",
            "n_correct",
            "n_errors",
            "chosen",
        )
        .withColumn("model_id", F.lit(models.language_model.model_id))
    )
