"""Tests for pluggable models. The chat messages, endpoint URL and token are synthetic test data."""

import io
import json
import time
import urllib.request
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from askloom.models import Models, dry_run
from askloom.models.batch import BatchModel, Busy, CallLimits, ModelUnavailable, Refused
from askloom.models.embedders import ModelEmbedder
from askloom.models.hosted import Endpoint, hosted_models
from askloom.models.judges import ChatJudge
from askloom.models.language import ChatModel
from askloom.models.writers import ChatInstructionWriter, ChatQuestionWriter
from askloom.operators.evaluation import judge_correctness
from askloom.operators.index import IndexNotReady
from askloom.plans import evaluation, hosted, indexing, optimization, release, search
from askloom.sources.catalog import restore_table
from askloom.sources.folders import read_latest_version
from tests.odd_tables import chat, make_request_row
from tests.support import create_df, to_sorted_tuples, write_tables

NO_BACKOFF_LIMITS = CallLimits(concurrency=2, batch_size=4, first_backoff_s=0)
UNBATCHED_LIMITS = replace(NO_BACKOFF_LIMITS, batch_size=1)


def model(client, counter=None, limits=NO_BACKOFF_LIMITS):
    """Wrap a client in a BatchModel, optionally counting its inputs in an accumulator."""

    def counting_client(inputs):
        if counter is not None:
            counter.add(len(inputs))
        return client(inputs)

    return BatchModel("test/model", lambda: counting_client, limits)


def make_failing_client(client, trigger_text, error_type=Refused):
    def failing_client(inputs):
        if any(trigger_text in str(item) for item in inputs):
            raise error_type(trigger_text)
        return client(inputs)

    return failing_client


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


def test_row_failures_are_isolated_and_null_inputs_are_skipped(spark):
    def divide(numbers):
        assert len(numbers) <= NO_BACKOFF_LIMITS.batch_size
        return ["text" if n == 3 else None if n == 4 else 12 // n for n in numbers]

    df = create_df(spark, "n bigint", [(n,) for n in [None, *range(13)]])
    result = {
        row.n: row
        for row in model(divide)
        .call(df, F.col("n"), "bigint", "value", "error")
        .collect()
    }
    assert {n: row.value for n, row in result.items() if not row.error} == {
        None: None
    } | {n: 12 // n for n in range(13) if n not in (0, 3, 4)}
    assert result[0].error.startswith("ZeroDivisionError")


def test_transient_failures_are_retried_and_refusals_are_not(spark, calls):
    seen_inputs = []

    def flaky_client(inputs):
        seen_inputs.extend(inputs)
        if seen_inputs.count(inputs[0]) < 3:
            raise ConnectionError("busy")
        return inputs

    df = create_df(spark, "text string", [("good",), ("bad",)])
    result_df = model(
        make_failing_client(flaky_client, "bad"), calls, UNBATCHED_LIMITS
    ).call(df, F.col("text"), "string", "value", "error")
    assert to_sorted_tuples(result_df) == [
        ("bad", None, "Refused: bad"),
        ("good", "good", None),
    ]
    assert result_df.filter("error IS NULL").count() == 1
    assert calls.value == 3 + 1


def test_rate_limit_is_shared_across_tasks(spark):
    limits = CallLimits(concurrency=2, batch_size=1, inputs_per_second=20)
    timing_model = model(
        lambda inputs: [(TaskContext.get().partitionId(), time.time())], limits=limits
    )
    timings_df = timing_model.call(
        spark.range(20, numPartitions=1),
        F.col("id"),
        "struct<task: int, at: double>",
        "call",
        "error",
    )
    task_durations = (
        timings_df.groupBy("call.task")
        .agg(F.max("call.at") - F.min("call.at"))
        .collect()
    )
    assert len(task_durations) == 2 and all(
        seconds >= 0.89 for _, seconds in task_durations
    )


def test_endpoint_uses_openai_compatible_request_and_response_formats(monkeypatch):
    sent_requests = []
    responses = [
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]},
        {"choices": [{"message": {"content": "Hello"}}]},
    ]

    def urlopen(request, timeout):
        sent_requests.append(
            (request.get_header("Authorization"), json.loads(request.data))
        )
        return io.BytesIO(json.dumps(responses[len(sent_requests) - 1]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setenv("TEST_MODEL_TOKEN", "made-up")
    endpoint = Endpoint("https://models.example/v1", "m", "TEST_MODEL_TOKEN")
    prompt = [{"role": "user", "content": "Hi"}]
    assert endpoint.embed(["a", "b"]) == [[1.0], [2.0]]
    assert endpoint.chat([prompt]) == ["Hello"]
    assert sent_requests == [
        ("Bearer made-up", {"model": "m", "input": ["a", "b"]}),
        ("Bearer made-up", {"model": "m", "messages": prompt}),
    ]


@pytest.mark.parametrize(
    ("code", "raised"),
    [
        (400, Refused),
        (401, ModelUnavailable),
        (404, ModelUnavailable),
        (429, HTTPError),
        (503, HTTPError),
    ],
)
def test_only_permanent_client_errors_are_non_retryable(monkeypatch, code, raised):
    def urlopen(request, timeout):
        raise HTTPError(request.full_url, code, "no", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    with pytest.raises(raised):
        Endpoint("https://models.example/v1", "m").embed(["a"])


def test_retry_after_header_is_respected(spark, monkeypatch):
    def urlopen(request, timeout):
        raise HTTPError(request.full_url, 429, "slow down", {"Retry-After": "1"}, None)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    with pytest.raises(Busy) as exc_info:
        Endpoint("https://models.example/v1", "m").embed(["a"])
    retry_after_s = exc_info.value.seconds
    attempt_times = []

    def measure_retry_delay(inputs):
        attempt_times.append(time.monotonic())
        if len(attempt_times) == 1:
            raise Busy("slow down", retry_after_s)
        return [attempt_times[1] - attempt_times[0]]

    assert (
        model(measure_retry_delay)
        .call(spark.range(1), F.col("id"), "double", "waited", "error")
        .first()
        .waited
        >= 1
    )


@pytest.mark.parametrize("failure", [ModelUnavailable, ConnectionError])
@pytest.mark.parametrize(
    "job", [hosted.optimize_with_hosted_models, release.promote_best_program]
)
def test_no_program_is_saved_or_released_when_model_fails(
    spark, odd_dir, workspace, job, failure
):
    def fail(prompts):
        raise failure("calls failed")

    with pytest.raises(Exception, match="calls failed"):
        job(spark, odd_dir, workspace, Models(language_model=ChatModel(model(fail))))
    assert not Path(workspace.path("programs")).exists()


def test_interrupted_embedding_run_keeps_most_progress_with_default_settings(
    spark, sample_dir, workspace, tmp_path
):
    def run(stop_after):
        def embed(texts):
            with (tmp_path / "calls").open("a") as counter_file:
                if counter_file.tell() >= stop_after:
                    raise ModelUnavailable("stopped")
                counter_file.write("." * len(texts))
            return dry_run.embed(texts)

        return hosted.embed_with_hosted_model(
            spark, sample_dir, workspace, Models(ModelEmbedder(model(embed)))
        )

    with pytest.raises(Exception, match="stopped"):
        run(stop_after=400)
    run(stop_after=10_000)
    n_texts = (
        spark.table("askloom.chunk_vectors")
        .select("page_content")
        .dropna()
        .distinct()
        .count()
    )
    assert 0 <= (tmp_path / "calls").stat().st_size - n_texts < 200


def test_only_changed_cases_are_rejudged(spark, tmp_path, workspace, calls):
    attempts = [
        {"attempt_id": n, "eval_id": n, "response": "red apple"} for n in (1, 2)
    ]
    models = Models(judge=ChatJudge(model(dry_run.judge, calls)))
    for expected_response, verdict in [("red apple", "YES"), ("blue whale", "NO")]:
        eval_set = [
            (1, chat("q"), "red apple", []),
            (2, chat("q"), expected_response, []),
        ]
        data_dir = write_tables(
            tmp_path / expected_response, judged_responses=attempts, eval_set=eval_set
        )
        verdicts_df = hosted.judge_with_hosted_model(spark, data_dir, workspace, models)
        assert [row[:2] for row in to_sorted_tuples(verdicts_df)] == [
            (1, "YES"),
            (2, verdict),
        ]
    assert calls.value == 3


def test_answers_are_cached_per_run_and_context(spark, tmp_path, workspace, calls):
    def answer_and_count_calls(page_content, run_name):
        calls.value, entries = 0, [(1, page_content, None, "old", None)]
        data_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        write_tables(
            data_dir,
            index_entries=entries,
            inference_log=[make_request_row(1, chat("Quota?"))],
            saved_programs=[],
        )
        models = Models(language_model=ChatModel(model(dry_run.answer, calls)))
        answers_df = hosted.answer_with_hosted_model(
            spark, str(data_dir), workspace, models, run_name
        )
        return answers_df.first().response, calls.value

    assert (
        answer_and_count_calls("Quota one.", None)
        == answer_and_count_calls("Quota one.", None)
        == ("Quota one.", 1)
    )
    assert answer_and_count_calls("Quota one.", "run-1") == ("Quota one.", 0)
    assert answer_and_count_calls("Quota two.", "run-1") == ("Quota two.", 1)


def test_endpoints_are_configured_from_spark_conf(spark):
    session = spark.newSession()
    for name, value in {
        "url": "https://models.example/v1",
        "model": "big",
        "inputsPerSecond": "2.5",
    }.items():
        session.conf.set(f"spark.askloom.chat.{name}", value)
    models = hosted_models(session)
    assert (models.language_model.model_id, models.judge.model_id) == (
        "big",
        "dry-run-judge",
    )
    assert models.language_model.model.limits.inputs_per_second == 2.5
    assert (
        models.language_model.model.connect().__self__.url
        == "https://models.example/v1"
    )


def test_chat_judge_counts_only_explicit_yes_as_correct(spark):
    replies = ["Yes, it matches.", "**NO**", "Not sure", "bad", None]
    echo_client = make_failing_client(
        lambda prompts: [
            prompt[-1]["content"].rpartition("Response: ")[2] for prompt in prompts
        ],
        "bad",
    )
    df = create_df(
        spark,
        "question string, response string, expected_response string",
        [("q", r, "e") for r in replies],
    )
    judged = {
        row.response: row
        for row in judge_correctness(df, ChatJudge(model(echo_client))).collect()
    }
    assert [judged[reply].verdict for reply in replies] == [
        "YES",
        "NO",
        "UNKNOWN",
        None,
        "NO",
    ]
    assert [judged[reply].correct for reply in replies] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert judged["bad"].judge_error == "Refused: bad"


def test_existing_embeddings_from_same_model_are_reused(spark, odd_dir, calls):
    embedder = ModelEmbedder(replace(model(dry_run.embed, calls), model_id="embed-v2"))
    assert (
        search.similarity_search(
            spark, odd_dir, models=Models(embedder=embedder)
        ).count()
        == 5
    )
    n_queries = 1
    n_stale_vectors = 1
    n_missing_vectors = 1
    assert calls.value == n_queries + n_stale_vectors + n_missing_vectors


def test_index_with_failed_embeddings_does_not_replace_previous_index(
    spark, odd_dir, workspace
):
    indexing.build_vector_index(spark, odd_dir, workspace)
    models = Models(
        embedder=ModelEmbedder(model(make_failing_client(dry_run.embed, "bucket")))
    )
    with pytest.raises(IndexNotReady, match="'n_stale': 2"):
        indexing.build_vector_index(spark, odd_dir, workspace, models)
    for index_df in spark.table("askloom.chunk_index"), restore_table(
        spark, workspace, workspace.index_table
    ):
        assert index_df.first().model_id == "token-hash-256"


def test_question_embedding_failure_is_reported_or_raised(spark, odd_dir):
    models = replace(
        hosted_models(spark),
        embedder=ModelEmbedder(
            model(make_failing_client(dry_run.embed, "What marker"))
        ),
    )
    answers = {
        row.request_id: row
        for row in hosted.answer_with_hosted_model(
            spark, odd_dir, models=models
        ).collect()
    }
    assert (answers[3].response, answers[3].error) == (None, "Refused: What marker")
    assert "gateway token" in answers[1].response
    with pytest.raises(Exception, match="Refused: What marker"):
        search.retrieve_topk(spark, odd_dir, models)


def test_hosted_embedding_deduplicates_texts_and_reruns_only_failures(
    spark, odd_dir, workspace, calls
):
    def run(client):
        calls.value = 0
        models = Models(embedder=ModelEmbedder(model(client, calls, UNBATCHED_LIMITS)))
        return hosted.embed_with_hosted_model(
            spark, odd_dir, workspace, models
        ).collect()

    assert {
        row.unique_chunk_index
        for row in run(make_failing_client(dry_run.embed, "bucket"))
        if row.error
    } == {2, 20}
    assert calls.value == 6
    entries = run(dry_run.embed)
    assert calls.value == 1
    assert len(entries) == 9 and not any(row.error for row in entries)
    assert [
        row.unique_chunk_index
        for row in entries
        if row.n_dimensions != dry_run.EMBEDDING_SLOTS
    ] == [6]


def test_dry_run_judge_matches_offline_judge(spark, sample_dir):
    dry_run_df = hosted.judge_with_hosted_model(spark, sample_dir).select(
        "attempt_id", "correct"
    )
    offline_df = hosted.judge_with_hosted_model(
        spark, sample_dir, models=Models()
    ).select("attempt_id", "correct")
    assert to_sorted_tuples(dry_run_df) == to_sorted_tuples(offline_df)


def test_question_writer_receives_guidelines_and_failures_are_quarantined(
    spark, odd_dir, workspace
):
    def generate_questions(prompts):
        assert all(
            "A help desk." in p[0]["content"] and "Be short." in p[0]["content"]
            for p in prompts
        )
        reply = "Question: Why?\nAnswer: Because.\nReally."
        return [
            "I refuse." if "widget1" in prompt[1]["content"] else reply
            for prompt in prompts
        ]

    models = Models(question_writer=ChatQuestionWriter(model(generate_questions)))
    eval_set_df = evaluation.synthesize_eval_set(
        spark, odd_dir, workspace, models, "A help desk.", "Be short."
    )
    assert to_sorted_tuples(
        eval_set_df.select("question", "expected_response").distinct()
    ) == [("Why?", "Because.\nReally.")]
    quarantined_df = read_latest_version(spark, workspace.path("quarantine/evals"))
    assert to_sorted_tuples(quarantined_df.select("error").distinct()) == [
        ("missing_field",)
    ]
    assert eval_set_df.count() + quarantined_df.count() == 100
    refusing_models = Models(
        question_writer=ChatQuestionWriter(
            model(make_failing_client(generate_questions, "Passage"))
        )
    )
    flaky_models = Models(
        question_writer=ChatQuestionWriter(
            model(make_failing_client(generate_questions, "widget2", ConnectionError))
        )
    )
    for failing_models in (refusing_models, flaky_models):
        with pytest.raises(RuntimeError, match="of the passages"):
            evaluation.synthesize_eval_set(
                spark, odd_dir, workspace, failing_models, "A help desk.", "Be short."
            )
    assert spark.table("askloom.eval_set").count() == eval_set_df.count()


def test_chat_model_can_propose_instructions(spark, sample_dir):
    models = Models(
        instruction_writer=ChatInstructionWriter(model(dry_run.write_instructions))
    )
    proposals = optimization.propose_instructions(spark, sample_dir, models).collect()
    assert len(proposals) == 3
    assert all(
        row.instructions == f"Emphasize {row.terms.replace(' ', ', ')}."
        for row in proposals
    )
