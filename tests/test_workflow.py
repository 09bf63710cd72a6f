"""Integration tests for jobs that consume each other's output. All manual pages and chat turns are synthetic."""

import pyarrow.parquet as pq
import pytest

from askloom.cli import main
from askloom.models import Models, dry_run
from askloom.models.batch import BatchModel, Refused
from askloom.models.embedders import ModelEmbedder
from askloom.operators.index import embed_text
from askloom.operators.retrieval import retrieve_context
from askloom.plans import end_to_end, feedback, runs, search, streams, traces
from askloom.plans.optimization import OPTIMIZED_PROGRAM_PATH
from askloom.plans.own_tables import reading_own
from askloom.program import Demo, Program
from askloom.sources.program_files import save_program
from tests.odd_tables import chat, make_chunk_line, make_request_row
from tests.support import (
    append_table_file,
    at,
    create_df,
    to_sorted_tuples,
    write_tables,
)

QUESTION = "What is the bucket quota?"


class CountingEmbedder:
    """Factory for models whose embedder counts the texts it embeds and can simulate an outage."""

    def __init__(self, spark):
        self.calls = spark.sparkContext.accumulator(0)

    def models(self, is_down=False):
        calls = self.calls
        calls.value = 0

        def embed(texts):
            if is_down:
                raise Refused("down")
            calls.add(len(texts))
            return dry_run.embed(texts)

        return Models(embedder=ModelEmbedder(BatchModel("counted", lambda: embed)))


def make_export_rows(*texts):
    return [
        (key, "altavo", "export.jsonl", make_chunk_line(key, text))
        for key, text in enumerate(texts)
    ]


def test_only_updated_chunk_is_reembedded_and_next_answer_reflects_it(
    spark, tmp_path, workspace
):
    embedder = CountingEmbedder(spark)

    def trigger(request_id=None):
        if request_id:
            append_table_file(
                tmp_path,
                "inference_log",
                [make_request_row(request_id, chat(QUESTION))],
            )
        log_df = streams.serve_newest_export(
            spark, str(tmp_path), workspace, embedder.models()
        )
        return [row[-1] for row in to_sorted_tuples(log_df)], embedder.calls.value

    append_table_file(
        tmp_path,
        "upload_lines",
        make_export_rows("The bucket quota is ten.", "Rotate tokens.", "What is gone?"),
    )
    assert trigger(1) == (["The bucket quota is ten."], 3 + 1)
    assert trigger() == (["The bucket quota is ten."], 0)
    updated_df = create_df(
        spark,
        "upload_lines",
        make_export_rows("The bucket quota is twenty.", "Rotate tokens."),
    )
    pq.write_table(
        updated_df.toArrow(), tmp_path / "upload_lines.parquet/part-0.parquet"
    )
    assert trigger(2) == (
        ["The bucket quota is ten.", "The bucket quota is twenty."],
        1 + 1,
    )


def test_serving_embeds_index_once(spark, tmp_path, workspace):
    embedder = CountingEmbedder(spark)
    append_table_file(
        tmp_path,
        "index_entries",
        [(key, f"Quota {key}.", None, "old", None) for key in range(5)],
    )
    for request_id, expected_calls in [(1, 5 + 1), (2, 1)]:
        append_table_file(
            tmp_path, "inference_log", [make_request_row(request_id, chat(QUESTION))]
        )
        streams.serve_request_stream(spark, str(tmp_path), workspace, embedder.models())
        assert embedder.calls.value == expected_calls


def test_missing_embeddings_are_backfilled_and_searchable_after_outage(
    spark, tmp_path, workspace
):
    embedder = CountingEmbedder(spark)
    change = (1, 2, 1, "insert", "bucket quota", "b.html", at(), at())
    data_dir = write_tables(
        tmp_path, doc_chunks=[(1, "quota", "a.html")], chunk_changes=[change]
    )
    for is_down, expected_squared_norms in [
        (True, [None, None]),
        (False, [1, 2]),
        (False, [1, 2]),
    ]:
        index = streams.sync_index_stream(
            spark, data_dir, workspace, embedder.models(is_down)
        )
        assert [row[-1] for row in to_sorted_tuples(index)] == expected_squared_norms
    assert embedder.calls.value == 0
    with reading_own(spark, workspace, "synced_index"):
        hits = search.similarity_search(
            spark, data_dir, "bucket quota", models=embedder.models()
        )
    assert [hit[:2] for hit in to_sorted_tuples(hits)] == [
        (1, 2),
        (2, 1),
    ] and embedder.calls.value == 1


def test_analysis_jobs_read_serving_output(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path,
        index_entries=[(1, "The bucket quota is ten.", "a.html", "old", None)],
        inference_log=[
            make_request_row(1, chat(QUESTION)),
            make_request_row(2, chat("?")),
            make_request_row(3, "{"),
        ],
        review_feedback=[(1, 1, 7, at(), True, None, None)],
    )
    streams.serve_request_stream(spark, data_dir, workspace)
    with reading_own(spark, workspace, "log", "spans"):
        stats = {row.step: row for row in traces.span_stats(spark, data_dir).collect()}
        (example,) = feedback.logs_to_trainset(spark, data_dir).collect()
        (report,) = feedback.feedback_report(spark, data_dir).collect()
        paths = {row.path for row in traces.span_tree_paths(spark, data_dir).collect()}
    expected_failures = {
        "root": 1,
        "retrieve": 0,
        "predict": 1,
        "format": 0,
        "lm_call": 1,
        "parse": 0,
    }
    assert {step: row[1:4] for step, row in stats.items()} == {
        step: (2, n, 2) for step, n in expected_failures.items()
    }
    assert stats["root"].max_ms == pytest.approx(
        stats["retrieve"].max_ms + stats["predict"].max_ms
    )
    assert (example.question, example.response) == (
        QUESTION,
        "The bucket quota is ten.",
    )
    assert report[2:] == (3, 2, 1, 1, 1.0) and len(paths) == 6


def test_optimized_program_is_compared_with_baseline_on_newly_built_index(
    spark, tmp_path, workspace
):
    answer = "See the bucket quota. It starts at ten and grows by one with every month of paid use."
    data_dir = write_tables(
        tmp_path,
        upload_lines=make_export_rows(answer),
        eval_set=[(1, chat(QUESTION), answer, [])],
    )
    end_to_end.run_files_to_evaluation(spark, data_dir, workspace)
    save_program(
        spark,
        Program(4, demos=(Demo("q", "One. Two."),)),
        workspace.path(OPTIMIZED_PROGRAM_PATH),
    )
    main(
        [
            "evaluate_saved_program",
            data_dir,
            "--workspace",
            workspace.root,
            "--own=index",
            "--own=program",
        ],
        spark,
    )
    with reading_own(spark, workspace, "evaluations"):
        assert to_sorted_tuples(runs.compare_runs(spark, data_dir)) == [
            (0, 1, 1, 0, 0, 0, 0, 0)
        ]


def test_second_export_starts_new_run(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, eval_set=[])
    for n_exports in (1, 2):
        append_table_file(
            data_dir,
            "upload_lines",
            make_export_rows("One.", "Two.")[n_exports - 1 : n_exports],
        )
        assert (
            end_to_end.run_files_to_evaluation(spark, data_dir, workspace)
            .first()
            .n_indexed
            == n_exports
        )


def test_retrieve_context_returns_requested_columns(spark):
    embedder = Models().embedder
    chunks = create_df(
        spark,
        "unique_chunk_index bigint, body string, title string",
        [(1, "quota", "Limits")],
    )
    index = embed_text(chunks, "body", embedder)
    questions = create_df(spark, "id bigint, question string", [(1, "quota")])
    (hit,) = (
        retrieve_context(
            questions, "id", index, embedder, text_col="body", columns=["title"]
        )
        .first()
        .context
    )
    assert hit.asDict() == {
        "chunk_id": 1,
        "score": 1.0,
        "title": "Limits",
        "page_content": "quota",
    }
