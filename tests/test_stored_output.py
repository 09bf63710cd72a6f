"""Tests for the outputs that jobs write to the workspace and for resuming interrupted runs."""

from dataclasses import replace

import pytest

from askloom.operators.changes import apply_changes, change_feed
from askloom.operators.chunks import CHUNK_COLUMNS, deduplicate_chunks
from askloom.plans import (
    corpus,
    end_to_end,
    end_to_end_sql,
    evaluation,
    evaluation_sql,
    indexing,
    shared_sql,
)
from askloom.sources.folders import read_latest_version
from askloom.sources.tables import read_table
from tests.odd_tables import BUCKET_TEXT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)


def test_interrupted_run_resumes_without_repeating_completed_stages(
    spark, odd_dir, workspace, monkeypatch
):
    workspace = replace(
        workspace, schema="resumed", chunk_table="chunks", index_table="vectors"
    )
    completed_stages = []

    def limit_to_one_stage_per_attempt(name, stage):
        def run(*args):
            if len(completed_stages) == attempt:
                raise InterruptedError
            completed_stages.append(name)
            return stage(*args)

        return run

    for name, stage in end_to_end.STAGES.items():
        monkeypatch.setitem(
            end_to_end.STAGES, name, limit_to_one_stage_per_attempt(name, stage)
        )
    for attempt in (1, 2):
        with pytest.raises(InterruptedError):
            end_to_end.run_files_to_evaluation(spark, odd_dir, workspace)
        spark.sql("DROP TABLE resumed.chunks")
    attempt = 3
    end_to_end.run_files_to_evaluation(spark, odd_dir, workspace)
    metrics_df = end_to_end.run_files_to_evaluation(spark, odd_dir, workspace)
    assert completed_stages == ["ingest", "index", "evaluate"]
    assert_matches_sql(metrics_df, end_to_end_sql.RUN_FILES_TO_EVALUATION, odd_dir)
    assert spark.table("resumed.vectors").count() == metrics_df.first().n_indexed


def test_index_build_stores_embeddings_and_quarantines_rejected_chunks(
    spark, odd_dir, workspace
):
    indexing.build_vector_index(spark, odd_dir, workspace)
    for entry in spark.table("askloom.chunk_index").collect():
        assert (entry.model_id, len(entry.embedding)) == ("token-hash-256", 256)
        assert entry.norm2 == sum(x * x for x in entry.embedding)
    rejected_rows = to_sorted_tuples(
        read_latest_version(spark, workspace.path("quarantine/chunks"))
    )
    assert [row[0] for row in rejected_rows] == [None, None, None, 4, 4, 21, 21]


def test_texts_to_embed_are_deduplicated(spark, odd_dir, workspace):
    indexing.plan_index_refresh(spark, odd_dir, workspace)
    assert to_sorted_tuples(
        read_latest_version(spark, workspace.path("texts_to_embed"))
    ) == [(BUCKET_TEXT,)]


def test_each_diff_adds_one_change_feed_version(spark, odd_dir, workspace):
    for version in (0, 1):
        corpus.diff_chunk_export(spark, odd_dir, workspace)
        change_feed_df = read_latest_version(spark, workspace.path("change_feed"))
        assert to_sorted_tuples(change_feed_df.select("commit_version").distinct()) == [
            (version,)
        ]


def test_applying_change_feed_to_old_table_produces_new_table(spark, odd_dir):
    old_df = read_table(spark, odd_dir, "doc_chunks")
    new_df = read_table(spark, odd_dir, "index_entries")
    updated_df = apply_changes(
        deduplicate_chunks(old_df), change_feed(old_df, new_df, version=1)
    )
    assert_same_rows(updated_df.select(*CHUNK_COLUMNS), new_df.select(*CHUNK_COLUMNS))


def test_merging_changes_is_idempotent(spark, sample_dir, tmp_path):
    merged_df = corpus.merge_chunk_changes(spark, sample_dir)
    changes = read_table_rows(sample_dir, "chunk_changes")
    replay_dir = write_tables(
        tmp_path,
        doc_chunks=[row[:3] for row in to_sorted_tuples(merged_df)],
        chunk_changes=changes[::-1] * 2,
    )
    assert_same_rows(corpus.merge_chunk_changes(spark, replay_dir), merged_df)


def test_evaluations_are_recorded_with_incrementing_run_ids(spark, odd_dir, workspace):
    for run_id, job in enumerate(
        [evaluation.evaluate_plain_program, evaluation.evaluate_saved_program]
    ):
        n_correct = job(spark, odd_dir, workspace).filter("correct").count()
        summary = read_latest_version(
            spark, workspace.path(evaluation.RUN_SUMMARIES_PATH)
        ).first()
        assert (summary.run_id, summary.accuracy) == (
            run_id,
            n_correct / 7,
        ) and n_correct > 0


def test_synthetic_questions_are_evaluated_from_stored_eval_set(
    spark, sample_dir, workspace, tmp_path
):
    results = end_to_end.evaluate_synthetic_questions(spark, sample_dir, workspace)
    tables = {
        "eval_set": spark.table("askloom.eval_set").toArrow(),
        "doc_chunks": read_table_rows(sample_dir, "doc_chunks"),
    }
    statement = evaluation_sql.build_plain_evaluation_sql(
        shared_sql.valid_key_chunks("doc_chunks")
    )
    assert_matches_sql(
        results.drop("question"), statement, write_tables(tmp_path / "tables", **tables)
    )
    assert 0 < results.filter("correct").count() < 100
