"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from askloom.models import Models, dry_run
from askloom.models.batch import BatchModel
from askloom.models.embedders import ModelEmbedder
from askloom.plans import streams, streams_sql
from askloom.sources.folders import BatchLog
from tests.odd_tables import make_request_row as logged_request
from tests.support import (
    append_table_file,
    assert_matches_sql,
    at,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

# Each case is (job, reference SQL, streaming input tables, static input tables).
STREAM_CASES = [
    (streams.ingest_chunk_stream, streams_sql.INGESTED_CHUNKS, ["upload_lines"], []),
    (
        streams.sync_index_stream,
        streams_sql.SYNCED_INDEX,
        ["chunk_changes"],
        ["doc_chunks"],
    ),
    (
        streams.serve_request_stream,
        streams_sql.SERVED_REQUESTS,
        ["inference_log"],
        ["index_entries"],
    ),
    (
        streams.stream_vector_search,
        streams_sql.SEARCH_LOG,
        ["search_requests"],
        ["index_entries"],
    ),
    (streams.stream_serving_health, streams_sql.SERVING_HEALTH, ["inference_log"], []),
    (streams.stream_user_sessions, streams_sql.USER_SESSIONS, ["inference_log"], []),
    (
        streams.stream_trace_assembly,
        streams_sql.ASSEMBLED_TRACES,
        ["request_spans"],
        [],
    ),
    (streams.stream_token_load, streams_sql.TOKEN_LOAD, ["request_spans"], []),
    (streams.stream_latest_feedback, streams_sql.VOTE_TALLIES, ["review_feedback"], []),
    (
        streams.stream_feedback_join,
        streams_sql.RATED_ANSWERS,
        ["inference_log", "review_feedback"],
        [],
    ),
]


def run_until_first_write(job, spark, data_dir, workspace, monkeypatch):
    """Run a job and interrupt it after it writes part of a micro-batch but before it commits the batch."""
    original_append = BatchLog.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(BatchLog, "append", append_then_fail)
        job(spark, data_dir, workspace)


@pytest.mark.parametrize(
    ("job", "statement", "streamed", "still"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_stream_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    spark, sample_dir, tmp_path, workspace, monkeypatch, job, statement, streamed, still
):
    data_dir = write_tables(
        tmp_path / "tables",
        **{name: read_table_rows(sample_dir, name) for name in still}
    )
    tables = {name: read_table_rows(sample_dir, name) for name in streamed}
    for rows in tables.values():
        random.Random(5).shuffle(rows)
    for batch_index in range(3):
        for name, rows in tables.items():
            append_table_file(data_dir, name, rows[batch_index::3] + rows[:20])
        if batch_index == 1:
            run_until_first_write(job, spark, data_dir, workspace, monkeypatch)
        else:
            result = job(spark, data_dir, workspace)
    assert (
        len(list(Path(workspace.root).glob("streams/*/checkpoint/commits/[0-9]"))) == 3
    )
    assert_matches_sql(result, statement, sample_dir)


def test_missing_source_table_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_serving_health(spark, str(tmp_path))


def test_reads_new_file_with_old_modification_time(spark, tmp_path, workspace):
    for request_id in (0, 1):
        append_table_file(tmp_path, "inference_log", [logged_request(request_id, None)])
        if request_id:
            os.utime(tmp_path / "inference_log.parquet/part-1.parquet", (1e9, 1e9))
        health_df = streams.stream_serving_health(spark, str(tmp_path), workspace)
    assert health_df.first().n_requests == 2


def test_late_request_merges_two_sessions(spark, tmp_path, workspace):
    def ingest_and_get_session_sizes(*minutes):
        append_table_file(
            tmp_path,
            "inference_log",
            [
                logged_request(int(minute * 1e3), None, when=minute)
                for minute in minutes
            ],
        )
        return [
            row[3]
            for row in to_sorted_tuples(
                streams.stream_user_sessions(spark, str(tmp_path), workspace)
            )
        ]

    assert ingest_and_get_session_sizes(10, 70, 100.001) == [1, 1, 1]
    assert ingest_and_get_session_sizes(40) == [3, 1]
    assert ingest_and_get_session_sizes(0, 99) == [6]


def test_sync_embeds_only_new_texts_and_ignores_stale_updates_to_deleted_keys(
    spark, tmp_path, workspace
):
    embedded_count = spark.sparkContext.accumulator(0)

    def embed(texts):
        embedded_count.add(len(texts))
        return dry_run.embed(texts)

    def sync(*changes):
        embedded_count.value = 0
        rows = [
            (version, key, version, change_type, text, "new.html", at(), at())
            for version, key, change_type, text in changes
        ]
        append_table_file(tmp_path, "chunk_changes", rows)
        models = Models(embedder=ModelEmbedder(BatchModel("counted", lambda: embed)))
        index = streams.sync_index_stream(spark, str(tmp_path), workspace, models)
        return {
            row.unique_chunk_index: (row.page_content, row.norm2)
            for row in index.collect()
        }, embedded_count.value

    append_table_file(
        tmp_path,
        "doc_chunks",
        [(1, "one", "a.html"), (2, "two", "a.html"), (3, "three", "a.html")],
    )
    assert sync((5, 1, "delete", "one")) == ({2: ("two", 1), 3: ("three", 1)}, 3)
    stale_update = (4, 1, "update", "late")
    source_only_update = (6, 2, "update", "two")
    text_updates = (7, 3, "update", "draft"), (8, 3, "update", "final")
    assert sync(stale_update, source_only_update, *text_updates) == (
        {2: ("two", 1), 3: ("final", 1)},
        1,
    )
    assert sync((9, 1, "insert", "one")) == (
        {1: ("one", 1), 2: ("two", 1), 3: ("final", 1)},
        1,
    )
