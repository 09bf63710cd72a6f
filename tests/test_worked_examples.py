"""Tests for analysis jobs on small inputs with hand-computed results. Each input row exercises one rule."""

import datetime as dt

from askloom.plans import feedback, runs, traces, traffic
from tests.odd_tables import make_request_row, span
from tests.support import at, to_sorted_tuples, write_tables


def test_compare_runs_uses_latest_attempts(spark, tmp_path):
    verdicts = [
        (1, "won", "NO"),
        (2, "won", "NO"),
        (2, "won", "YES"),
        (1, "lost", "YES"),
        (2, "lost", "yes"),
        (1, "kept", "YES"),
        (2, "kept", "YES"),
        (1, "never", None),
        (2, "never", "UNKNOWN"),
        (1, "dropped", "YES"),
        (2, "added", "NO"),
        (2, "added too", "YES"),
    ]
    questions = [question for _, question, _ in verdicts]
    rows = [
        {
            "attempt_id": n,
            "run_id": run_id,
            "eval_id": questions.index(question),
            "verdict": verdict,
        }
        for n, (run_id, question, verdict) in enumerate(verdicts)
    ]
    assert to_sorted_tuples(
        runs.compare_runs(spark, write_tables(tmp_path, judged_responses=rows))
    ) == [(1, 2, 1, 1, 1, 1, 1, 2)]


def test_duration_percentiles_are_not_interpolated(spark, tmp_path):
    timed_spans = [span(n, 1, None, "parse", 0, n) for n in range(1, 21)]
    untimed_spans = [
        span(21, 1, None, "parse", 5, 4, error_text="late"),
        span(22, 1, None, "root", 0, None),
    ]
    stats = traces.span_stats(
        spark,
        write_tables(
            tmp_path, request_spans=timed_spans + timed_spans[:5] + untimed_spans
        ),
    )
    assert to_sorted_tuples(stats) == [
        ("parse", 21, 1, 20, 10_500, 10_000, 19_000, 20_000, 20_000),
        ("root", 1, 0, 0, None, None, None, None, None),
    ]


def test_self_time_excludes_time_covered_by_direct_children(spark, tmp_path):
    overlapping_children = [span(2, 1, 1, "child", 1, 4), span(3, 1, 1, "child", 3, 6)]
    overrunning_child = span(4, 1, 1, "child", 9, 12)
    grandchild = span(5, 1, 2, "grandchild", 0, 2)
    other_request_span = span(6, 2, 1, "stranger", 6, 9)
    spans = [
        span(1, 1, None, "root", 0, 10),
        *overlapping_children,
        overrunning_child,
        grandchild,
        other_request_span,
    ]
    assert to_sorted_tuples(
        traces.span_self_time(spark, write_tables(tmp_path, request_spans=spans * 2))
    ) == [
        ("child", 3, 9_000, 8_000),
        ("grandchild", 1, 2_000, 2_000),
        ("root", 1, 10_000, 4_000),
        ("stranger", 1, 3_000, 3_000),
    ]


def test_back_to_back_calls_are_not_concurrent(spark, tmp_path):
    intervals = [(0, 10), (10, 20), (5, 15), (3_590, 3_630), (7, 7)]
    spans = [
        span(n, n, None, "lm_call", *interval) for n, interval in enumerate(intervals)
    ] + [span(9, 9, None, "parse", 0, 30)]
    assert to_sorted_tuples(
        traces.model_call_concurrency(
            spark, write_tables(tmp_path, request_spans=spans * 2)
        )
    ) == [
        (dt.datetime(2025, 3, 1, 0), 4, 2, 40),
        (dt.datetime(2025, 3, 1, 1), 1, 1, 30),
    ]


def test_feedback_report_counts_only_latest_vote_per_request(spark, tmp_path):
    log = [
        make_request_row(1, None),
        make_request_row(1, None),
        make_request_row(2, None),
        make_request_row(3, None, status_code=500),
    ]
    changed_votes = [
        (11, 1, 7, at(hours=1), False, None, None),
        (10, 1, 7, at(hours=2), True, None, None),
    ]
    simultaneous_votes = [
        (12, 2, 7, at(hours=1), True, None, None),
        (13, 2, 8, at(hours=1), False, None, None),
    ]
    comment_only = (14, 1, 8, at(hours=3), None, None, "no vote")
    log.append(make_request_row(4, None, when=1_440))
    data_dir = write_tables(
        tmp_path,
        inference_log=log,
        review_feedback=[*changed_votes, *simultaneous_votes, comment_only],
    )
    assert to_sorted_tuples(feedback.feedback_report(spark, data_dir)) == [
        (dt.date(2025, 3, 1), 1, 3, 1, 2, 1, 0.5),
        (dt.date(2025, 3, 2), 1, 1, 0, 0, 0, None),
    ]


def test_context_staleness_uses_latest_change_committed_before_request(spark, tmp_path):
    def make_change_row(change_id, key, change_type, commit_minute, delivery_minute):
        return (
            change_id,
            key,
            change_id,
            change_type,
            None,
            None,
            at(minutes=commit_minute),
            at(minutes=delivery_minute),
        )

    changes = [
        make_change_row(1, 1, "delete", 8, 9),
        make_change_row(2, 2, "update", 10, 11),
        make_change_row(3, 3, "update", 5, 10),
        make_change_row(4, 4, "delete", 1, 2),
        make_change_row(5, 4, "insert", 3, 4),
        make_change_row(6, 5, "delete", 11, 12),
    ]
    log = [
        make_request_row(1, None, [(key, 0.5) for key in (1, 1, 2, 3, 4, 5)], when=10)
    ]
    stale_df = traffic.stale_context_served(
        spark, write_tables(tmp_path, inference_log=log, chunk_changes=changes)
    )
    assert to_sorted_tuples(stale_df) == [
        (1, 1, 1, "deleted", 120),
        (1, 2, 2, "edit_pending", 0),
    ]
