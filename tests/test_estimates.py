"""Test that approximate aggregations stay within error bounds and trained models generalize to held-out rows."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from askloom.models import Models
from askloom.models.learned import LearnedJudge, Logistic
from askloom.operators.cross_fit import cross_fit
from askloom.plans import (
    feedback,
    runs,
    runs_sql,
    shared_sql,
    traces,
    traffic,
    traffic_sql,
)
from tests.support import at, run_sql, read_table_rows, to_sorted_tuples, write_tables

parametrize_datasets = pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def check_active_users(spark, data_dir):
    estimates = to_sorted_tuples(traffic.active_users_approx(spark, data_dir))
    for estimate, exact in zip(
        estimates,
        to_sorted_tuples(run_sql(traffic_sql.EXACT_ACTIVE_USERS, data_dir)),
        strict=True,
    ):
        assert estimate[0] == exact[0]
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)
    return estimates


@parametrize_datasets
def test_daily_percentile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    durations_sql = f"SELECT {shared_sql.utc_date('started_at')}, step, ms FROM {shared_sql.SPANS} WHERE ms IS NOT NULL"
    for day, step, ms in to_sorted_tuples(run_sql(durations_sql, data_dir)):
        durations[day, step].append(ms)
    rows = to_sorted_tuples(traces.span_latency_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        group: len(sorted_ms) for group, sorted_ms in durations.items()
    }
    for day, step, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                durations[day, step][low - 1]
                <= estimate
                <= durations[day, step][high - 1]
            )


@parametrize_datasets
def test_active_user_estimates_are_within_five_percent(spark, request, tables):
    check_active_users(spark, request.getfixturevalue(tables))


def test_high_cardinality_user_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    log = [
        {"user_id": n % 70_000, "conversation_id": n, "requested_at": at(seconds=2 * n)}
        for n in range(100_000)
    ]
    estimates = check_active_users(
        spark, write_tables(tmp_path / "once", inference_log=log)
    )
    assert (
        check_active_users(
            spark, write_tables(tmp_path / "twice", inference_log=log[::-1] + log)
        )
        == estimates
    )


def test_cross_fit_does_not_leak_group_labels_into_predictions(spark):
    signal = F.hash("id") % 100 / 100
    features_df = spark.range(600).select(
        "id", (F.col("id") % 60).alias("group"), F.array(signal).alias("features")
    )

    def predict_group_zero(label):
        scored_df, _ = cross_fit(features_df.withColumn("label", label), "group")
        return to_sorted_tuples(scored_df.filter("group = 0").select("id", "chance"))

    true_label = signal + F.hash("id", F.lit(1)) % 50 / 100 > 0
    assert predict_group_zero(true_label) == predict_group_zero(
        true_label != (F.col("group") == 0)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_learned_judge_is_no_worse_than_token_overlap_and_can_be_reloaded(
    spark, request, tables, workspace
):
    data_dir = request.getfixturevalue(tables)
    baseline_correct = {
        row[0]: row[2] == row[3]
        for row in to_sorted_tuples(run_sql(runs_sql.JUDGE_CORRECTNESS, data_dir))
    }
    rows = runs.train_correctness_judge(spark, data_dir, workspace).collect()
    baseline_accuracy = np.mean([baseline_correct[row.attempt_id] for row in rows])
    assert (
        len(rows) > 1_000
        and np.mean([row.predicted == row.label for row in rows])
        >= baseline_accuracy - 0.01
    )
    judge = LearnedJudge(
        Logistic.load(spark, workspace.path(runs.CORRECTNESS_JUDGE_PATH))
    )
    reloaded_correct = {
        row[0]: row[2] == row[3]
        for row in to_sorted_tuples(
            runs.judge_correctness(spark, data_dir, Models(judge=judge))
        )
    }
    assert (
        np.mean([reloaded_correct[row.attempt_id] for row in rows])
        >= baseline_accuracy - 0.01
    )


def test_predicted_risk_auc_is_no_worse_than_top_hit_score_baseline(spark, large_dir):
    log = [
        row
        for row in read_table_rows(large_dir, "inference_log")
        if row["status_code"] == 200
    ]
    top_hit_scores = {
        row["request_id"]: max(
            (hit["score"] or 0 for hit in row["hits"] or []), default=0
        )
        for row in log
    }
    rows = feedback.predict_negative_feedback(spark, large_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(top_hit_scores)
    labelled_rows = [row for row in rows if row.negative is not None]
    labels = [row.negative for row in labelled_rows]
    baseline_auc = roc_auc(
        [-top_hit_scores[row.request_id] for row in labelled_rows], labels
    )
    assert roc_auc([row.risk for row in labelled_rows], labels) >= baseline_auc - 0.02


def test_models_return_valid_probabilities_with_few_labels(spark, odd_dir):
    risks = [
        row.risk for row in feedback.predict_negative_feedback(spark, odd_dir).collect()
    ]
    correctness_probs = [
        row.p_correct for row in runs.train_correctness_judge(spark, odd_dir).collect()
    ]
    assert (len(risks), len(correctness_probs)) == (18, 7)
    assert all(0 <= probability <= 1 for probability in risks + correctness_probs)
