"""Test that table writes are atomic and checkpointed results are not recomputed."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askloom.sources import resumable
from askloom.sources.folders import BatchLog, read_latest_version, write_version
from askloom.sources.resumable import compute_resumably
from askloom.streaming.keyed_table import KeyedTable
from tests.support import create_df, get_physical_plan, to_sorted_tuples


def create_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("midway"))
        .alias("id")
    )


def test_failed_write_preserves_previous_version(spark, workspace):
    write_version(spark.range(2), workspace.root)
    with pytest.raises(Exception, match="midway"):
        write_version(create_failing_df(spark), workspace.root)
    assert to_sorted_tuples(read_latest_version(spark, workspace.root)) == [(0,), (1,)]
    write_version(spark.range(5, 6), workspace.root)
    assert to_sorted_tuples(read_latest_version(spark, workspace.root)) == [(5,)]


def test_batch_log_append_is_idempotent(spark, workspace):
    log = BatchLog(spark, workspace.root, "id bigint")
    assert to_sorted_tuples(log.read()) == []
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_sorted_tuples(log.read()) == [(0,), (1,)]


def test_keyed_table_upserts_match_dict_updates_across_compactions(spark, workspace):
    schema = "a bigint, b bigint, value bigint"
    table = KeyedTable(spark, workspace.root, schema, ["a", "b"], compact_after=3)
    table.start_from(create_df(spark, schema, [(0, None, -1), (9, 9, -1)]))
    expected = {(0, None): -1, (9, 9): -1}
    rng = random.Random(1)
    for batch_id in range(8):
        batch = {
            (rng.randrange(4), rng.choice([None, 1])): rng.choice([None, batch_id])
            for _ in range(3)
        }
        table.upsert(
            create_df(spark, schema, [(*key, value) for key, value in batch.items()]),
            batch_id,
        )
        expected |= batch
        rows = to_sorted_tuples(table.read())
        assert (
            len(rows) == len(expected) and {row[:2]: row[2] for row in rows} == expected
        )
    assert sorted(table.snapshots.batches()) == [0, 3, 6]
    matching_df = table.read_matching(
        create_df(spark, "a bigint", [(1,), (1,), (9,), (None,)])
    )
    assert to_sorted_tuples(matching_df) == [row for row in rows if row[0] in (1, 9)]


@pytest.mark.parametrize("n_wanted", [50, 500])
def test_key_lookup_shuffles_only_matching_rows(spark, workspace, capsys, n_wanted):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(session, workspace.root, "id bigint, value bigint", ["id"])
    table.start_from(session.range(10_000).withColumn("value", F.col("id")))
    for batch_id in (0, 1):
        table.upsert(
            session.range(0, 10_000, 2).withColumn("value", F.col("id") * -batch_id),
            batch_id,
        )
    matching_df = table.read_matching(session.range(0, 7 * n_wanted, 7))
    plan_nodes = re.findall(
        r"(\w+)[\w ]* \(\d+\)$", get_physical_plan(matching_df, capsys), re.MULTILINE
    )
    nodes_above_scans = [
        plan_nodes[n - 2 : n] for n, node in enumerate(plan_nodes) if node == "Scan"
    ]
    assert nodes_above_scans and (
        n_wanted == 50 or all("Exchange" not in nodes for nodes in nodes_above_scans)
    )
    assert n_wanted == 500 or get_physical_plan(matching_df, capsys).count(
        "PushedFilters: [In(id"
    ) == len(nodes_above_scans)
    assert to_sorted_tuples(matching_df) == [
        (n, n if n % 2 else -n) for n in range(0, 7 * n_wanted, 7)
    ]


def test_batch_size_grows_until_target_duration_is_reached(
    spark, workspace, monkeypatch
):
    batch_sizes = []

    def simulate_one_second_per_row(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df.withColumn("error", F.lit(None).cast("string"))

    monkeypatch.setattr(
        resumable, "time", SimpleNamespace(monotonic=lambda: sum(batch_sizes))
    )
    result_df = compute_resumably(
        spark.range(900),
        "id",
        simulate_one_second_per_row,
        "id bigint, error string",
        workspace.root,
    )
    assert result_df.count() == sum(batch_sizes) == 900 and 120 < max(batch_sizes) < 180


def test_resumed_run_processes_only_missing_or_failed_rows(
    spark, workspace, set_limits
):
    set_limits(firstInstalment=5)
    processed_batches = []

    def run(stop_after=None, failing_id=None):
        processed_batches.clear()

        def square(batch_df):
            if len(processed_batches) == stop_after:
                raise InterruptedError
            processed_batches.append({row.id for row in batch_df.collect()})
            error = F.when(F.col("id") == failing_id, "refused")
            return batch_df.withColumns(
                {
                    "square": F.when(error.isNull(), F.col("id") * F.col("id")),
                    "error": error,
                }
            )

        schema = "id bigint, square bigint, error string"
        return to_sorted_tuples(
            compute_resumably(spark.range(40), "id", square, schema, workspace.root)
        )

    with pytest.raises(InterruptedError):
        run(stop_after=2)
    remaining_ids = set(range(40)).difference(*processed_batches)
    failed_id = min(remaining_ids)
    assert run(failing_id=failed_id) == [
        (n, None, "refused") if n == failed_id else (n, n * n, None) for n in range(40)
    ]
    assert set().union(*processed_batches) == remaining_ids
    assert run() == [(n, n * n, None) for n in range(40)]
    assert processed_batches == [{failed_id}]
