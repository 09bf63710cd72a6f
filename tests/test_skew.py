"""Tests that skew-handling operators return the same rows as their standard equivalents. Chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from askloom.operators.requests import assemble_requests
from askloom.operators.skew import (
    top_n_per_group,
    skew_join,
    preceding_max,
    running_sum,
)
from askloom.operators.span_trees import compute_tree_paths
from askloom.plans import traces_sql
from askloom.sources.tables import read_table
from tests.odd_tables import span
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    return spark.range(6_000).withColumn(
        "key", F.when(row_id % 2 == 0, 0).when(row_id % 3 > 0, row_id % 100)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, set_limits, how):
    set_limits(rowsPerSalt=30)
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(key, str(key)) for key in [None, *range(50)]],
    )
    salted_df = skew_join(skewed, lookup_df, "key", how, spread_by="id")
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_handles_null_as_only_hot_key(spark, skewed, set_limits):
    set_limits(rowsPerSalt=100)
    df = skewed.where(~F.col("key").eqNullSafe(0))
    lookup_df = spark.range(50).toDF("key")
    assert_same_rows(
        skew_join(df, lookup_df, "key", "left", spread_by="id"),
        df.join(lookup_df, "key", "left"),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, set_limits):
    set_limits(rowsPerSalt=30)
    lookup_df = spark.range(100).toDF("key").hint("merge")
    joined_df = skew_join(skewed, lookup_df, "key", "left", spread_by="id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(partition_sizes) == 4 and max(partition_sizes) < 2_000


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_all_hot_keys_are_salted_at_high_cardinality(spark, set_limits, broadcast_keys):
    set_limits(rowsPerSalt=2, broadcastKeys=broadcast_keys)
    df = spark.range(60_000).withColumn("key", F.col("id") % 1_500)
    joined_df = skew_join(
        df, spark.range(1_500).toDF("key").hint("merge"), "key", spread_by="id"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        partitions_pdf = joined_df.select(
            "id", "key", F.spark_partition_id().alias("task")
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        sorted(partitions_pdf["id"]) == list(range(60_000))
        and partitions_pdf.groupby("key")["task"].nunique().min() > 1
    )


def test_blockwise_running_aggregates_match_single_window(skewed):
    df = skewed.dropna().withColumn(
        "value", F.when(F.col("id") % 7 > 0, F.hash("id") % 1000)
    )
    block_kwargs = {
        "keys": ["key"],
        "order": ["id"],
        "block": F.floor(F.col("id") / 170),
    }
    result_df = preceding_max(
        running_sum(df, "sum", "value", **block_kwargs), "max", "value", **block_kwargs
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        "sum": F.coalesce(F.sum("value").over(window), F.lit(0)),
        "max": F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    }
    assert_same_rows(result_df, df.withColumns(expected_columns))


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3, "n"), capsys
    )


def test_long_conversation_is_split_into_ordered_parts(spark, set_limits):
    set_limits(messagesPerPart=8)
    turns = [(1, n % 30, "user", f"text {n % 7}") for n in range(100)] + [
        (2, 1, "assistant", "b"),
        (2, 0, "user", "a"),
    ]
    parts = sorted(
        assemble_requests(create_df(spark, "conversations", turns)).collect()
    )
    messages_by_conv = defaultdict(list)
    for conv_id, _, messages in parts:
        assert len(messages) <= 8
        messages_by_conv[conv_id] += map(tuple, messages)
    assert messages_by_conv == {
        conv_id: [turn[2:] for turn in sorted(turns) if turn[0] == conv_id]
        for conv_id in (1, 2)
    }


@pytest.mark.parametrize("spans_per_trace", [0, 6])
def test_join_based_tree_paths_handle_cycles_and_missing_parents(
    spark, odd_dir, set_limits, spans_per_trace
):
    set_limits(spansPerTrace=spans_per_trace)
    paths_df = compute_tree_paths(read_table(spark, odd_dir, "request_spans"))
    assert_matches_sql(paths_df, traces_sql.SPAN_TREE_PATHS, odd_dir)


def test_tree_paths_handle_deep_and_randomly_linked_traces(spark, tmp_path):
    rng = random.Random(3)
    deep_spans = [span(n, 1, n - 1 if n else None, "predict", 0, 1) for n in range(300)]
    random_parent_spans = [
        span(n, 2, rng.choice([None, *range(990, 1200)]), f"s{n}", 0, 1)
        for n in range(1000, 1200)
    ]
    data_dir = write_tables(tmp_path, request_spans=deep_spans + random_parent_spans)
    assert_matches_sql(
        compute_tree_paths(read_table(spark, data_dir, "request_spans")),
        traces_sql.SPAN_TREE_PATHS,
        data_dir,
    )
