"""Streaming service metrics that account for arbitrarily late log rows and spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.clock import (
    MINUTE,
    micros_between,
    period_index,
    truncate_to_utc_hour,
)
from askloom.functions.columns import is_true, let
from askloom.operators.answering import TRACE_STEPS
from askloom.operators.requests import succeeded
from askloom.operators.traces import (
    TOKEN_KINDS,
    has_failed,
    filter_model_calls,
    token_counts,
)
from askloom.streaming.keyed_table import KeyedTable
from askloom.streaming.runner import first_arrivals, run_available_now

SESSION_GAP = 30 * MINUTE
SESSION_SCHEMA = "user_id bigint, first_at timestamp, last_at timestamp, n_requests bigint, n_failed bigint, absorbed boolean"


def _upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert the groups of a streaming aggregate that each batch changes, and return the stored table."""
    table = KeyedTable(
        aggregates.sparkSession,
        f"{path}/table",
        aggregates.schema.toNullable().toDDL(),
        keys,
    )
    run_available_now(aggregates, path, table.upsert, "update")
    return table.read()


def aggregate_serving_health(log: DataFrame, path: str) -> DataFrame:
    """Aggregate request, rejection and failure counts and latency by hour and program."""
    status = F.col("status_code")
    aggregates = (
        log.select(
            "request_id", "program_id", "status_code", "latency_ms", "requested_at"
        )
        .transform(first_arrivals, "request_id")
        .groupBy(truncate_to_utc_hour("requested_at").alias("hour_start"), "program_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(status.between(400, 499)).alias("n_rejected"),
            F.count_if(status >= 500).alias("n_failed"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    return _upsert_aggregates(aggregates, ["hour_start", "program_id"], path)


def aggregate_token_usage(
    spans: DataFrame,
    path: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate model calls, failures and token usage over sliding windows."""
    total_tokens = let(
        token_counts(),
        lambda usage: sum(F.coalesce(usage[kind], F.lit(0)) for kind in TOKEN_KINDS),
    )
    aggregates = (
        filter_model_calls(spans)
        .select("span_id", "started_at", has_failed(), total_tokens.alias("tokens"))
        .transform(first_arrivals, "span_id")
        .groupBy(F.window("started_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("failed").alias("n_errors"),
            F.sum("tokens").alias("tokens"),
        )
        .select(
            F.col("window.start").alias("window_start"), "n_calls", "n_errors", "tokens"
        )
    )
    return _upsert_aggregates(aggregates, ["window_start"], path)


def assemble_traces(spans: DataFrame, path: str) -> DataFrame:
    """Return one row per request with its span counts, start and end times, and missing steps."""
    missing_steps = [
        F.when(~F.bool_or(F.col("step") == step), step) for step, _ in TRACE_STEPS
    ]
    aggregates = (
        spans.select(
            "span_id", "request_id", "step", "started_at", "ended_at", has_failed()
        )
        .transform(first_arrivals, "span_id")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_spans"),
            F.count_if("failed").alias("n_errors"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.concat_ws(",", *missing_steps).alias("missing_steps"),
        )
    )
    return _upsert_aggregates(aggregates, ["request_id"], path)


def _merge_sessions(
    requests: DataFrame, existing_sessions: DataFrame, gap: int
) -> DataFrame:
    """Return new and extended sessions, plus the existing sessions merged into them, flagged ``absorbed``.

    Requests in the same ``gap``-sized time bucket always share a session. They are pre-aggregated,
    so a user's window partition has a bounded number of rows per day regardless of request volume.
    """
    buckets = requests.groupBy(
        "user_id", period_index("requested_at", gap).alias("period")
    ).agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count("*").alias("n_requests"),
        F.count_if(~succeeded()).alias("n_failed"),
    )
    is_new = F.col("period").isNotNull()
    user_window = Window.partitionBy("user_id").orderBy("first_at", is_new)
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session_no")
    return (
        buckets.unionByName(existing_sessions, allowMissingColumns=True)
        .withColumn(
            "absorbed", is_true(micros_between(previous_end, "first_at") <= gap)
        )
        .withColumn("session_no", F.count_if(~F.col("absorbed")).over(user_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                "n_requests": F.sum("n_requests").over(session_window),
                "n_failed": F.sum("n_failed").over(session_window),
                "touched": F.bool_or(is_new).over(session_window),
            }
        )
        .filter(F.col("touched") & ~(is_new & F.col("absorbed")))
    )


def sessionize_requests(log: DataFrame, path: str, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's requests into sessions, where consecutive requests are at most ``gap`` microseconds apart.

    A late request may bridge two existing sessions. Spark's built-in session windows cannot be merged
    once the watermark has closed them, so sessions are stored in a table and merged there.
    """
    table = KeyedTable(
        log.sparkSession, f"{path}/table", SESSION_SCHEMA, ["user_id", "first_at"]
    )
    is_unmerged = ~F.col("absorbed")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            _merge_sessions(batch, table.read_matching(batch).filter(is_unmerged), gap),
            batch_id,
        )

    user_requests = log.dropna(subset="user_id").select(
        "request_id", "user_id", "requested_at", "status_code"
    )
    run_available_now(
        user_requests.transform(first_arrivals, "request_id"), path, process_batch
    )
    return table.read().filter(is_unmerged).drop("absorbed")
