"""Latency, error and token usage metrics computed from request trace spans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.clock import (
    HOUR,
    MILLISECOND,
    SECOND,
    floor_div,
    micros_between,
    sum_durations,
    utc_day,
)
from askloom.functions.columns import ColumnOrName, compute_once, let, zero_if_null
from askloom.functions.strict_json import get_json_field, parse_object, get_typed_value
from askloom.operators.requests import deduplicate_requests, succeeded
from askloom.operators.skew import KeySet, top_n_per_group, skew_join, running_sum
from askloom.session import materialize, materialize_with_metrics

PERCENTILES = (50, 95, 99)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
TIMED_STEPS = ("root", "retrieve", "format", "lm_call", "parse")
WRAPPER_STEPS = ("root", "predict")
TOKEN_KINDS = ("prompt_tokens", "completion_tokens")


def duration() -> Column:
    """Return the span duration as ``micros``; null if the span has no end or ends before it starts."""
    micros = micros_between("started_at", "ended_at")
    return F.when(micros >= 0, micros).alias("micros")


def has_failed() -> Column:
    """Return a ``failed`` column that is true if the span has an error."""
    return F.col("error_text").isNotNull().alias("failed")


def deduplicate_spans(spans: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``span_id`` and ``columns``, then deduplicate. Projecting first avoids shuffling payloads."""
    return spans.select("span_id", *columns).distinct()


def filter_model_calls(spans: DataFrame) -> DataFrame:
    """Filter spans to chat model calls."""
    return spans.filter(F.col("step") == "lm_call")


def token_counts() -> Column:
    """Extract ``prompt_tokens`` and ``completion_tokens`` from a call's outputs; each is null unless an integer."""
    return let(
        parse_object("outputs", ["usage"])["usage"],
        lambda usage: F.struct(
            *[
                get_typed_value(get_json_field(usage, f"$.{name}"), "bigint").alias(
                    name
                )
                for name in TOKEN_KINDS
            ]
        ),
    )


def extract_completions(spans: DataFrame) -> DataFrame:
    """Extract each model call's raw ``completion``, setting ``error`` if its outputs contain none."""
    completion = let(
        parse_object("outputs", ["completion"])["completion"],
        lambda value: get_typed_value(value, "string"),
    )
    calls = deduplicate_spans(
        filter_model_calls(spans), "request_id", completion.alias("completion")
    )
    return calls.withColumn(
        "error", F.when(F.col("completion").isNull(), "no_completion")
    )


def _exact_percentiles(histogram: DataFrame) -> DataFrame:
    """Compute exact percentiles per step from a histogram with the count ``n_timed`` of each duration.

    Counts per one-second bucket locate each percentile, so only the buckets that contain one are sorted.
    """
    n_timed = F.col("n_timed")
    percent = F.col("percent")
    bucketed = histogram.dropna(subset="micros").withColumn(
        "second", floor_div(F.col("micros"), SECOND)
    )
    step_window = Window.partitionBy("step")
    rank_in_bucket = floor_div(percent * F.col("n_all") + 99, 100) - F.col("n_before")
    target_buckets = (
        bucketed.groupBy("step", "second")
        .agg(F.sum(n_timed).alias("n_timed"))
        .withColumn("n_all", F.sum(n_timed).over(step_window))
        .withColumn(
            "n_before", F.sum(n_timed).over(step_window.orderBy("second")) - n_timed
        )
        .withColumn("percent", F.explode(F.lit(list(PERCENTILES))))
        .filter(rank_in_bucket.between(1, n_timed))
        .select("step", "second", "percent", rank_in_bucket.alias("position"))
    )
    bucket_window = Window.partitionBy("step", "second", "percent").orderBy("micros")
    return (
        bucketed.join(target_buckets, ["step", "second"])
        .withColumn("n_so_far", F.sum(n_timed).over(bucket_window))
        .filter(F.col("n_so_far") >= F.col("position"))
        .groupBy("step")
        .agg(
            *[
                F.min(F.when(percent == p, F.col("micros") / MILLISECOND)).alias(
                    f"p{p}_ms"
                )
                for p in PERCENTILES
            ]
        )
    )


def compute_span_stats(spans: DataFrame) -> DataFrame:
    """Compute span and error counts per step, with the mean, maximum and exact percentiles of duration.

    There are only a few steps, so durations are aggregated into a histogram instead of collected per step.
    """
    micros = F.col("micros")
    histogram = materialize(
        deduplicate_spans(spans, "step", duration(), has_failed())
        .groupBy("step", "micros")
        .agg(
            F.count("*").alias("n_spans"),
            F.count_if("failed").alias("n_errors"),
            F.count(micros).alias("n_timed"),
        )
    )
    totals = histogram.groupBy("step").agg(
        *[F.sum(name).alias(name) for name in ("n_spans", "n_errors", "n_timed")],
        F.try_divide(
            sum_durations(micros * F.col("n_timed"), MILLISECOND), F.sum("n_timed")
        ).alias("mean_ms"),
        (F.max(micros) / MILLISECOND).alias("max_ms"),
    )
    return totals.join(_exact_percentiles(histogram), "step", "left").select(
        "step",
        "n_spans",
        "n_errors",
        "n_timed",
        "mean_ms",
        *[f"p{p}_ms" for p in PERCENTILES],
        "max_ms",
    )


def compute_daily_latency(spans: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles per day and step, using mergeable sketches of bounded size."""
    quantiles = F.percentile_approx(
        "micros", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        deduplicate_spans(spans, utc_day("started_at").alias("day"), "step", duration())
        .filter(F.col("micros").isNotNull())
        .groupBy("day", "step")
        .agg(
            F.count("*").alias("n_timed"),
            *[
                (quantiles[i] / MILLISECOND).alias(f"p{p}_ms")
                for i, p in enumerate(PERCENTILES)
            ],
        )
    )


def compute_trace_timings(spans: DataFrame) -> DataFrame:
    """Return one row per request with the time spent in each step, the retry count and whether the root span failed."""
    step, micros = F.col("step"), F.col("micros")
    return (
        deduplicate_spans(spans, "request_id", "step", duration(), has_failed())
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_spans"),
            *[
                sum_durations(F.when(step == name, micros), MILLISECOND).alias(
                    f"{name}_ms"
                )
                for name in TIMED_STEPS
            ],
            F.greatest(F.count_if(step == "predict") - 1, F.lit(0)).alias("n_retries"),
            F.bool_or(F.when(step == "root", F.col("failed"))).alias("failed"),
        )
    )


def find_error_origins(spans: DataFrame) -> DataFrame:
    """Summarize failed spans that have no failed child by step and error, counting the requests that recovered."""
    failed_spans = spans.filter(has_failed())
    parents_of_failed = failed_spans.select(
        "request_id", F.col("parent_span_id").alias("span_id")
    ).distinct()
    origins = (
        deduplicate_spans(
            failed_spans, "request_id", "step", "error_text", "started_at"
        )
        .join(parents_of_failed, ["request_id", "span_id"], "left_anti")
        .groupBy("step", "error_text", "request_id")
        .agg(
            F.count("*").alias("n_spans"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )
    roots = (
        spans.filter(F.col("step") == "root")
        .groupBy("request_id")
        .agg(F.bool_and(~has_failed()).alias("recovered"))
    )
    return (
        skew_join(
            materialize(origins), roots, "request_id", "left", spread_by="error_text"
        )
        .groupBy("step", "error_text")
        .agg(
            F.sum("n_spans").alias("n_spans"),
            F.count("*").alias("n_requests"),
            F.count_if("recovered").alias("n_recovered"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def compute_daily_token_usage(spans: DataFrame) -> DataFrame:
    """Count model calls and tokens per user and day, with a running token total for each user."""
    calls = deduplicate_spans(
        filter_model_calls(spans),
        "user_id",
        utc_day("started_at").alias("day"),
        compute_once(token_counts()).alias("usage"),
    )
    is_metered = (
        F.col("usage.prompt_tokens").isNotNull()
        & F.col("usage.completion_tokens").isNotNull()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        calls.groupBy("user_id", "day")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(~is_metered).alias("n_unmetered"),
            *[
                F.sum(F.when(is_metered, F.col("usage")[name]).otherwise(0)).alias(name)
                for name in TOKEN_KINDS
            ],
        )
        .withColumn(
            "tokens_to_date",
            F.sum(F.col("prompt_tokens") + F.col("completion_tokens")).over(
                user_window
            ),
        )
    )


def compute_hourly_concurrency(spans: DataFrame) -> DataFrame:
    """Compute the number of active model calls, their peak concurrency and their total busy time per hour.

    Uses a sweep line: calls are split at hour boundaries, and each piece emits a +1 and a -1 event. The
    running sum of the events is the number of active calls.
    """
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    hour = F.col("hour")
    clipped_start = F.greatest(start, hour * HOUR)
    clipped_end = F.least(end, (hour + 1) * HOUR)
    events = F.array(
        F.struct(
            clipped_start.alias("at"),
            F.lit(1).alias("change"),
            (clipped_end - clipped_start).alias("busy"),
        ),
        F.struct(
            clipped_end.alias("at"),
            F.lit(-1).alias("change"),
            F.lit(None).cast("bigint").alias("busy"),
        ),
    )
    deltas = (
        deduplicate_spans(
            filter_model_calls(spans).filter(end > start), "started_at", "ended_at"
        )
        .withColumn(
            "hour",
            F.explode(F.sequence(floor_div(start, HOUR), floor_div(end - 1, HOUR))),
        )
        .select("hour", F.inline(events))
        .groupBy("hour", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count("busy").alias("n_calls"),
            F.sum("busy").alias("busy"),
        )
    )
    return (
        running_sum(
            deltas,
            "active",
            "change",
            keys=["hour"],
            order=["at"],
            block=floor_div(F.col("at"), 10 * SECOND),
        )
        .groupBy(F.timestamp_micros(hour * HOUR).alias("hour_start"))
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.max("active").alias("peak_calls"),
            sum_durations(F.col("busy"), SECOND).alias("busy_s"),
        )
    )


def get_slowest_per_day(log: DataFrame, spans: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` slowest requests per day, each with its slowest step."""
    latencies = deduplicate_requests(
        log, utc_day("requested_at").alias("day"), "latency_ms"
    ).dropna(subset="latency_ms")
    ranked = top_n_per_group(
        latencies, ["day"], [F.desc("latency_ms"), "request_id"], n, "rank"
    )
    slowest_requests, n_slowest = materialize_with_metrics(ranked)
    duration_desc = F.struct((-F.col("micros")).alias("order"), "span_id")
    slowest_steps = (
        KeySet(slowest_requests.select("request_id"), n_slowest)
        .keep(spans.filter(~F.col("step").isin(*WRAPPER_STEPS)))
        .select("request_id", "span_id", "step", duration())
        .dropna(subset="micros")
        .groupBy("request_id")
        .agg(
            F.min_by("step", duration_desc).alias("slowest_step"),
            (F.max("micros") / MILLISECOND).alias("slowest_ms"),
        )
    )
    return slowest_requests.join(slowest_steps, "request_id", "left").select(
        "day", "rank", "request_id", "latency_ms", "slowest_step", "slowest_ms"
    )


def reconcile_log_and_spans(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Find requests with a missing log row, a missing or incomplete trace, or a status mismatch between the two.

    Each span emits its own ID and its parent's. A parent is missing if only its children reference its ID,
    which an aggregation detects without a self-join.
    """
    parent_id = F.col("parent_span_id")
    null_boolean = F.lit(None).cast("boolean")
    span_refs = F.array(
        F.struct(
            "span_id",
            F.lit(True).alias("exists"),
            F.when(parent_id.isNull(), has_failed()).alias("root_failed"),
        ),
        F.struct(
            parent_id.alias("span_id"),
            F.lit(False).alias("exists"),
            null_boolean.alias("root_failed"),
        ),
    )
    traces = (
        spans.select("request_id", F.inline(span_refs))
        .filter(F.col("span_id").isNotNull())
        .groupBy("request_id", "span_id")
        .agg(
            F.bool_or("exists").alias("exists"),
            F.bool_or("root_failed").alias("root_failed"),
        )
        .groupBy("request_id")
        .agg(
            F.count_if("exists").alias("n_spans"),
            F.bool_and("exists").alias("whole"),
            F.bool_or("root_failed").alias("root_failed"),
        )
    )
    problem = (
        F.when(F.col("n_spans").isNull(), "no_trace")
        .when(F.col("served").isNull(), "not_logged")
        .when(F.col("root_failed").isNull(), "no_root")
        .when(~F.col("whole"), "lost_parent")
        .when(F.col("served") == F.col("root_failed"), "status_differs")
    )
    return (
        deduplicate_requests(log, succeeded().alias("served"))
        .join(traces, "request_id", "full")
        .select("request_id", problem.alias("problem"), zero_if_null("n_spans"))
        .filter(F.col("problem").isNotNull())
    )
