"""Jobs that analyse the traces of served requests."""

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import span_trees, traces
from askloom.sources.tables import read_table


def _read_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_spans")


def span_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts, error counts and exact duration percentiles per step."""
    return traces.compute_span_stats(_read_spans(spark, data_dir))


def span_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per step, cheaply enough for dashboards."""
    return traces.compute_daily_latency(_read_spans(spark, data_dir))


def flatten_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each trace into one row with per-step durations and a retry count."""
    return traces.compute_trace_timings(_read_spans(spark, data_dir))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the self time of each step, which excludes time spent in child spans."""
    return span_trees.compute_self_time_by_step(_read_spans(spark, data_dir))


def span_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's path from its topmost ancestor, at any depth, and flag orphaned spans."""
    return span_trees.compute_tree_paths(_read_spans(spark, data_dir))


def trace_error_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the steps where errors originate and count the requests that recover."""
    return traces.find_error_origins(_read_spans(spark, data_dir))


def token_usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls and tokens per user and day, with a running total, for cost attribution."""
    return traces.compute_daily_token_usage(_read_spans(spark, data_dir))


def model_call_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent model calls per hour, for chat model capacity planning."""
    return traces.compute_hourly_concurrency(_read_spans(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per day, each with its slowest step."""
    return traces.get_slowest_per_day(
        read_table(spark, data_dir, "inference_log"), _read_spans(spark, data_dir)
    )


def reconcile_log_and_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with a missing log row, a missing or incomplete trace, or a status mismatch between the two."""
    return traces.reconcile_log_and_spans(
        read_table(spark, data_dir, "inference_log"), _read_spans(spark, data_dir)
    )
