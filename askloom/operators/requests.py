"""Transformations for chat requests and the inference log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from askloom.functions.chat import get_last_message, inspect_request, request_question
from askloom.functions.clock import floor_div, utc_day
from askloom.functions.columns import (
    ColumnOrName,
    collect_in_order,
    compute_once,
    length_or_zero,
)
from askloom.limits import get_size_limit
from askloom.operators.skew import KeySet

STATUS_OK = 200


def succeeded() -> Column:
    """Return whether a logged request succeeded."""
    return F.col("status_code") == STATUS_OK


def logged_question() -> Column:
    """Extract the ``question`` from a log row's request body."""
    return compute_once(request_question("request_json")).alias("question")


def top_score() -> Column:
    """Return the highest score among a log row's hits."""
    return F.array_max("hits.score").alias("top_score")


def hit_keys() -> Column:
    """Return the ``chunk_ids`` of a log row's hits in rank order."""
    return F.col("hits.chunk_id").alias("chunk_ids")


def deduplicate_requests(log_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``request_id`` and ``columns`` from the log and drop duplicate rows.

    The projection is applied first to avoid shuffling the raw request bodies.
    """
    return log_df.select("request_id", *columns).distinct()


def explode_hits(requests: DataFrame) -> DataFrame:
    """Return one row per logged hit with ``request_id``, 1-based ``rank``, ``chunk_id`` and ``score``."""
    exploded = requests.select(
        "request_id", F.posexplode("hits").alias("position", "hit")
    )
    return exploded.select("request_id", (F.col("position") + 1).alias("rank"), "hit.*")


def extract_last_message(requests: DataFrame, column: str = "messages") -> DataFrame:
    """Add the content of the last message as ``question``, regardless of role. Earlier messages are ignored.

    ``column`` may be an array of messages, a struct with a ``messages`` field, or a JSON string of either.
    """
    data_type = requests.schema[column].dataType
    if isinstance(data_type, StringType):
        return requests.withColumn("question", compute_once(request_question(column)))
    messages = (
        F.col(column)["messages"]
        if isinstance(data_type, StructType)
        else F.col(column)
    )
    return requests.withColumn("question", get_last_message(messages)["content"])


def validate_requests(requests: DataFrame, json_col: str = "request_json") -> DataFrame:
    """Validate request bodies, adding ``valid``, a failure ``reason``, and ``question`` and ``n_messages`` if present."""
    parsed = requests.withColumn("_body", compute_once(inspect_request(json_col)))
    return parsed.select(
        *requests.columns, F.col("_body.reason").isNull().alias("valid"), "_body.*"
    )


def assemble_requests(turns: DataFrame) -> DataFrame:
    """Aggregate conversation turns into rows of ``conv_id``, ``part`` and ordered ``messages``.

    Each conversation normally produces one row. Oversized conversations go through a distributed sort
    and are split into multiple rows, ordered by ``part``.
    """
    messages_per_part = get_size_limit(turns, "messagesPerPart")
    turn_counts = turns.groupBy("conv_id").count()
    oversized_keys = KeySet.of(
        turn_counts.filter(F.col("count") > messages_per_part).select("conv_id")
    )
    parts = turns.withColumn("part", F.lit(0))
    if oversized_keys.size:
        # Sort on every column so that row numbering is deterministic across task retries.
        # The last sort key lets large numbers of duplicate rows be split across tasks.
        oversized_turns = oversized_keys.keep(
            turns.withColumn("split", F.spark_partition_id())
        )
        ordered = oversized_turns.orderBy("conv_id", "turn", "role", "text", "split")
        numbered = ordered.withColumn("position", F.monotonically_increasing_id())
        split_turns = numbered.select(
            *turns.columns,
            floor_div(F.col("position"), messages_per_part).alias("part")
        )
        parts = oversized_keys.exclude(parts).unionByName(split_turns)
    message = F.struct("role", F.col("text").alias("content"))
    return parts.groupBy("conv_id", "part").agg(
        collect_in_order("turn", message).alias("messages")
    )


def flatten_log(log_df: DataFrame) -> DataFrame:
    """Return one deduplicated row per request, with its body and hits summarized as flat columns."""
    return deduplicate_requests(
        validate_requests(log_df),
        utc_day("requested_at").alias("day"),
        "program_id",
        "status_code",
        "question",
        "n_messages",
        length_or_zero("hits").alias("n_hits"),
        top_score(),
        "response",
    )
