"""Usage analytics on the request log: unanswered questions, frequent questions and active users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.chat import request_question
from askloom.functions.clock import utc_day
from askloom.functions.columns import compute_once
from askloom.functions.text import question_key
from askloom.operators.requests import deduplicate_requests, succeeded, top_score
from askloom.session import materialize_with_metrics

MIN_MATCH_SCORE = 0.5
MIN_FREQUENT_SHARE = 0.002
# HLL sketches with 2**14 registers estimate distinct counts with a standard error under 1%.
SKETCH_PRECISION = 14


def _logged_question_key() -> Column:
    return compute_once(question_key(request_question("request_json"))).alias(
        "question_key"
    )


def find_unanswered_questions(
    request_log: DataFrame, min_score: float = MIN_MATCH_SCORE
) -> DataFrame:
    """Return served questions for which no request retrieved a hit scoring at least ``min_score``."""
    return (
        deduplicate_requests(
            request_log.filter(succeeded()),
            _logged_question_key(),
            "user_id",
            "requested_at",
            top_score(),
        )
        .dropna(subset="question_key")
        .groupBy("question_key")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
            F.max("top_score").alias("best_score"),
            F.max("requested_at").alias("last_asked_at"),
        )
        .filter(F.col("best_score").isNull() | (F.col("best_score") < min_score))
    )


def find_frequent_questions(
    request_log: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return questions that account for at least ``min_share`` of all questions asked, with ``n_requests``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. Only
    the candidates are counted, so the text of the long tail of rare questions is never shuffled.
    """
    requests = deduplicate_requests(request_log, _logged_question_key()).dropna(
        subset="question_key"
    )
    questions, n_questions = materialize_with_metrics(
        requests.select("question_key", F.xxhash64("question_key").alias("key_hash"))
    )
    candidates = questions.freqItems(["key_hash"], min_share / 2).select(
        F.explode("key_hash_freqItems").alias("key_hash")
    )
    return (
        questions.join(F.broadcast(candidates), "key_hash", "left_semi")
        .groupBy("question_key")
        .agg(F.count("*").alias("n_requests"))
        .filter(F.col("n_requests") >= round(min_share * n_questions, 6))
    )


def estimate_active_users(request_log: DataFrame) -> DataFrame:
    """Estimate distinct users and conversations per day, and distinct users over the trailing seven days.

    The log is scanned once to build daily HLL sketches. Weekly counts come from the union of those sketches.
    """
    daily_sketches = request_log.groupBy(
        utc_day("requested_at").alias("active_on")
    ).agg(
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        F.hll_sketch_agg("conversation_id", SKETCH_PRECISION).alias("conversations"),
    )
    is_same_day = F.col("days_later") == 0

    def estimate_distinct(sketches: Column) -> Column:
        merged = F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
        # Force a merge with a self-union: the estimate of a never-merged sketch depends on input row order.
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("active_on", "days_later").alias("day"))
        .agg(
            estimate_distinct(F.when(is_same_day, F.col("users"))).alias("daily_users"),
            estimate_distinct(F.when(is_same_day, F.col("conversations"))).alias(
                "daily_conversations"
            ),
            estimate_distinct(F.col("users")).alias("weekly_users"),
            F.bool_or(is_same_day).alias("has_requests"),
        )
        .filter("has_requests")
        .drop("has_requests")
    )
