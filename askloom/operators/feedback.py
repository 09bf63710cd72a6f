"""Quality metrics and training data derived from votes and corrections on served answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.clock import utc_day, utc_week
from askloom.functions.columns import ColumnOrName
from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.functions.text import has_content, question_key
from askloom.operators.chunks import CHUNK_KEY
from askloom.operators.examples import split_train_val, to_examples
from askloom.operators.requests import (
    deduplicate_requests,
    hit_keys,
    logged_question,
    succeeded,
)
from askloom.operators.skew import top_n_per_group, skew_join
from askloom.session import materialize

SAMPLES_PER_GROUP = 20


def get_latest_votes(feedback: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``given_at``, ``feedback_id`` and ``positive`` of the latest vote per request and ``extra_keys``."""
    return (
        feedback.dropna(subset=["request_id", "positive"])
        .groupBy("request_id", *extra_keys)
        .agg(F.max(F.struct("given_at", "feedback_id", "positive")).alias("vote"))
        .select("request_id", *extra_keys, "vote.*")
    )


def join_latest_votes(
    request_log: DataFrame, feedback: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Select ``columns`` from each deduplicated request and left join its latest vote."""
    return deduplicate_requests(request_log, *columns).join(
        get_latest_votes(feedback), "request_id", "left"
    )


def build_feedback_report(request_log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute request counts, failure counts and the positive vote rate per day and program."""
    return (
        join_latest_votes(
            request_log,
            feedback,
            utc_day("requested_at").alias("day"),
            "program_id",
            "status_code",
        )
        .groupBy("day", "program_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~succeeded()).alias("n_failed"),
            F.count("positive").alias("n_rated"),
            F.count_if("positive").alias("n_positive"),
        )
        .withColumn("positive_rate", F.try_divide("n_positive", "n_rated"))
    )


def logs_to_trainset(
    request_log: DataFrame, feedback: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Build examples from the latest approved answer per ``question_key``, with the count of approved answers.

    An answer is approved if it was served, is not empty, and its latest vote is positive.
    """
    served = request_log.filter(succeeded() & (F.col("response") != ""))
    latest_answer = F.max_by(
        F.struct("request_id", "question", "response"),
        F.struct("requested_at", "request_id"),
    )
    return (
        join_latest_votes(
            served, feedback, "requested_at", logged_question(), "response"
        )
        .filter(F.col("positive") & has_content("question"))
        .groupBy(question_key("question").alias("question_key"), *extra_keys)
        .agg(latest_answer.alias("newest"), F.count("*").alias("n_approved"))
        .select("*", "newest.*")
        .drop("newest")
        .withColumnRenamed("request_id", "example_id")
        .transform(to_examples, {"question": "question", "response": "response"})
    )


def build_weekly_trainsets(request_log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Build train/val examples per ``week_start`` of approval. A question stays in the same split across weeks."""
    week_start = utc_week(F.greatest("requested_at", "given_at")).alias("week_start")
    return split_train_val(
        logs_to_trainset(request_log, feedback, week_start), key="question_key"
    )


def merge_corrections(
    qa_pairs: DataFrame, request_log: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Upsert corrections into the curated Q&A pairs, keeping one answer per question. The latest correction wins."""
    latest_corrections = (
        feedback.filter(has_content("corrected_response"))
        .groupBy("request_id")
        .agg(
            F.max(F.struct("given_at", "feedback_id", "corrected_response")).alias(
                "correction"
            )
        )
    )
    corrections = deduplicate_requests(request_log, logged_question()).join(
        latest_corrections, "request_id"
    )
    pairs = qa_pairs.select("question", F.struct("qa_id", "answer").alias("pair"))
    pair = F.col("pair")
    correction = F.col("correction")
    action = (
        F.when(correction.isNull(), "kept")
        .when(pair.isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        pairs.unionByName(corrections.drop("request_id"), allowMissingColumns=True)
        .filter(has_content("question"))
        .groupBy(question_key("question").alias("question_key"))
        .agg(F.max(pair).alias("pair"), F.max(correction).alias("correction"))
        .select(
            "question_key",
            "pair.qa_id",
            "correction.feedback_id",
            F.coalesce("correction.corrected_response", "pair.answer").alias("answer"),
            action.alias("action"),
        )
    )


def aggregate_votes_by_page(
    request_log: DataFrame, feedback: DataFrame, index: DataFrame
) -> DataFrame:
    """Count the requests that cited each manual page and compute their negative vote rate."""
    pages = index.select(CHUNK_KEY, "source").dropna(subset="source")
    requests = materialize(deduplicate_requests(request_log, hit_keys()))
    hits = requests.select("request_id", F.explode("chunk_ids").alias(CHUNK_KEY))
    return (
        skew_join(hits, pages, CHUNK_KEY, spread_by="request_id")
        .groupBy("request_id")
        .agg(F.collect_set("source").alias("sources"))
        .join(get_latest_votes(feedback), "request_id", "left")
        .select(F.explode("sources").alias("source"), "positive")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("positive").alias("n_rated"),
            F.count_if(~F.col("positive")).alias("n_negative"),
        )
        .withColumn("negative_rate", F.try_divide("n_negative", "n_rated"))
    )


def compute_vote_agreement(feedback: DataFrame) -> DataFrame:
    """Compute how often each ``reviewer_id`` agrees with other reviewers on the same request.

    Agreement is derived from per-request vote counts, which avoids a pairwise self-join of the votes.
    """
    votes = materialize(
        get_latest_votes(feedback.dropna(subset="reviewer_id"), "reviewer_id")
    )
    vote_counts = votes.groupBy("request_id").agg(
        F.count("*").alias("n_all"), F.count_if("positive").alias("n_for")
    )
    n_matching_votes = F.when(F.col("positive"), F.col("n_for")).otherwise(
        F.col("n_all") - F.col("n_for")
    )
    return (
        skew_join(votes, vote_counts, "request_id", spread_by="reviewer_id")
        .groupBy("reviewer_id")
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if("positive").alias("n_positive"),
            F.sum(F.col("n_all") - 1).alias("n_pairs"),
            F.sum(n_matching_votes - 1).alias("n_agree"),
        )
        .withColumn("agreement", F.try_divide("n_agree", "n_pairs"))
    )


def review_queue(
    request_log: DataFrame,
    feedback: DataFrame,
    n: int = SAMPLES_PER_GROUP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample up to ``n`` unrated answers per day and program."""
    answers = request_log.filter(succeeded() & F.col("response").isNotNull())
    with_votes = join_latest_votes(
        answers, feedback, utc_day("requested_at").alias("day"), "program_id"
    )
    unrated = materialize(
        with_votes.filter(F.col("positive").isNull()).select(
            F.struct("day", "program_id").alias("group"), "request_id"
        )
    )
    sampled = top_n_per_group(
        unrated,
        ["group"],
        [uniform_hash(seed, "request_id"), "request_id"],
        n,
        "pick_no",
    )
    group_sizes = unrated.groupBy("group").agg(F.count("*").alias("n_eligible"))
    return sampled.join(group_sizes, "group").select(
        "group.*", "pick_no", "request_id", "n_eligible"
    )
