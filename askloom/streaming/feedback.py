"""Streaming jobs that aggregate feedback votes and join them to the answers they rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.clock import HOUR, SECOND, micros_between
from askloom.operators.feedback import get_latest_votes
from askloom.operators.skew import skew_join
from askloom.sources.folders import BatchLog
from askloom.streaming.keyed_table import KeyedTable
from askloom.streaming.runner import first_arrivals, run_available_now

MAX_RATING_DELAY = 168 * HOUR

VOTE_SCHEMA = "request_id bigint, reviewer_id bigint, given_at timestamp, feedback_id bigint, positive boolean"
TALLY_SCHEMA = "request_id bigint, n_positive bigint, n_negative bigint, last_feedback_id bigint, last_positive boolean"
ANSWER_SCHEMA = (
    "request_id bigint, program_id bigint, requested_at timestamp, response string"
)
RATING_SCHEMA = (
    "request_id bigint, feedback_id bigint, given_at timestamp, positive boolean"
)
RATED_ANSWER_SCHEMA = """
    feedback_id bigint, request_id bigint, program_id bigint, response string, positive boolean, delay_s double"""


def aggregate_votes(feedback: DataFrame, path: str) -> DataFrame:
    """Return each request's positive and negative vote counts and latest vote. Only a reviewer's latest vote counts."""
    votes = KeyedTable(
        feedback.sparkSession,
        f"{path}/votes",
        VOTE_SCHEMA,
        ["request_id", "reviewer_id"],
    )
    vote_counts = KeyedTable(
        feedback.sparkSession, f"{path}/tallies", TALLY_SCHEMA, ["request_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current_votes = get_latest_votes(
            batch.unionByName(votes.read_matching(batch)), "reviewer_id"
        )
        latest_vote = F.max(F.struct("given_at", "feedback_id", "positive"))
        updated_counts = current_votes.groupBy("request_id").agg(
            F.count_if("positive").alias("n_positive"),
            F.count_if(~F.col("positive")).alias("n_negative"),
            latest_vote["feedback_id"].alias("last_feedback_id"),
            latest_vote["positive"].alias("last_positive"),
        )
        vote_counts.upsert(updated_counts, batch_id)
        votes.upsert(
            current_votes.join(
                batch.select("feedback_id").distinct(), "feedback_id", "left_semi"
            ),
            batch_id,
        )

    run_available_now(
        feedback.dropna(subset=["request_id", "positive"]).select(votes.columns),
        path,
        process_batch,
    )
    return vote_counts.read()


def _join_ratings_to_answers(
    ratings: DataFrame, answers: DataFrame, max_delay: int
) -> DataFrame:
    delay = micros_between("requested_at", "given_at")
    joined = skew_join(ratings, answers, "request_id", spread_by="feedback_id")
    return joined.filter(delay.between(0, max_delay)).withColumn(
        "delay_s", delay / SECOND
    )


def join_feedback_to_answers(
    log: DataFrame, feedback: DataFrame, path: str, max_delay: int = MAX_RATING_DELAY
) -> DataFrame:
    """Join each feedback row to the answer it rates, if given within ``max_delay`` microseconds of the request.

    Either side may arrive arbitrarily late, so both are stored in tables rather than in stream-stream
    join state, which would hold every response and send a hot request key to a single task. A joined
    row is written by the batch in which its second side arrives.
    """
    spark = log.sparkSession
    answers = KeyedTable(spark, f"{path}/answers", ANSWER_SCHEMA, ["request_id"])
    ratings = KeyedTable(
        spark, f"{path}/ratings", RATING_SCHEMA, ["request_id", "feedback_id"]
    )
    rated_answers = BatchLog(spark, f"{path}/pairs", RATED_ANSWER_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_answers = batch.filter(F.col("feedback_id").isNull()).select(
            answers.columns
        )
        new_ratings = batch.filter(F.col("feedback_id").isNotNull()).select(
            ratings.columns
        )
        new_rating_matches = _join_ratings_to_answers(
            new_ratings,
            new_answers.unionByName(answers.read_matching(new_ratings)),
            max_delay,
        )
        late_answer_matches = _join_ratings_to_answers(
            ratings.read_matching(new_answers), new_answers, max_delay
        )
        # Write the joined rows first, so a replay finds either them already written or both tables unchanged.
        rated_answers.append(
            new_rating_matches.unionByName(late_answer_matches), batch_id
        )
        answers.upsert(new_answers, batch_id)
        ratings.upsert(new_ratings, batch_id)

    answer_stream = first_arrivals(log.select(answers.columns), "request_id")
    rating_stream = first_arrivals(
        feedback.dropna(subset="request_id").select(ratings.columns), "feedback_id"
    )
    run_available_now(
        answer_stream.unionByName(rating_stream, allowMissingColumns=True),
        path,
        process_batch,
    )
    return rated_answers.read()
