"""Streaming jobs that serve chat and search requests."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.clock import MILLISECOND, floor_div, micros_between
from askloom.models import Models
from askloom.operators.answering import (
    TRACE_STEPS,
    generate_responses,
    retrieve_for_program,
)
from askloom.operators.requests import validate_requests
from askloom.operators.retrieval import summarize_hits, vector_search
from askloom.program import Program
from askloom.session import materialize
from askloom.sources.folders import BatchLog
from askloom.sources.tables import SCHEMAS
from askloom.streaming.keyed_table import KeyedTable
from askloom.streaming.runner import first_arrivals, run_available_now

REQUEST_COLUMNS = (
    "request_id",
    "user_id",
    "conversation_id",
    "requested_at",
    "request_json",
)
LOG_SCHEMA = f"""
    {SCHEMAS["inference_log"]}, question string, completion string, error string, failed_step string,
    received_at timestamp, retrieved_at timestamp"""
REJECTED_REQUEST_SCHEMA = "request_id bigint, reason string, request_json string"
SEARCH_LOG_SCHEMA = (
    "search_id bigint, n_hits bigint, chunk_ids string, top_score double"
)
ANSWERED, REFUSED, FAILED = 200, 400, 500


def _now() -> Column:
    return F.lit(dt.datetime.now(dt.UTC))


def read_serving_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all requests processed by ``answer_stream``. The schema is a superset of the inference log's."""
    return BatchLog(spark, f"{path}/log", LOG_SCHEMA).read()


def read_serving_spans(spark: SparkSession, path: str) -> DataFrame:
    """Return the trace spans of all non-rejected requests, with the columns of the span table.

    Each step processes a whole micro-batch, so requests in a batch share their timestamps. Formatting and
    parsing are fused with the model call, so their spans have zero duration.
    """
    time_columns = {
        "root": ("received_at", "logged_at"),
        "retrieve": ("received_at", "retrieved_at"),
        "format": ("retrieved_at", "retrieved_at"),
        "parse": ("logged_at", "logged_at"),
    }
    output_columns = {
        "retrieve": "hits",
        "format": "program_id",
        "lm_call": "completion",
    }
    error_sources = {
        "root": ["retrieve", "lm_call", "parse"],
        "predict": ["lm_call", "parse"],
    }

    def build_span_id(step_no: int | None) -> Column:
        return (
            F.xxhash64("request_id", F.lit(step_no))
            if step_no
            else F.lit(None).cast("bigint")
        )

    def build_span(step_no: int, step: str, parent_no: int | None) -> Column:
        start_col, end_col = time_columns.get(step, ("retrieved_at", "logged_at"))
        fields = {
            "span_id": build_span_id(step_no),
            "parent_span_id": build_span_id(parent_no),
            "step": F.lit(step),
            "started_at": F.col(start_col),
            "ended_at": F.col(end_col),
            "inputs": F.to_json(
                F.struct("completion" if step == "parse" else "question")
            ),
            "outputs": F.to_json(F.struct(output_columns.get(step, "response"))),
            "error_text": F.when(
                F.col("failed_step").isin(error_sources.get(step, [step])),
                F.col("error"),
            ),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    spans = F.array(
        *(
            build_span(step_no, *step)
            for step_no, step in enumerate(TRACE_STEPS, start=1)
        )
    )
    accepted = read_serving_log(spark, path).filter(F.col("status_code") != REFUSED)
    return accepted.select("request_id", "user_id", F.inline(spans))


def answer_stream(
    requests: DataFrame, program: Program, index: DataFrame, models: Models, path: str
) -> DataFrame:
    """Deduplicate and answer a stream of requests. Returns the log, with ``valid`` false for rejected requests.

    Every request is written to ``<path>/log``; malformed ones are also written to ``<path>/quarantine``.
    """
    log = BatchLog(requests.sparkSession, f"{path}/log", LOG_SCHEMA)
    quarantine = BatchLog(
        requests.sparkSession, f"{path}/quarantine", REJECTED_REQUEST_SCHEMA
    )
    error = F.col("error")
    result_columns = {
        "status_code": F.when(error.isNull(), ANSWERED).otherwise(FAILED),
        "hits": F.transform(
            "context", lambda hit: hit.dropFields("source", "page_content")
        ),
        "failed_step": F.when(F.col("retrieval_error").isNotNull(), "retrieve")
        .when(error.isNotNull() & F.col("completion").isNull(), "lm_call")
        .when(error.isNotNull(), "parse"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.batches():
            return
        timestamps = {"received_at": _now()}
        rejected = batch.filter(~F.col("valid"))
        quarantine.append(rejected, batch_id)
        retrieved = retrieve_for_program(
            batch.filter("valid"), "request_id", index, models, program
        )
        timestamps["retrieved_at"] = _now()
        answers = generate_responses(
            retrieved, models.language_model, [program]
        ).withColumns(result_columns)
        answers = materialize(
            answers.select(
                *REQUEST_COLUMNS,
                *result_columns,
                "question",
                "completion",
                "response",
                "error",
            )
        )
        timestamps["logged_at"] = _now()
        rejections = rejected.select(
            *REQUEST_COLUMNS,
            F.lit(REFUSED).alias("status_code"),
            F.col("reason").alias("error"),
        )
        log_rows = answers.unionByName(
            rejections, allowMissingColumns=True
        ).withColumns(timestamps)
        latency = floor_div(micros_between("received_at", "logged_at"), MILLISECOND)
        program_id = F.lit(program.program_id).cast("bigint")
        log.append(
            log_rows.withColumns({"latency_ms": latency, "program_id": program_id}),
            batch_id,
        )

    run_available_now(
        validate_requests(
            first_arrivals(requests.select(*REQUEST_COLUMNS), "request_id")
        ),
        path,
        process_batch,
    )
    return log.read().withColumn("valid", F.col("status_code") != REFUSED)


def search_stream(searches: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Run a stream of searches against the index's stored vectors. Returns the search log.

    The stream is stateless: a redelivered search overwrites its existing row.
    """
    log = KeyedTable(
        searches.sparkSession, f"{path}/log", SEARCH_LOG_SCHEMA, ["search_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        unique_searches = batch.dropDuplicates(["search_id"])
        log.upsert(
            summarize_hits(unique_searches, vector_search(unique_searches, index)),
            batch_id,
        )

    run_available_now(searches.drop("requested_at", "query_text"), path, process_batch)
    return log.read()
