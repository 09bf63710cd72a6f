"""DuckDB reference queries for each streaming job's output table after all input has been processed."""

from askloom.plans import shared_sql as sql
from askloom.plans.search_sql import VECTOR_SEARCH_EXACT

INGESTED_CHUNKS = f"""
SELECT unique_chunk_index, page_content, source, feed FROM {sql.VALID_LINES} WHERE unique_chunk_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_chunk_index ORDER BY line_id DESC) = 1
"""

SYNCED_INDEX = f"""
WITH live AS {sql.apply_latest_changes(sql.valid_key_chunks("doc_chunks"))}
SELECT live.*, coalesce(norm2, 0) AS norm2
FROM live LEFT JOIN {sql.norms(sql.chunk_texts("live"))} ON id = unique_chunk_index
"""

SERVED_REQUESTS = f"""
WITH chats AS MATERIALIZED (SELECT request_id AS id, question AS text, reason IS NULL AS valid FROM {sql.REQUESTS})
SELECT id AS request_id, valid, response
FROM chats LEFT JOIN {sql.extractive_responses("(SELECT id, text FROM chats WHERE valid)")} USING (id)
"""

SEARCH_LOG = f"""
SELECT search_id, count(rank) AS n_hits,
       coalesce(string_agg(unique_chunk_index, ',' ORDER BY rank), '') AS chunk_ids, max(score) AS top_score
FROM search_requests LEFT JOIN ({VECTOR_SEARCH_EXACT}) USING (search_id) GROUP BY search_id
"""

SERVING_HEALTH = f"""
SELECT date_trunc('hour', {sql.to_utc("requested_at")}) AS hour_start, program_id, count(*) AS n_requests,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS n_rejected,
       count(*) FILTER (status_code >= 500) AS n_failed,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM inference_log) GROUP BY hour_start, program_id
"""

USER_SESSIONS = f"""
WITH spaced AS (
    SELECT *, epoch_us(requested_at)
              - lag(epoch_us(requested_at)) OVER (PARTITION BY user_id ORDER BY requested_at) AS pause
    FROM (SELECT DISTINCT * FROM inference_log) WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY requested_at) AS session_no
    FROM spaced)
SELECT user_id, {sql.to_utc("min(requested_at)")} AS first_at, {sql.to_utc("max(requested_at)")} AS last_at,
       count(*) AS n_requests, count(*) FILTER (status_code <> 200) AS n_failed
FROM numbered GROUP BY user_id, session_no
"""

ASSEMBLED_TRACES = f"""
SELECT * EXCLUDE (steps), coalesce(array_to_string(
           [s FOR s IN ['root', 'retrieve', 'predict', 'format', 'lm_call', 'parse'] IF NOT list_contains(steps, s)],
           ','), '') AS missing_steps
FROM (
    SELECT request_id, count(*) AS n_spans, count(error_text) AS n_errors, list(step) AS steps,
           {sql.to_utc("min(started_at)")} AS started_at, {sql.to_utc("max(ended_at)")} AS ended_at
    FROM {sql.SPANS} GROUP BY request_id)
"""

TOKEN_LOAD = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {sql.to_utc("started_at")}) - to_minutes(minutes_back) AS window_start,
       count(*) AS n_calls, count(error_text) AS n_errors,
       sum(coalesce(n_prompt, 0) + coalesce(n_completion, 0))::BIGINT AS tokens
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {sql.MODEL_CALLS}) GROUP BY window_start
"""

VOTE_TALLIES = f"""
SELECT request_id, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       last(feedback_id ORDER BY given_at, feedback_id) AS last_feedback_id,
       last(positive ORDER BY given_at, feedback_id) AS last_positive
FROM {sql.VOTES_BY_VOTER} GROUP BY request_id
"""

RATED_ANSWERS = """
SELECT DISTINCT feedback_id, request_id, program_id, response, positive,
       (epoch_us(given_at) - epoch_us(requested_at)) / 1e6 AS delay_s
FROM review_feedback JOIN inference_log USING (request_id) WHERE delay_s BETWEEN 0 AND 168 * 3600
"""
