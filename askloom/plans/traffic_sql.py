"""DuckDB SQL reference queries for the inference log jobs."""

from askloom.plans import shared_sql as sql

TOP_SCORE = "list_max([h.score FOR h IN hits])"

UNPACK_INFERENCE_LOG = f"""
SELECT request_id, {sql.utc_date("requested_at")} AS day, program_id, status_code, question,
       len(messages) AS n_messages, coalesce(len(hits), 0) AS n_hits, {TOP_SCORE} AS top_score, response
FROM {sql.REQUESTS}
"""

CHUNK_USAGE = f"""
SELECT unique_chunk_index, count(request_id) AS n_requests, count(*) FILTER (rank = 1) AS n_first,
       count(DISTINCT user_id) AS n_users, avg(rank) AS mean_rank, {sql.to_utc("max(requested_at)")} AS last_used_at
FROM index_entries LEFT JOIN (
    SELECT * FROM {sql.LOGGED_HITS} QUALIFY row_number() OVER (PARTITION BY request_id, chunk_id ORDER BY rank) = 1
) ON chunk_id = unique_chunk_index GROUP BY unique_chunk_index
"""

CONTEXT_REDUNDANCY = f"""
SELECT day, count(*) AS n_requests, count(*) FILTER (wasted > 0) AS n_affected, sum(counted)::BIGINT AS n_hits,
       sum(wasted)::BIGINT AS n_wasted, n_wasted / n_hits AS wasted_share
FROM (
    SELECT {sql.utc_date("requested_at")} AS day, count(*) AS counted,
           count(*) - count(DISTINCT page_content) AS wasted
    FROM {sql.HIT_TEXTS} GROUP BY request_id, day)
GROUP BY day
"""

RESPONSE_GROUNDEDNESS = f"""
WITH backed AS (
    SELECT request_id, len({sql.tokens("response")}) AS n_tokens, chunk_id, rank,
           list_intersect({sql.tokens("response")}, {sql.tokens("page_content")}) AS backing
    FROM (SELECT DISTINCT * FROM inference_log) LEFT JOIN {sql.HIT_TEXTS} USING (request_id)
    WHERE status_code = 200 AND response IS NOT NULL)
SELECT request_id, n_tokens, len(list_distinct(flatten(list(backing)))) AS n_supported,
       n_supported / nullif(n_tokens, 0) AS groundedness,
       first(chunk_id ORDER BY len(backing) DESC, rank) FILTER (len(backing) > 0) AS best_chunk_id
FROM backed GROUP BY request_id, n_tokens
"""

STALE_CONTEXT_SERVED = f"""
SELECT request_id, chunk_id, change_id,
       CASE WHEN change_type = 'delete' THEN 'deleted'
            WHEN delivered_at > requested_at THEN 'edit_pending' END AS problem,
       (epoch_us(requested_at) - epoch_us(committed_at)) / 1e6 AS age_s
FROM {sql.LOGGED_HITS} JOIN chunk_changes ON unique_chunk_index = chunk_id AND committed_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, chunk_id ORDER BY commit_version DESC, change_id DESC) = 1
    AND problem IS NOT NULL
"""

KNOWLEDGE_GAPS = f"""
SELECT {sql.normalize_question("question")} AS question_key, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       max({TOP_SCORE}) AS best_score, {sql.to_utc("max(requested_at)")} AS last_asked_at
FROM {sql.REQUESTS} WHERE status_code = 200 AND question_key IS NOT NULL
GROUP BY question_key HAVING coalesce(best_score, 0) < 0.5
"""

FREQUENT_QUESTIONS = f"""
SELECT {sql.normalize_question("question")} AS question_key, count(*) AS n_requests
FROM {sql.REQUESTS} WHERE question_key IS NOT NULL
GROUP BY question_key QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""

EXACT_ACTIVE_USERS = f"""
WITH visits AS (SELECT {sql.utc_date("requested_at")} AS day, user_id, conversation_id FROM inference_log)
SELECT day, count(DISTINCT user_id) AS daily_users, count(DISTINCT conversation_id) AS daily_conversations,
       (SELECT count(DISTINCT user_id) FROM visits w WHERE w.day BETWEEN v.day - 6 AND v.day) AS weekly_users
FROM visits v GROUP BY day
"""
