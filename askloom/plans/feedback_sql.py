"""DuckDB reference SQL for the feedback jobs."""

from askloom.plans import shared_sql as sql

FEEDBACK_REPORT = f"""
SELECT {sql.utc_date("requested_at")} AS day, program_id, count(*) AS n_requests,
       count(*) FILTER (status_code <> 200) AS n_failed, count(positive) AS n_rated,
       count(*) FILTER (positive) AS n_positive, avg(positive::INT) AS positive_rate
FROM (SELECT DISTINCT * FROM inference_log) LEFT JOIN {sql.VOTES} USING (request_id) GROUP BY day, program_id
"""

LOGS_TO_TRAINSET = f"""
SELECT {sql.normalize_question("question")} AS question_key, request_id, question, response,
       count(*) OVER (PARTITION BY question_key) AS n_approved
FROM {sql.REQUESTS} JOIN {sql.VOTES} USING (request_id)
WHERE positive AND status_code = 200 AND question_key IS NOT NULL AND response <> ''
QUALIFY row_number() OVER (PARTITION BY question_key ORDER BY requested_at DESC, request_id DESC) = 1
"""

MERGE_CORRECTIONS_INTO_QA = f"""
WITH pairs AS (
    SELECT {sql.normalize_question("question")} AS question_key, qa_id, answer FROM qa_pairs
    QUALIFY row_number() OVER (PARTITION BY question_key ORDER BY qa_id DESC) = 1),
corrections AS (
    SELECT {sql.normalize_question("question")} AS question_key, feedback_id, corrected_response
    FROM review_feedback JOIN {sql.REQUESTS} USING (request_id) WHERE {sql.has_content("corrected_response")}
    QUALIFY row_number() OVER (PARTITION BY question_key ORDER BY given_at DESC, feedback_id DESC) = 1)
SELECT question_key, qa_id, feedback_id, coalesce(corrected_response, answer) AS answer,
       CASE WHEN feedback_id IS NULL THEN 'kept' WHEN qa_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM pairs FULL JOIN corrections USING (question_key) WHERE question_key IS NOT NULL
"""

DOCUMENT_FEEDBACK = f"""
SELECT source, count(*) AS n_requests, count(positive) AS n_rated, count(*) FILTER (NOT positive) AS n_negative,
       avg((NOT positive)::INT) AS negative_rate
FROM (SELECT DISTINCT request_id, source FROM {sql.LOGGED_HITS} JOIN index_entries ON unique_chunk_index = chunk_id)
LEFT JOIN {sql.VOTES} USING (request_id) WHERE source IS NOT NULL GROUP BY source
"""

VOTE_AGREEMENT = f"""
WITH votes AS (SELECT * FROM {sql.VOTES_BY_VOTER} WHERE reviewer_id IS NOT NULL)
SELECT v.reviewer_id, count(DISTINCT v.request_id) AS n_votes,
       count(DISTINCT v.request_id) FILTER (v.positive) AS n_positive, count(o.positive) AS n_pairs,
       count(*) FILTER (o.positive = v.positive) AS n_agree, n_agree / nullif(n_pairs, 0) AS agreement
FROM votes v LEFT JOIN votes o ON o.request_id = v.request_id AND o.reviewer_id <> v.reviewer_id
GROUP BY v.reviewer_id
"""
