"""DuckDB reference SQL for the evaluation jobs."""

from askloom.plans import shared_sql as sql

SAVE_EVAL_SET = """
SELECT eval_id, len(messages) AS n_messages, messages[-1].content AS question, expected_response,
       CASE WHEN expected_doc_uris IS NOT NULL
            THEN coalesce(list_aggregate(expected_doc_uris, 'string_agg', chr(10)), '') END AS doc_uris
FROM eval_set
"""

PROJECT_EVAL_DOCS = "SELECT page_content AS content, source AS doc_uri FROM doc_chunks"

EVAL_SET_COVERAGE = """
SELECT doc_uri, coalesce(c.n, 0) AS n_chunks, coalesce(q.n, 0) AS n_questions,
       CASE WHEN c.n IS NULL THEN 'gone' WHEN q.n IS NULL THEN 'untested' ELSE 'tested' END AS status
FROM (SELECT source AS doc_uri, count(*) AS n FROM (SELECT DISTINCT * FROM doc_chunks) GROUP BY source) c
FULL JOIN (
    SELECT doc_uri, count(DISTINCT eval_id) AS n
    FROM (SELECT eval_id, unnest(expected_doc_uris) AS doc_uri FROM eval_set) GROUP BY doc_uri) q USING (doc_uri)
WHERE doc_uri IS NOT NULL
"""


def build_plain_evaluation_sql(chunks: str) -> str:
    """Build the query that scores the baseline program's answers when it retrieves from ``chunks``."""
    return f"""
        SELECT eval_id, response, {sql.token_f1("response", "expected_response")} >= 0.5 AS correct,
               {sql.doc_recall("expected_doc_uris", "sources")} AS doc_recall
        FROM eval_set LEFT JOIN {sql.extractive_responses(sql.EVAL_QUESTIONS, chunks=chunks)} ON id = eval_id"""


EVALUATE_PLAIN_PROGRAM = build_plain_evaluation_sql("index_entries")

EVALUATE_SAVED_PROGRAM = f"""
WITH newest AS (SELECT * FROM {sql.VALID_PROGRAMS} ORDER BY saved_at DESC, program_id DESC LIMIT 1)
SELECT eval_id, newest.program_id, response, {sql.token_f1("response", "expected_response")} >= 0.5 AS correct
FROM eval_set JOIN newest ON true
LEFT JOIN {sql.extractive_responses(sql.EVAL_QUESTIONS, "(SELECT * FROM newest)")} ON id = eval_id
"""
