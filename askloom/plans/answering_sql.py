"""DuckDB reference queries for the answering jobs."""

from askloom.plans import shared_sql as sql

LAST_MESSAGE = """
SELECT conv_id, count(*) OVER (PARTITION BY conv_id) AS n_messages, role AS last_role, text AS question
FROM conversations
QUALIFY row_number() OVER (
    PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, role DESC NULLS LAST, text DESC NULLS LAST) = 1
"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, reason IS NULL AS valid, reason FROM {sql.REQUESTS}"
)

LOAD_SAVED_PROGRAMS = f"""
SELECT program_id, demo_no, k IS NOT NULL AS readable, k, instructions, prefixes[3] AS response_prefix,
       demos[demo_no].context AS demo_context, demos[demo_no].question AS demo_question,
       demos[demo_no].response AS demo_response
FROM (
    SELECT *, unnest(CASE WHEN len(demos) > 0 THEN range(1, len(demos) + 1) ELSE [0] END) AS demo_no
    FROM saved_programs LEFT JOIN {sql.VALID_PROGRAMS} USING (program_id))
"""

COLLECT_CONTEXT = f"""
SELECT request_id, count(h.rank) AS n_kept, coalesce(any_value(len(hits)), 0) - count(h.rank) AS n_dropped,
       coalesce(string_agg(chunk_id, ',' ORDER BY rank), '') AS chunk_ids,
       coalesce(string_agg(page_content, chr(10) ORDER BY rank), '') AS context
FROM (SELECT DISTINCT request_id, hits FROM inference_log) LEFT JOIN {sql.HIT_TEXTS} h USING (request_id)
GROUP BY request_id
"""

RENDER_PROMPTS = f"""
WITH contexts AS (
    SELECT request_id, string_agg(page_content, chr(10) ORDER BY rank) AS context
    FROM {sql.HIT_TEXTS} GROUP BY request_id),
asked AS (
    SELECT request_id, question, context, instructions, prefixes, demos
    FROM {sql.REQUESTS} JOIN {sql.VALID_PROGRAMS} USING (program_id) LEFT JOIN contexts USING (request_id)
    WHERE question IS NOT NULL),
shown AS (SELECT request_id, prefixes, unnest(demos) AS demo, generate_subscripts(demos, 1) AS n FROM asked)
SELECT request_id, 1::BIGINT AS message_no, 'system' AS role, instructions AS content FROM asked
UNION ALL
SELECT request_id, 2 * n, 'user',
       concat_ws(chr(10), prefixes[1] || ' ' || demo.context, prefixes[2] || ' ' || demo.question) FROM shown
UNION ALL
SELECT request_id, 2 * n + 1, 'assistant', coalesce(prefixes[3] || ' ' || demo.response, '') FROM shown
UNION ALL
SELECT request_id, 2 * len(demos) + 2, 'user',
       concat_ws(chr(10), prefixes[1] || ' ' || context, prefixes[2] || ' ' || question) FROM asked
"""

GENERATE_RESPONSES = f"""
SELECT request_id, CASE WHEN question IS NOT NULL THEN 'Response: ' || sentence END AS completion,
       CASE WHEN question IS NULL THEN 'no_question' WHEN sentence IS NULL THEN 'no_context' END AS error
FROM {sql.REQUESTS} LEFT JOIN (
    SELECT request_id, rank, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, {sql.sentences("page_content")} AS parts FROM {sql.HIT_TEXTS})) USING (request_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY {sql.shared_tokens("sentence", "question")} DESC, rank, n) = 1
"""

PARSE_COMPLETIONS = f"""
SELECT span_id, request_id,
       {sql.trimmed("string_split(chr(10) || completion, chr(10) || 'Response:')[2]")} AS response,
       CASE WHEN completion IS NULL THEN 'no_completion' WHEN response IS NULL THEN 'missing_field' END AS error
FROM {sql.MODEL_CALLS}
"""

ANSWER_CHAT_REQUESTS = f"""
WITH chats AS MATERIALIZED (SELECT request_id AS id, question AS text FROM {sql.REQUESTS})
SELECT id AS request_id, text AS question, coalesce(array_to_string(keys, ','), '') AS chunk_ids, response
FROM chats LEFT JOIN {sql.top_hit_keys("chats")} USING (id)
LEFT JOIN {sql.extractive_responses("(SELECT * FROM chats)")} USING (id)
"""

ANSWER_PLAIN_QUESTIONS = f"""
SELECT qa_id, response, chunk_id, source
FROM qa_pairs LEFT JOIN {sql.extractive_responses(sql.CURATED_QUESTIONS)} ON id = qa_id
"""
