"""DuckDB SQL reference queries for the trace jobs."""

from askloom.plans import shared_sql as sql

SPAN_STATS = f"""
SELECT step, n_spans, n_errors, n_timed, mean_ms, rising[(50 * n_timed + 99) // 100] AS p50_ms,
       rising[(95 * n_timed + 99) // 100] AS p95_ms, rising[(99 * n_timed + 99) // 100] AS p99_ms,
       rising[-1] AS max_ms
FROM (
    SELECT step, count(*) AS n_spans, count(error_text) AS n_errors, count(ms) AS n_timed, avg(ms) AS mean_ms,
           list(ms ORDER BY ms) FILTER (ms IS NOT NULL) AS rising
    FROM {sql.SPANS} GROUP BY step)
"""

FLATTEN_TRACES = f"""
SELECT request_id, count(*) AS n_spans, sum(ms) FILTER (step = 'root') AS root_ms,
       sum(ms) FILTER (step = 'retrieve') AS retrieve_ms, sum(ms) FILTER (step = 'format') AS format_ms,
       sum(ms) FILTER (step = 'lm_call') AS lm_call_ms, sum(ms) FILTER (step = 'parse') AS parse_ms,
       greatest(count(*) FILTER (step = 'predict') - 1, 0) AS n_retries,
       bool_or(error_text IS NOT NULL) FILTER (step = 'root') AS failed
FROM {sql.SPANS} GROUP BY request_id
"""

SPAN_SELF_TIME = f"""
WITH timed AS (
    SELECT *, epoch_us(started_at) AS opens, epoch_us(ended_at) AS closes FROM {sql.SPANS} WHERE ms IS NOT NULL),
edges AS (
    SELECT p.span_id, unnest([greatest(c.opens, p.opens), least(c.closes, p.closes)]) AS instant,
           unnest([1, -1]) AS change
    FROM timed p JOIN timed c ON c.parent_span_id = p.span_id AND c.request_id = p.request_id
    WHERE c.opens < p.closes AND c.closes > p.opens),
stretches AS (
    SELECT span_id, sum(change) OVER along AS n_active, lead(instant) OVER along - instant AS length
    FROM edges WINDOW along AS (PARTITION BY span_id ORDER BY instant)),
covered AS (SELECT span_id, sum(length) AS length FROM stretches WHERE n_active > 0 GROUP BY span_id)
SELECT step, count(*) AS n_spans, sum(closes - opens) / 1000 AS total_ms,
       sum(closes - opens - coalesce(length, 0)) / 1000 AS self_ms
FROM timed LEFT JOIN covered USING (span_id) GROUP BY step
"""

SPAN_TREE_PATHS = f"""
WITH RECURSIVE spans AS (SELECT span_id, request_id, parent_span_id, step FROM {sql.SPANS}),
chains AS (
    SELECT span_id, request_id, [span_id] AS seen, parent_span_id AS next_id, step AS path FROM spans
    UNION ALL
    SELECT c.span_id, c.request_id, list_append(seen, p.span_id), p.parent_span_id, p.step || '/' || path
    FROM chains c JOIN spans p ON p.span_id = c.next_id AND p.request_id = c.request_id
    WHERE NOT list_contains(seen, p.span_id)),
ended AS (SELECT c.* FROM chains c ANTI JOIN spans p ON p.span_id = c.next_id AND p.request_id = c.request_id)
SELECT span_id, spans.request_id, seen[-1] AS top_span_id, len(seen) - 1 AS depth, path,
       path IS NOT NULL AND next_id IS NULL AS rooted
FROM spans LEFT JOIN ended USING (span_id)
"""

TRACE_ERROR_ORIGIN = f"""
WITH failed AS (SELECT * FROM {sql.SPANS} WHERE error_text IS NOT NULL),
recovered AS (
    SELECT request_id FROM request_spans WHERE step = 'root' GROUP BY request_id HAVING count(error_text) = 0)
SELECT step, error_text, count(*) AS n_spans, count(DISTINCT f.request_id) AS n_requests,
       count(DISTINCT r.request_id) AS n_recovered,
       {sql.to_utc("min(started_at)")} AS first_at, {sql.to_utc("max(started_at)")} AS last_at
FROM failed f ANTI JOIN failed c ON c.parent_span_id = f.span_id AND c.request_id = f.request_id
LEFT JOIN recovered r ON r.request_id = f.request_id GROUP BY step, error_text
"""

TOKEN_USAGE_BY_USER = f"""
SELECT *, (sum(prompt_tokens + completion_tokens) OVER (PARTITION BY user_id ORDER BY day))::BIGINT AS tokens_to_date
FROM (
    SELECT user_id, {sql.utc_date("started_at")} AS day, count(*) AS n_calls,
           count(*) - count(n_prompt + n_completion) AS n_unmetered,
           coalesce(sum(n_prompt) FILTER (n_completion IS NOT NULL), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(n_completion) FILTER (n_prompt IS NOT NULL), 0)::BIGINT AS completion_tokens
    FROM {sql.MODEL_CALLS} GROUP BY user_id, day)
"""

MODEL_CALL_CONCURRENCY = f"""
WITH calls AS (
    SELECT span_id, {sql.to_utc("started_at")} AS opens, {sql.to_utc("ended_at")} AS closes
    FROM {sql.SPANS} WHERE step = 'lm_call' AND ended_at > started_at),
parts AS (
    SELECT span_id, hour_start, greatest(opens, hour_start) AS opens,
           least(closes, hour_start + INTERVAL 1 HOUR) AS closes
    FROM (SELECT *, unnest(range(date_trunc('hour', opens), closes, INTERVAL 1 HOUR)) AS hour_start FROM calls))
SELECT hour_start, count(*) AS n_calls,
       max((SELECT count(*) FROM parts o
            WHERE o.hour_start = p.hour_start AND o.opens <= p.opens AND p.opens < o.closes)) AS peak_calls,
       sum(epoch_us(closes) - epoch_us(opens)) / 1e6 AS busy_s
FROM parts p GROUP BY hour_start
"""

SLOWEST_REQUESTS = f"""
WITH longest AS (
    SELECT request_id, step, ms FROM {sql.SPANS} WHERE ms IS NOT NULL AND step NOT IN ('root', 'predict')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ms DESC, span_id) = 1)
SELECT {sql.utc_date("requested_at")} AS day,
       row_number() OVER (PARTITION BY day ORDER BY latency_ms DESC, request_id) AS rank,
       request_id, latency_ms, step AS slowest_step, ms AS slowest_ms
FROM (SELECT DISTINCT * FROM inference_log) LEFT JOIN longest USING (request_id)
WHERE latency_ms IS NOT NULL QUALIFY rank <= 10
"""

RECONCILE_LOG_AND_TRACES = f"""
WITH spans AS {sql.SPANS},
traces AS (
    SELECT s.request_id, count(*) AS n_spans, count(*) FILTER (s.parent_span_id IS NULL) AS n_roots,
           count(s.parent_span_id) - count(p.span_id) AS n_lost,
           count(s.error_text) FILTER (s.parent_span_id IS NULL) > 0 AS failed
    FROM spans s LEFT JOIN spans p ON p.span_id = s.parent_span_id AND p.request_id = s.request_id
    GROUP BY s.request_id)
SELECT request_id,
       CASE WHEN n_spans IS NULL THEN 'no_trace' WHEN status_code IS NULL THEN 'not_logged'
            WHEN n_roots = 0 THEN 'no_root' WHEN n_lost > 0 THEN 'lost_parent'
            WHEN failed = (status_code = 200) THEN 'status_differs' END AS problem,
       coalesce(n_spans, 0) AS n_spans
FROM (SELECT DISTINCT request_id, status_code FROM inference_log) FULL JOIN traces USING (request_id)
WHERE problem IS NOT NULL
"""
