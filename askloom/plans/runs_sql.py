"""DuckDB reference queries for the jobs that analyse recorded evaluation runs."""

from askloom.plans import shared_sql as sql

FINAL_ATTEMPTS = """(
    SELECT *, verdict IS NOT DISTINCT FROM 'YES' AS correct FROM judged_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, eval_id ORDER BY attempt_id DESC) = 1)"""

JUDGE_CORRECTNESS = f"""
SELECT attempt_id, {sql.token_f1("response", "expected_response")} AS f1, f1 >= 0.5 AS correct,
       verdict IS NOT DISTINCT FROM 'YES' AS hosted_correct
FROM judged_responses LEFT JOIN eval_set USING (eval_id)
"""

SUMMARIZE_RUNS = f"""
SELECT run_id, count(*) AS n_questions, count(error_text) AS n_errors, count(*) FILTER (correct) AS n_correct,
       avg(correct::INT) AS accuracy,
       avg({sql.doc_recall("expected_doc_uris", "retrieved_uris")}) AS mean_doc_recall
FROM {FINAL_ATTEMPTS} LEFT JOIN eval_set USING (eval_id) GROUP BY run_id
"""

COMPARE_RUNS = f"""
WITH final AS {FINAL_ATTEMPTS}, runs AS (SELECT run_id, count(*) AS n FROM final GROUP BY run_id)
SELECT x.run_id AS baseline_run, y.run_id AS candidate_run,
       count(*) FILTER (c.correct AND NOT b.correct) AS n_wins,
       count(*) FILTER (b.correct AND NOT c.correct) AS n_losses,
       count(*) FILTER (b.correct AND c.correct) AS n_both_correct,
       count(*) FILTER (NOT b.correct AND NOT c.correct) AS n_both_wrong,
       x.n - count(c.eval_id) AS n_only_baseline, y.n - count(c.eval_id) AS n_only_candidate
FROM runs x JOIN runs y ON x.run_id < y.run_id JOIN final b ON b.run_id = x.run_id
LEFT JOIN final c ON c.run_id = y.run_id AND c.eval_id = b.eval_id
GROUP BY x.run_id, y.run_id, x.n, y.n
"""

ACCURACY_GAIN_INTERVAL = f"""
WITH final AS {FINAL_ATTEMPTS},
paired AS (
    SELECT r.run_id, r.correct::INT - b.correct::INT AS d FROM final r JOIN final b USING (eval_id)
    WHERE b.run_id = (SELECT min(run_id) FROM final) AND r.run_id <> b.run_id)
SELECT run_id, count(*) AS n_pairs, avg(d) AS gain, gain - 1.96 * stddev_pop(d) / sqrt(n_pairs) AS low,
       gain + 1.96 * stddev_pop(d) / sqrt(n_pairs) AS high, low > 0 OR high < 0 AS material
FROM paired GROUP BY run_id
"""

RETRIEVAL_RECALL_AT_K = f"""
SELECT run_id, k, count(*) AS n_questions, avg((first_hit IS NOT NULL)::INT) AS hit_rate, avg(share) AS recall,
       avg(coalesce(1 / first_hit, 0)) AS mrr
FROM (
    SELECT run_id, k, {sql.doc_recall("expected_doc_uris", "retrieved_uris[:k]")} AS share,
           list_min([list_position(retrieved_uris[:k], u) FOR u IN list_distinct(expected_doc_uris)]) AS first_hit
    FROM (SELECT *, unnest(range(1, 6)) AS k FROM {FINAL_ATTEMPTS} JOIN eval_set USING (eval_id))
    WHERE list_count(expected_doc_uris) > 0)
GROUP BY run_id, k
"""

FAILURE_CAUSES = f"""
SELECT run_id, outcome, count(*) AS n_questions, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM (
    SELECT run_id, CASE
        WHEN correct THEN 'correct' WHEN error_text IS NOT NULL THEN 'error'
        WHEN verdict IS DISTINCT FROM 'NO' THEN 'unjudged'
        WHEN coalesce(list_count(expected_doc_uris), 0) = 0 THEN 'no_ground_truth'
        WHEN list_has_any(list_distinct(expected_doc_uris), retrieved_uris) THEN 'generation'
        ELSE 'retrieval' END AS outcome
    FROM {FINAL_ATTEMPTS} LEFT JOIN eval_set USING (eval_id))
GROUP BY run_id, outcome
"""

QUESTION_DIFFICULTY = f"""
SELECT eval_id, count(run_id) AS n_runs, count(*) FILTER (correct) AS n_correct,
       count(*) FILTER (correct <> earlier) AS n_flips, max(run_id) FILTER (correct) AS last_correct_run,
       n_correct > 0 AND NOT arg_max(correct, run_id) AS regressed
FROM eval_set LEFT JOIN (
    SELECT *, lag(correct) OVER (PARTITION BY eval_id ORDER BY run_id) AS earlier FROM {FINAL_ATTEMPTS}
) USING (eval_id) GROUP BY eval_id
"""

JUDGE_THRESHOLD_SWEEP = f"""
WITH compared AS MATERIALIZED (
    SELECT verdict, {sql.shared_tokens("response", "expected_response")} AS shared,
           len({sql.tokens("response")}) + len({sql.tokens("expected_response")}) AS total
    FROM judged_responses JOIN eval_set USING (eval_id) WHERE verdict IN ('YES', 'NO')),
tried AS (
    SELECT threshold_pct, verdict, shared > 0 AND 200 * shared >= threshold_pct * total AS passed
    FROM range(5, 101, 5) marks(threshold_pct) LEFT JOIN compared ON true)
SELECT *, row_number() OVER (ORDER BY true_yes + true_no DESC, threshold_pct) = 1 AS best
FROM (
    SELECT threshold_pct, count(*) FILTER (passed AND verdict = 'YES') AS true_yes,
           count(*) FILTER (passed AND verdict = 'NO') AS false_yes,
           count(*) FILTER (NOT passed AND verdict = 'NO') AS true_no,
           count(*) FILTER (NOT passed AND verdict = 'YES') AS false_no
    FROM tried GROUP BY threshold_pct)
"""
