"""DuckDB reference query for the decision to promote a saved program."""

from askloom.plans import shared_sql as sql
from askloom.plans.optimization_sql import SCORE_CANDIDATES

PROMOTE_BEST_PROGRAM = f"""
WITH best AS MATERIALIZED (
    SELECT p.* FROM ({SCORE_CANDIDATES}) JOIN {sql.VALID_PROGRAMS} p USING (program_id)
    ORDER BY n_correct DESC, program_id LIMIT 1),
paired AS (
    SELECT {sql.token_f1("p.response", "expected_response")} >= 0.5 AS plain,
           {sql.token_f1("b.response", "expected_response")} >= 0.5 AS tuned
    FROM eval_set LEFT JOIN {sql.extractive_responses(sql.EVAL_QUESTIONS)} p ON p.id = eval_id
    LEFT JOIN {sql.extractive_responses(sql.EVAL_QUESTIONS, "(SELECT * FROM best)")} b ON b.id = eval_id)
SELECT program_id, count(plain) AS n_questions, count(*) FILTER (plain) AS plain_correct,
       count(*) FILTER (tuned) AS best_correct, count(*) FILTER (tuned AND NOT plain) AS n_wins,
       count(*) FILTER (plain AND NOT tuned) AS n_losses, n_wins > n_losses AS promoted
FROM best LEFT JOIN paired ON true GROUP BY program_id
"""
