"""DuckDB reference SQL for the end-to-end pipeline metrics."""

from askloom.plans import shared_sql as sql
from askloom.plans.evaluation_sql import build_plain_evaluation_sql

RUN_FILES_TO_EVALUATION = f"""
WITH indexed AS MATERIALIZED {sql.valid_key_chunks(sql.VALID_LINES)}
SELECT (SELECT count(*) FROM {sql.EXPORT_LINES} WHERE status IN ('malformed', 'mistyped')) AS n_bad_lines,
       (SELECT count(*) FROM {sql.VALID_LINES}) AS n_chunks, (SELECT count(*) FROM indexed) AS n_indexed,
       count(*) AS n_questions, count(*) FILTER (correct) AS n_correct, avg(doc_recall) AS mean_doc_recall
FROM ({build_plain_evaluation_sql("indexed")})
"""
