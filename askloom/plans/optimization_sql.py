"""DuckDB reference SQL for the optimization jobs that do not use random sampling."""

from askloom.plans import shared_sql as sql

SPLIT_TRAIN_VAL = """
SELECT qa_id, question, answer AS response,
       CASE WHEN ('0x' || md5('15:' || qa_id)[:8])::BIGINT % 10000 < 7000 THEN 'train' ELSE 'val' END AS split
FROM qa_pairs
"""

SCORE_CANDIDATES = f"""
SELECT program_id, (SELECT count(*) FROM qa_pairs) AS n_pairs, coalesce(n, 0) AS n_correct,
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM qa_pairs) AS accuracy
FROM {sql.VALID_PROGRAMS} LEFT JOIN (
    SELECT program_id, count(*) AS n
    FROM {sql.extractive_responses(sql.CURATED_QUESTIONS, sql.VALID_PROGRAMS)} JOIN qa_pairs ON id = qa_id
    WHERE {sql.token_f1("response", "answer")} >= 0.5 GROUP BY program_id) USING (program_id)
"""
