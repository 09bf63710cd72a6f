"""DuckDB reference queries for the exact search jobs."""

from askloom.plans import shared_sql as sql
from askloom.plans.corpus_sql import CHUNK_DOCUMENTS

SIMILARITY_SEARCH = f"""
SELECT rank, unique_chunk_index, score, page_content
FROM {sql.ranking("(SELECT 1 AS id, 'rotate gateway token' AS text)", sql.chunk_texts("index_entries"))}
JOIN index_entries ON unique_chunk_index = entry WHERE rank <= 5
"""

RETRIEVE_TOPK = f"""
SELECT id AS qa_id, rank, entry AS unique_chunk_index, score
FROM {sql.ranking(sql.CURATED_QUESTIONS, sql.chunk_texts("index_entries"))} WHERE rank <= 5
"""

SEARCH_RAW_DOCUMENTS = f"""
WITH passages AS MATERIALIZED (
    SELECT doc_id, chunk_no, row_number() OVER (ORDER BY doc_id, chunk_no) AS id, page_content AS text
    FROM ({CHUNK_DOCUMENTS}))
SELECT r.id AS item_id, rank, doc_id, chunk_no, score
FROM {sql.ranking("(SELECT item_id AS id, text FROM benchmark)", "passages")} r
JOIN passages ON passages.id = entry WHERE rank <= 5
"""

VECTOR_SEARCH_EXACT = """
WITH vectors AS (
    SELECT *, list_sum([x * x FOR x IN vector]) AS norm2 FROM (
        SELECT search_id, num_results, model_id, query_vector::DOUBLE[] AS vector FROM search_requests
        UNION ALL BY NAME
        SELECT unique_chunk_index, model_id, embedding::DOUBLE[] AS vector FROM index_entries)),
usable AS MATERIALIZED (
    SELECT * FROM vectors WHERE norm2 > 0 AND isfinite(norm2) AND list_count(vector) = len(vector)),
scored AS (
    SELECT q.search_id, q.num_results, e.unique_chunk_index,
           round(list_dot_product(q.vector, e.vector) / sqrt(q.norm2 * e.norm2), 6) AS score
    FROM usable q JOIN usable e ON q.model_id = e.model_id AND len(q.vector) = len(e.vector)
    WHERE q.search_id IS NOT NULL AND e.unique_chunk_index IS NOT NULL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, unique_chunk_index) AS rank,
       unique_chunk_index, score
FROM scored QUALIFY rank <= coalesce(num_results, 5)
"""
