"""DuckDB reference SQL for the indexing jobs."""

from askloom.plans import shared_sql as sql

BUILD_VECTOR_INDEX = f"""
WITH accepted AS {sql.valid_key_chunks("doc_chunks")}
SELECT accepted.*, coalesce(norm2, 0) AS norm2
FROM accepted LEFT JOIN {sql.norms(sql.chunk_texts("accepted"))} ON id = unique_chunk_index
"""

EMBED_TEXT = f"""
SELECT id AS search_id, slot, weight
FROM {sql.hashed_vector_weights("(SELECT search_id AS id, query_text AS text FROM search_requests)")}
"""

INDEX_STATUS = """
WITH states AS (
    SELECT CASE WHEN count(e.unique_chunk_index) = 0 THEN 'missing'
                WHEN count(c.unique_chunk_index) = 0 THEN 'orphaned'
                WHEN bool_or(e.model_id = 'embed-v2' AND e.page_content IS NOT DISTINCT FROM c.page_content
                             AND (e.embedding IS NOT NULL OR e.page_content IS NULL)) THEN 'current'
                ELSE 'stale' END AS state
    FROM (SELECT * FROM doc_chunks WHERE unique_chunk_index IS NOT NULL) c
    FULL JOIN index_entries e USING (unique_chunk_index) GROUP BY unique_chunk_index)
SELECT count(*) FILTER (state = 'current') AS n_current, count(*) FILTER (state = 'missing') AS n_missing,
       count(*) FILTER (state = 'stale') AS n_stale, count(*) FILTER (state = 'orphaned') AS n_orphaned,
       (SELECT count(*) FROM doc_chunks WHERE unique_chunk_index IS NULL) AS n_null_keys,
       count(*) FILTER (state <> 'current') = 0 AS ready
FROM states
"""

PLAN_INDEX_REFRESH = f"""
WITH donors AS (
    SELECT page_content, list(unique_chunk_index) AS keys FROM index_entries
    WHERE model_id = 'embed-v2' AND page_content IS NOT NULL AND embedding IS NOT NULL GROUP BY page_content)
SELECT unique_chunk_index,
       CASE WHEN w.unique_chunk_index IS NULL THEN 'drop' WHEN w.page_content IS NULL THEN 'no_text'
            WHEN list_contains(keys, unique_chunk_index) THEN 'keep' WHEN keys IS NOT NULL THEN 'copy'
            ELSE 'embed' END AS action,
       CASE action WHEN 'keep' THEN unique_chunk_index WHEN 'copy' THEN list_min(keys) END AS donor_key
FROM {sql.valid_key_chunks("doc_chunks")} w FULL JOIN index_entries USING (unique_chunk_index)
LEFT JOIN donors ON donors.page_content = w.page_content
"""

RETRIEVAL_SHIFT_AFTER_SYNC = f"""
SELECT id AS eval_id, coalesce(array_to_string(b.keys, ','), '') AS ids_before,
       coalesce(array_to_string(a.keys, ','), '') AS ids_after,
       coalesce(len(list_intersect(b.keys, a.keys)), 0) AS n_kept
FROM {sql.top_hit_keys(sql.EVAL_QUESTIONS)} b
FULL JOIN {sql.top_hit_keys(sql.EVAL_QUESTIONS, sql.apply_latest_changes("index_entries"))} a USING (id)
WHERE ids_before <> ids_after
"""
