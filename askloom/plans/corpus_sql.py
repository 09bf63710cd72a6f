"""DuckDB reference queries for the chunk table jobs."""

from askloom.plans import shared_sql as sql

READ_CHUNK_FILES = f"""
SELECT feed, status, unique_chunk_index AS chunk_index, page_content, source,
       json_transform(json_extract(body, '$.metadata'), '"MAP(VARCHAR, VARCHAR)"') AS metadata
FROM {sql.EXPORT_LINES}
"""

INGEST_CHUNK_FILES = (
    f"SELECT unique_chunk_index, page_content, source FROM {sql.VALID_LINES}"
)

CHUNK_LOAD_REPORT = f"""
SELECT feed, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'mistyped') AS n_mistyped,
       count(*) FILTER (status = 'good') AS n_good,
       count(*) FILTER (status = 'good' AND unique_chunk_index IS NULL) AS n_no_key,
       count(*) FILTER (status = 'good' AND NOT {sql.has_content("page_content")}) AS n_no_text
FROM {sql.EXPORT_LINES} GROUP BY feed, file_name
"""

PROFILE_CHUNK_FIELDS = f"""
WITH objects AS (SELECT line_id, feed, body FROM {sql.EXPORT_LINES} WHERE json_type(body) = 'OBJECT'),
fields AS (
    SELECT feed, key AS field,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type
    FROM objects, json_each(body) QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1)
SELECT feed, field, json_type, count(*) AS n_lines,
       count(DISTINCT feed) OVER (PARTITION BY field) = (SELECT count(DISTINCT feed) FROM objects) AS in_all_feeds
FROM fields GROUP BY feed, field, json_type
"""

CHUNK_DOCUMENTS = r"""
SELECT doc_id, chunk_no, array_to_string(words[160 * chunk_no + 1:160 * chunk_no + 200], ' ') AS page_content,
       least(len(words) - 160 * chunk_no, 200) AS n_words
FROM (
    SELECT *, unnest(range(greatest(1, ceil((len(words) - 40) / 160)::BIGINT))) AS chunk_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS words FROM documents)
    WHERE len(words) > 0)
"""

CHECK_PRIMARY_KEY = """
SELECT unique_chunk_index, count(*) AS n_rows, count(DISTINCT (page_content, source)) AS n_variants,
       CASE WHEN unique_chunk_index IS NULL THEN 'null_key' WHEN n_variants > 1 THEN 'conflict'
            ELSE 'repeat' END AS problem
FROM doc_chunks GROUP BY unique_chunk_index HAVING unique_chunk_index IS NULL OR count(*) > 1
"""

DIFF_CHUNK_EXPORT = f"""
SELECT unique_chunk_index,
       CASE WHEN o.unique_chunk_index IS NULL THEN 'insert' WHEN n.unique_chunk_index IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       n.page_content, n.source
FROM {sql.valid_key_chunks("doc_chunks")} o FULL JOIN {sql.valid_key_chunks(sql.VALID_LINES)} n USING (unique_chunk_index)
WHERE change_type <> 'update' OR o.page_content IS DISTINCT FROM n.page_content
   OR o.source IS DISTINCT FROM n.source
"""

MERGE_CHUNK_CHANGES = f"SELECT * FROM {sql.apply_latest_changes('doc_chunks')}"

CHANGE_FEED_LAG = f"""
WITH once AS (
    SELECT *, count(*) - 1 AS replays, (epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6 AS lag_s
    FROM chunk_changes GROUP BY ALL)
SELECT {sql.utc_date("committed_at")} AS day, change_type, count(*) AS n_changes, sum(replays)::BIGINT AS n_replays,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM chunk_changes newer
           WHERE newer.unique_chunk_index = c.unique_chunk_index AND newer.commit_version > c.commit_version
             AND newer.delivered_at < c.delivered_at)) AS n_overtaken,
       avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM once c GROUP BY day, change_type
"""
