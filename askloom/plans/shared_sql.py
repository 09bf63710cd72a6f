"""Shared DuckDB SQL fragments. Each function returns a SQL expression or subquery."""

WHITESPACE_PATTERN = r"'[ \t\n\x0B\f\r]*'"


def has_content(text: str) -> str:
    """Check that the text is non-null and contains a character other than ASCII whitespace."""
    return f"coalesce(NOT regexp_full_match({text}, {WHITESPACE_PATTERN}), false)"


def trimmed(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def tokens(text: str) -> str:
    """Split text into distinct lowercase alphanumeric tokens."""
    return rf"list_distinct(regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+'))"


def sentences(text: str) -> str:
    """Split text into trimmed, non-empty sentences."""
    return f"[{trimmed('s')} FOR s IN regexp_extract_all({text}, '[^.!?]+[.!?]*') IF {has_content('s')}]"


def shared_tokens(left: str, right: str) -> str:
    """Count the distinct tokens common to both texts."""
    return f"len(list_intersect({tokens(left)}, {tokens(right)}))"


def token_f1(left: str, right: str) -> str:
    """Compute the F1 score between the token sets of two texts."""
    return f"(2 * {shared_tokens(left, right)} / greatest(len({tokens(left)}) + len({tokens(right)}), 1))"


def normalize_question(text: str) -> str:
    """Lowercase and trim a question and collapse its whitespace; null if blank."""
    return rf"nullif(trim(regexp_replace(lower({text}), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '')"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"CAST({to_utc(timestamp)} AS DATE)"


def try_parse_json(text: str) -> str:
    """Parse text as JSON; null if malformed."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_string(value: str, path: str) -> str:
    """Extract the string at a JSON path; null if missing or of another type."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


def json_integer(value: str, path: str) -> str:
    """Extract the 64-bit integer at a JSON path; null if missing, out of range or of another type."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(json_extract_string({value}, '{path}') AS BIGINT) END"""


def doc_recall(expected: str, retrieved: str) -> str:
    """Compute the fraction of distinct expected documents that were retrieved."""
    distinct_expected = f"list_distinct({expected})"
    return f"coalesce(len(list_intersect({distinct_expected}, {retrieved})), 0) / nullif(len({distinct_expected}), 0)"


def hashed_vector_weights(texts: str) -> str:
    """Feature-hash (``id``, ``text``) rows into sparse (``id``, ``slot``, ``weight``) rows, omitting zero weights."""
    return f"""(
        SELECT id, h % 256 AS slot, sum(1 - 2 * (h // 256 % 2))::BIGINT AS weight
        FROM (SELECT id, ('0x' || md5(unnest({tokens("text")}))[:8])::BIGINT AS h FROM {texts})
        GROUP BY id, slot HAVING weight <> 0)"""


def norms(texts: str) -> str:
    """Select the ``id`` and squared L2 norm (``norm2``) of each non-zero hashed vector."""
    return f"(SELECT id, sum(weight * weight)::BIGINT AS norm2 FROM {hashed_vector_weights(texts)} GROUP BY id)"


def chunk_texts(chunks: str) -> str:
    """Project a chunk table to ``id`` and ``text`` columns."""
    return f"(SELECT unique_chunk_index AS id, page_content AS text FROM {chunks})"


def ranking(questions: str, entries: str) -> str:
    """Rank entries per question by cosine similarity. Both inputs need ``id`` and ``text`` columns.

    The subquery returns ``id``, ``entry``, ``score`` and ``rank``.
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, entry) AS rank
        FROM (
            SELECT q.id, e.id AS entry, round(coalesce(d.dot, 0) / sqrt(q.norm2 * e.norm2), 6) AS score
            FROM {norms(questions)} q JOIN {norms(entries)} e ON true
            LEFT JOIN (
                SELECT a.id, b.id AS entry, sum(a.weight * b.weight) AS dot
                FROM {hashed_vector_weights(questions)} a JOIN {hashed_vector_weights(entries)} b USING (slot) GROUP BY ALL
            ) d ON d.id = q.id AND d.entry = e.id))"""


def top_hit_keys(questions: str, chunks: str = "index_entries") -> str:
    """Select each question's ``id`` and the ``keys`` of its top five hits in rank order."""
    return f"""(SELECT id, list(entry ORDER BY rank) AS keys
                FROM {ranking(questions, chunk_texts(chunks))} WHERE rank <= 5 GROUP BY id)"""


BASELINE_PROGRAM = (
    "(SELECT 0::BIGINT AS program_id, 5 AS k, '' AS instructions, 1 AS m)"
)


def extractive_responses(
    questions: str, programs: str = BASELINE_PROGRAM, chunks: str = "index_entries"
) -> str:
    """Select each program's extractive ``response`` and its sources for every question that has hits."""
    return f"""(
        WITH asked AS MATERIALIZED {questions}, run AS MATERIALIZED {programs},
        held AS MATERIALIZED (SELECT unique_chunk_index, page_content, source FROM {chunks}),
        found AS (
            SELECT p.*, r.id, r.rank, r.entry, q.text, c.source, {sentences("c.page_content")} AS parts,
                   list(c.source) OVER (PARTITION BY p.program_id, r.id) AS sources
            FROM {ranking("asked", chunk_texts("held"))} r
            JOIN (SELECT program_id, k, instructions, m FROM run) p ON r.rank <= p.k
            JOIN held c ON c.unique_chunk_index = r.entry JOIN asked q ON q.id = r.id)
        SELECT program_id, id, entry AS chunk_id, source, sources,
               array_to_string(parts[n:n + m - 1], ' ') AS response
        FROM (SELECT *, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS n FROM found)
        QUALIFY row_number() OVER (
            PARTITION BY program_id, id
            ORDER BY 2 * {shared_tokens("sentence", "text")} + {shared_tokens("sentence", "instructions")} DESC,
                     rank, n) = 1)"""


def valid_key_chunks(chunks: str) -> str:
    """Deduplicate a chunk table and drop rows with null or conflicting keys."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT unique_chunk_index, page_content, source FROM {chunks})
        WHERE unique_chunk_index IS NOT NULL QUALIFY count(*) OVER (PARTITION BY unique_chunk_index) = 1)"""


LATEST_CHANGES = """(
    SELECT * FROM chunk_changes WHERE unique_chunk_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_chunk_index ORDER BY commit_version DESC, change_id DESC) = 1)"""


def apply_latest_changes(chunks: str) -> str:
    """Apply the latest upsert or delete for each key to a chunk table."""
    return f"""(
        SELECT unique_chunk_index, page_content, source, NULL::BIGINT AS commit_version
        FROM {chunks} ANTI JOIN chunk_changes USING (unique_chunk_index)
        UNION ALL
        SELECT unique_chunk_index, page_content, source, commit_version
        FROM {LATEST_CHANGES} WHERE change_type <> 'delete')"""


EXPORT_LINES = f"""(
    SELECT *, CASE
        WHEN NOT {has_content("line_text")} THEN 'blank'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(body, '$.chunk_index') <> 'NULL' AND unique_chunk_index IS NULL
          OR json_type(body, '$.page_content') NOT IN ('NULL', 'VARCHAR')
          OR json_type(body, '$.source') NOT IN ('NULL', 'VARCHAR') THEN 'mistyped'
        ELSE 'good' END AS status
    FROM (
        SELECT *, {json_integer("body", "$.chunk_index")} AS unique_chunk_index,
               {json_string("body", "$.page_content")} AS page_content,
               {json_string("body", "$.source")} AS source
        FROM (SELECT *, {try_parse_json("line_text")} AS body FROM upload_lines WHERE feed <> 'qa')))"""

VALID_LINES = f"(SELECT * FROM {EXPORT_LINES} WHERE status = 'good')"

REQUESTS = f"""(
    SELECT *, {json_string("messages[-1]", "$.content")} AS question, CASE
        WHEN body IS NULL THEN 'malformed_json'
        WHEN coalesce(len(messages), 0) = 0 THEN 'no_messages'
        WHEN len([m FOR m IN messages IF {json_string("m", "$.role")} IN ('system', 'user', 'assistant')])
             < len(messages) THEN 'bad_role'
        WHEN len([m FOR m IN messages IF json_type(m, '$.content') = 'VARCHAR']) < len(messages)
             THEN 'bad_content' END AS reason
    FROM (
        SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                       WHEN json_type(body, '$.messages') = 'ARRAY' THEN json_extract(body, '$.messages[*]')
                  END AS messages
        FROM (SELECT *, {try_parse_json("request_json")} AS body FROM (SELECT DISTINCT * FROM inference_log))))"""

LOGGED_HITS = """(
    SELECT request_id, user_id, requested_at, unnest(hits).chunk_id AS chunk_id, generate_subscripts(hits, 1) AS rank
    FROM (SELECT DISTINCT * FROM inference_log))"""

HIT_TEXTS = f"""(
    SELECT h.*, e.page_content FROM {LOGGED_HITS} h JOIN index_entries e ON e.unique_chunk_index = h.chunk_id
    WHERE e.page_content IS NOT NULL)"""

VALID_PROGRAMS = f"""(
    SELECT *, greatest(floor(list_avg([len({sentences("d.response")}) FOR d IN demos])), 1)::BIGINT AS m
    FROM (
        SELECT program_id, saved_at, {json_integer("state", "$.retriever.k")} AS k,
               {json_string("state", "$.response_generator.signature.instructions")} AS instructions,
               [{json_string("f", "$.prefix")}
                FOR f IN json_extract(state, '$.response_generator.signature.fields[*]')] AS prefixes,
               [{{'context': {json_string("d", "$.context")}, 'question': {json_string("d", "$.question")},
                 'response': {json_string("d", "$.response")}}}
                FOR d IN json_extract(state, '$.response_generator.demos[*]')] AS demos
        FROM (SELECT *, {try_parse_json("state_json")} AS state FROM saved_programs)
        WHERE json_type(state, '$.response_generator.demos') = 'ARRAY')
    WHERE k > 0 AND instructions IS NOT NULL AND len(prefixes) = 3 AND list_count(prefixes) = 3)"""

CURATED_QUESTIONS = "(SELECT qa_id AS id, question AS text FROM qa_pairs)"
EVAL_QUESTIONS = "(SELECT eval_id AS id, messages[-1].content AS text FROM eval_set)"

VOTES = """(
    SELECT request_id, positive FROM review_feedback WHERE positive IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY given_at DESC, feedback_id DESC) = 1)"""

VOTES_BY_VOTER = """(
    SELECT * FROM review_feedback WHERE positive IS NOT NULL AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, reviewer_id ORDER BY given_at DESC, feedback_id DESC) = 1)"""

SPANS = """(
    SELECT *, CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1000 END AS ms
    FROM (SELECT DISTINCT * FROM request_spans))"""

MODEL_CALLS = f"""(
    SELECT *, {json_string("body", "$.completion")} AS completion,
           {json_integer("body", "$.usage.prompt_tokens")} AS n_prompt,
           {json_integer("body", "$.usage.completion_tokens")} AS n_completion
    FROM (SELECT *, {try_parse_json("outputs")} AS body FROM {SPANS} WHERE step = 'lm_call'))"""
