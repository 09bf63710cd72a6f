"""Nearest-neighbor chunk retrieval and context assembly."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.columns import (
    collect_in_order,
    join_with_commas,
    compute_once,
    length_or_zero,
)
from askloom.functions.hashing import digest
from askloom.functions.text import intersection_size
from askloom.functions.vectors import SCORE_DECIMALS, dot_constant
from askloom.limits import get_size_limit
from askloom.models.embedders import Embedder
from askloom.operators.approximate import CellIndex, build_cell_index, search_cells
from askloom.operators.chunks import CHUNK_KEY
from askloom.operators.index import embed_text
from askloom.operators.neighbors import (
    Queries,
    as_entries,
    nearest_neighbors,
    space_and_vector,
)
from askloom.operators.skew import KeySet, skew_join
from askloom.program import DEFAULT_K
from askloom.session import materialize_with_metrics, create_single_row_df

HIT_COLUMNS = ("source",)
HIT_FIELDS = ("chunk_id", "score", *HIT_COLUMNS, "page_content")
SEARCH_METHODS = ("exact", "ivf")
# One of ``SEARCH_METHODS``, or a prebuilt ``CellIndex`` to avoid the rebuild that ``ivf`` performs.
SearchMethod = str | CellIndex
# Questions with a common prefix of this length share terms, so they are cheaper to search together.
PREFIX_LENGTH = 32


def _search(
    queries: Queries,
    index: DataFrame,
    keys: Sequence[str],
    method: SearchMethod,
    stored: bool = False,
) -> DataFrame:
    if isinstance(method, CellIndex):
        return search_cells(queries, method)
    if method not in SEARCH_METHODS:
        raise ValueError(
            f"The search method must be one of {SEARCH_METHODS}, not {method!r}."
        )
    entries = as_entries(index, keys)
    if method == "ivf":
        return search_cells(queries, build_cell_index(entries, keys))
    return nearest_neighbors(queries, entries, keys, stored)


def similarity_search(
    index: DataFrame,
    query_text: str,
    embedder: Embedder,
    columns: Sequence[str] = ("page_content",),
    num_results: int = DEFAULT_K,
) -> DataFrame:
    """Return ``rank``, key, ``score`` and ``columns`` of the entries nearest to ``query_text``, in a single scan."""
    query_df = create_single_row_df(
        index.sparkSession, F.lit(query_text).cast("string").alias("text")
    )
    query = embed_text(query_df, "text", embedder).first()
    cosine = F.try_divide(
        dot_constant("embedding", query.embedding or []),
        F.sqrt(F.col("norm2") * F.lit(query.norm2)),
    )
    sort_order = [F.desc("score"), CHUNK_KEY]
    top_hits = (
        index.filter(F.col("model_id") == embedder.model_id)
        .withColumn("score", compute_once(F.round(cosine, SCORE_DECIMALS)))
        .filter(F.col("score").between(-1, 1))
        .select(CHUNK_KEY, "score", *[name for name in columns if name != CHUNK_KEY])
        .orderBy(*sort_order)
        .limit(num_results)
    )
    # The unpartitioned window is safe because at most ``num_results`` rows remain.
    return top_hits.select(
        F.row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("rank"),
        "*",
    )


def build_search_queries(searches: DataFrame) -> Queries:
    """Build queries from searches that supply their own ``query_vector`` and ``num_results``."""
    k = F.coalesce("num_results", F.lit(DEFAULT_K)).cast("bigint").alias("k")
    return Queries.of(
        searches.select(
            F.col("search_id").alias("query_id"), *space_and_vector("query_vector"), k
        )
    )


def vector_search(
    searches: DataFrame, index: DataFrame, method: SearchMethod = "exact"
) -> DataFrame:
    """Run each search against vectors from the same model, returning ``search_id``, ``rank``, key and ``score``."""
    hits = _search(
        build_search_queries(searches), index, [CHUNK_KEY], method, stored=True
    )
    return hits.withColumnRenamed("query_id", "search_id")


def _build_question_queries(
    questions: DataFrame, embedder: Embedder, k: int, keep_errors: bool = False
) -> Queries:
    """Deduplicate and embed the questions, using each question's digest as its ``query_id``."""
    return Queries.of(
        embed_text(
            questions.select("question").dropna().distinct(),
            "question",
            embedder,
            keep_errors,
        ).select(
            digest("question").alias("query_id"),
            *space_and_vector("embedding"),
            F.lit(k).cast("bigint").alias("k"),
            F.lower(F.substring(F.ltrim("question"), 1, PREFIX_LENGTH)).alias(
                "sort_key"
            ),
            "question",
            "embedding_error",
        )
    )


def _join_by_question(
    questions: DataFrame, id_col: str, per_question: DataFrame, how: str
) -> DataFrame:
    keyed = questions.withColumn("query_id", digest("question"))
    joined = skew_join(
        keyed, per_question, "query_id", how, spread_by=id_col, limit="questionsPerSalt"
    )
    return joined.drop("query_id")


def retrieve_topk(
    questions: DataFrame,
    id_col: str,
    index: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_K,
    keys: Sequence[str] = (CHUNK_KEY,),
    method: SearchMethod = "exact",
) -> DataFrame:
    """Return the ``k`` nearest entries for each ``question`` as rows of id, ``rank``, index keys and ``score``.

    Duplicate questions are embedded and searched only once.
    """
    hits = _search(_build_question_queries(questions, embedder, k), index, keys, method)
    hits_by_query = hits.groupBy("query_id").agg(
        F.collect_list(F.struct("rank", *keys, "score")).alias("hits")
    )
    return _join_by_question(questions, id_col, hits_by_query, "inner").select(
        id_col, F.inline("hits")
    )


def attach_chunks(
    hits: DataFrame,
    id_col: str,
    index: DataFrame,
    n_hits: int,
    text_col: str = "page_content",
    columns: Sequence[str] = HIT_COLUMNS,
) -> DataFrame:
    """Join the chunk text (as ``page_content``) and ``columns`` onto ``hits``, dropping hits without text.

    ``n_hits`` is the row count of ``hits``. If it is small enough, the hit keys are broadcast to
    prefilter the index, so a small batch never shuffles the whole corpus.
    """
    chunks = index.filter(F.col(text_col).isNotNull()).select(
        F.col(CHUNK_KEY).alias("chunk_id"),
        F.col(text_col).alias("page_content"),
        *columns,
    )
    if n_hits <= get_size_limit(hits, "broadcastKeys"):
        chunks = chunks.join(
            F.broadcast(hits.select("chunk_id")), "chunk_id", "left_semi"
        )
    if n_hits <= get_size_limit(hits, "rowsPerSalt"):
        return hits.join(chunks, "chunk_id")
    return skew_join(hits, chunks, "chunk_id", spread_by=id_col)


def _collect_ranked_hits(columns: Sequence[str] = HIT_COLUMNS) -> Column:
    hit = F.struct("chunk_id", "score", *columns, "page_content")
    return collect_in_order("rank", hit, where=F.col("rank").isNotNull())


def collect_context(hits: DataFrame, id_col: str, agent_mode: bool = True) -> DataFrame:
    """Aggregate each id's hits into a ``context`` column, ordered by ``rank``.

    The context is an array of structs in agent mode, and a struct of parallel arrays otherwise.
    """
    contexts = hits.groupBy(id_col).agg(_collect_ranked_hits().alias("context"))
    if agent_mode:
        return contexts
    return contexts.withColumn(
        "context",
        F.struct(*[F.col("context")[name].alias(name) for name in HIT_FIELDS]),
    )


def context_text(context: Column) -> Column:
    """Join the text of each hit with newlines, or return null if there are no hits."""
    return F.when(
        F.array_size(context) > 0, F.array_join(context["page_content"], "\n")
    )


def _attach_context_by_row(
    questions: DataFrame,
    id_col: str,
    queries: Queries,
    hits: DataFrame,
    index: DataFrame,
    text_col: str,
    columns: Sequence[str],
    n_parts: int,
) -> DataFrame:
    """Join hit keys to each row before fetching text, so the text is shuffled directly to the row's partition."""
    hit = F.struct("rank", F.col(CHUNK_KEY).alias("chunk_id"), "score")
    hits_by_query = hits.groupBy("query_id").agg(F.collect_list(hit).alias("hits"))
    failed_queries = queries.rows.select("query_id", "embedding_error").dropna()
    query_results = hits_by_query.unionByName(failed_queries, allowMissingColumns=True)
    row_results = _join_by_question(
        questions.select(id_col, "question"), id_col, query_results, "inner"
    )
    row_results, n_hits = materialize_with_metrics(
        row_results.drop("question"), F.sum(F.array_size("hits"))
    )
    n_waves = max(
        math.ceil(n_hits / (n_parts * get_size_limit(row_results, "textsPerTask"))), 1
    )
    row = F.first("row", ignorenulls=True).alias("row")
    return (
        attach_chunks(
            row_results.select(id_col, F.inline("hits")),
            id_col,
            index,
            n_hits,
            text_col,
            columns,
        )
        .unionByName(
            row_results.select(id_col, "embedding_error").dropna(),
            allowMissingColumns=True,
        )
        .unionByName(
            questions.select(id_col, F.struct("*").alias("row")),
            allowMissingColumns=True,
        )
        .repartition(n_parts * n_waves, id_col)
        .groupBy(id_col)
        .agg(
            row,
            _collect_ranked_hits(columns).alias("context"),
            F.max("embedding_error").alias("retrieval_error"),
        )
        .select("row.*", "context", "retrieval_error")
    )


def retrieve_context(
    questions: DataFrame,
    id_col: str,
    index: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_K,
    method: SearchMethod = "exact",
    text_col: str = "page_content",
    columns: Sequence[str] = HIT_COLUMNS,
    per_question: Callable[[DataFrame], DataFrame] = lambda contexts: contexts,
    n_parts: int | None = None,
) -> DataFrame:
    """Add the retrieved ``context`` for each row's ``question``, or an empty array if nothing matches.

    Each hit contains its key, its score, the index's ``columns``, and ``text_col`` as ``page_content``. Index
    columns are fetched only for the top ``k`` hits. ``retrieval_error`` holds the error if embedding failed.
    ``per_question`` may derive columns from ``question`` and ``context``. It receives deduplicated questions.

    If ``n_parts`` is set, the output has a multiple of that many evenly sized partitions, and ``id_col`` must be
    unique and non-null. Hit text is then shuffled only once, but contexts are built and passed to ``per_question``
    per input row rather than per distinct question.
    """
    queries = _build_question_queries(questions, embedder, k, keep_errors=True)
    hits = _search(queries, index, [CHUNK_KEY], method)
    if n_parts:
        return per_question(
            _attach_context_by_row(
                questions, id_col, queries, hits, index, text_col, columns, n_parts
            )
        )
    hits, n_hits = materialize_with_metrics(hits)
    contexts = (
        attach_chunks(
            hits.withColumnRenamed(CHUNK_KEY, "chunk_id"),
            "query_id",
            index,
            n_hits,
            text_col,
            columns,
        )
        .unionByName(
            queries.rows.select("query_id", "question", "embedding_error"),
            allowMissingColumns=True,
        )
        .groupBy("query_id")
        .agg(
            F.max("question").alias("question"),
            _collect_ranked_hits(columns).alias("context"),
            F.max("embedding_error").alias("retrieval_error"),
        )
    )
    joined = _join_by_question(
        questions, id_col, per_question(contexts).drop("question"), "left"
    )
    return joined.withColumn("context", F.coalesce("context", F.array()))


def compute_retrieval_shift(
    questions: DataFrame,
    id_col: str,
    chunks: DataFrame,
    changes: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the questions whose hits would differ after applying ``changes`` to the keyed ``chunks``.

    ``changes`` must have one row per key. The top ``k`` of a union is contained in the top ``k`` of its
    subsets, so the unchanged entries (most of the index) are searched once and their hits are merged with
    those of the outgoing and incoming entries.
    """
    flagged = KeySet.of(changes.select(CHUNK_KEY)).flag(chunks, "touched")
    change_status = F.when(F.col("touched"), "outgoing").otherwise("untouched")
    existing = flagged.select(CHUNK_KEY, "page_content", change_status.alias("part"))
    incoming = changes.filter(~F.col("deleted")).select(
        CHUNK_KEY, "page_content", F.lit("incoming").alias("part")
    )
    keys = [CHUNK_KEY, "part"]
    part_space = F.concat_ws("/", "space", "part")
    embedded = embed_text(existing.unionByName(incoming), "page_content", embedder)
    entries = as_entries(embedded, keys).withColumn("space", part_space)
    parts = ["untouched", "outgoing", "incoming"]
    base_queries = _build_question_queries(questions, embedder, k)
    part_queries = base_queries.rows.withColumn("part", F.explode(F.lit(parts))).select(
        F.struct("query_id", "part").alias("query_id"),
        part_space.alias("space"),
        "vector",
        "k",
    )
    queries = Queries(
        part_queries,
        base_queries.n_numbers * len(parts),
        base_queries.max_k,
        base_queries.n_rows * len(parts),
    )

    def top_k_excluding(part: str) -> Column:
        hit = F.when(
            F.col("part") != part, F.struct((-F.col("score")).alias("order"), CHUNK_KEY)
        )
        return F.slice(F.sort_array(F.collect_list(hit))[CHUNK_KEY], 1, k)

    changed_results = (
        nearest_neighbors(queries, entries, keys)
        .groupBy(F.col("query_id.query_id").alias("query_id"))
        .agg(
            top_k_excluding("incoming").alias("before"),
            top_k_excluding("outgoing").alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
    )
    return _join_by_question(questions, id_col, changed_results, "inner").select(
        id_col,
        join_with_commas("before").alias("ids_before"),
        join_with_commas("after").alias("ids_after"),
        intersection_size("before", "after").cast("bigint").alias("n_kept"),
    )


def summarize_hits(searches: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``n_hits``, ranked ``chunk_ids`` and ``top_score`` per search, including searches without hits."""
    hits_by_search = hits.groupBy("search_id").agg(
        collect_in_order("rank", F.col(CHUNK_KEY)).alias("keys"),
        F.max("score").alias("top_score"),
    )
    return searches.join(hits_by_search, "search_id", "left").select(
        "search_id",
        length_or_zero("keys").alias("n_hits"),
        join_with_commas("keys").alias("chunk_ids"),
        "top_score",
    )
