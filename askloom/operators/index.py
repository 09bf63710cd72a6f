"""The vector index: a keyed table of chunks with their embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import is_true
from askloom.functions.vectors import squared_norm
from askloom.models.embedders import Embedder
from askloom.operators.chunks import (
    CHUNK_COLUMNS,
    CHUNK_KEY,
    deduplicate_chunks,
    text_digest,
)
from askloom.operators.skew import skew_join
from askloom.session import materialize

INDEX_COLUMNS = (*CHUNK_COLUMNS, "model_id", "embedding", "norm2", "embedding_error")


class IndexNotReady(RuntimeError):
    """Raised when the index has missing, stale or orphaned entries."""


def embed_text(
    df: DataFrame, text_col: str, embedder: Embedder, keep_errors: bool = False
) -> DataFrame:
    """Add ``embedding``, its squared L2 norm ``norm2``, and ``model_id``.

    An embedding failure fails the job unless ``keep_errors`` is set, which records it in ``embedding_error``.
    """
    embedded = embedder.embed(df, text_col).withColumn(
        "model_id", F.lit(embedder.model_id)
    )
    if keep_errors:
        return embedded
    error = F.col("embedding_error")
    return embedded.withColumn(
        "embedding",
        F.when(error.isNull(), F.col("embedding")).otherwise(F.raise_error(error)),
    )


def build_index(chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Build index entries for chunks that pass the primary key check. Chunks that fail to embed get a null vector."""
    return index_entries(deduplicate_chunks(chunks), embedder)


def index_entries(deduplicated_chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Build index entries for chunks that have already passed through ``deduplicate_chunks``."""
    return embed_text(
        deduplicated_chunks, "page_content", embedder, keep_errors=True
    ).select(*INDEX_COLUMNS)


def ensure_embedding_model(entries: DataFrame, embedder: Embedder) -> DataFrame:
    """Return an index whose vectors all come from ``embedder``, reusing any it has already produced."""
    is_reusable = F.col("model_id") == embedder.model_id
    if entries.filter(is_reusable).isEmpty():
        return embed_text(entries, "page_content", embedder).select(*INDEX_COLUMNS)
    existing = entries.select(
        *CHUNK_COLUMNS, F.when(is_reusable, F.col("embedding")).alias("stored")
    )
    is_missing = F.col("stored").isNull()
    embedded = embed_text(
        existing.withColumn("text", F.when(is_missing, F.col("page_content"))),
        "text",
        embedder,
    )
    return embedded.withColumns(
        {
            "embedding": F.coalesce("stored", "embedding"),
            "norm2": F.coalesce(squared_norm("stored"), "norm2"),
        }
    ).select(*INDEX_COLUMNS)


def _compute_status(chunks: DataFrame, index: DataFrame, model_id: str) -> DataFrame:
    """Count keys by state, using a union instead of a join so hot keys are partially aggregated before the shuffle."""
    is_embedded = F.col("embedding").isNotNull() | F.col("page_content").isNull()
    is_valid = (F.col("model_id") == model_id) & is_embedded
    key_stats = (
        chunks.select(
            CHUNK_KEY, "text_digest", F.lit(None).cast("boolean").alias("sound")
        )
        .unionByName(
            index.select(CHUNK_KEY, text_digest(), is_true(is_valid).alias("sound"))
        )
        .groupBy(CHUNK_KEY, "text_digest")
        .agg(
            F.count_if(F.col("sound").isNull()).alias("n_chunks"),
            F.max("sound").alias("sound"),
        )
        .groupBy(CHUNK_KEY)
        .agg(
            F.sum("n_chunks").alias("n_chunks"),
            F.bool_or(F.col("sound").isNotNull()).alias("indexed"),
            F.bool_or(is_true(F.col("sound")) & (F.col("n_chunks") > 0)).alias(
                "current"
            ),
        )
    )
    state = (
        F.when(F.col(CHUNK_KEY).isNull(), "keyless")
        .when(~F.col("indexed"), "missing")
        .when(F.col("n_chunks") == 0, "orphaned")
        .when(F.col("current"), "current")
        .otherwise("stale")
    )
    return key_stats.agg(
        *[
            F.count_if(state == name).alias(f"n_{name}")
            for name in ("current", "missing", "stale", "orphaned")
        ],
        F.coalesce(
            F.sum(F.when(state == "keyless", F.col("n_chunks"))), F.lit(0)
        ).alias("n_null_keys"),
    ).withColumn(
        "ready", F.col("n_missing") + F.col("n_stale") + F.col("n_orphaned") == 0
    )


def index_status(chunks: DataFrame, index: DataFrame, model_id: str) -> DataFrame:
    """Return one row with counts of current, missing, stale and orphaned keys and a ``ready`` flag."""
    return _compute_status(chunks.select(CHUNK_KEY, text_digest()), index, model_id)


def require_ready(
    deduplicated_chunks: DataFrame, index: DataFrame, model_id: str
) -> None:
    """Raise ``IndexNotReady`` unless the index exactly matches the given ``deduplicate_chunks`` output."""
    status = _compute_status(deduplicated_chunks, index, model_id).first()
    if not status.ready:
        raise IndexNotReady(f"The index does not match its chunks: {status.asDict()}")


def plan_refresh(
    deduplicated_chunks: DataFrame, index: DataFrame, model_id: str
) -> DataFrame:
    """Return the cheapest ``action`` per key that syncs the index with ``deduplicated_chunks``.

    The action is ``drop``, ``no_text``, ``keep``, ``copy`` (reuse the vector of ``donor_key``, which has
    the same text) or ``embed``. Texts are compared by digest and never shuffled.
    """
    is_reusable = (F.col("model_id") == model_id) & F.col("embedding").isNotNull()
    entries = index.select(
        CHUNK_KEY, F.when(is_reusable, text_digest()).alias("offered")
    )
    donor_by_digest = entries.groupBy(F.col("offered").alias("text_digest")).agg(
        F.min(CHUNK_KEY).alias("lowest_donor")
    )
    chunk_digests = materialize(
        deduplicated_chunks.select(
            CHUNK_KEY, "text_digest", F.lit(True).alias("wanted")
        )
    )
    action = (
        F.when(F.col("wanted").isNull(), "drop")
        .when(F.col("text_digest").isNull(), "no_text")
        .when(F.col("offered") == F.col("text_digest"), "keep")
        .when(F.col("lowest_donor").isNotNull(), "copy")
        .otherwise("embed")
    )
    donor_key = F.when(action == "keep", F.col(CHUNK_KEY)).when(
        action == "copy", F.col("lowest_donor")
    )
    return (
        skew_join(
            chunk_digests, donor_by_digest, "text_digest", "left", spread_by=CHUNK_KEY
        )
        .join(entries, CHUNK_KEY, "full")
        .select(CHUNK_KEY, action.alias("action"), donor_key.alias("donor_key"))
    )
