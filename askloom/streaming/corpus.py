"""Incremental updates to the chunk table and the vector index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.columns import is_true
from askloom.models.embedders import Embedder
from askloom.operators.changes import change_feed, change_order, latest_changes
from askloom.operators.chunks import CHUNK_KEY, rename_chunk_key
from askloom.operators.index import build_index, embed_text
from askloom.session import materialize_with_metrics
from askloom.sources.chunk_files import parse_chunk_lines
from askloom.sources.folders import BatchLog, next_version, write_version
from askloom.streaming.keyed_table import KeyedTable
from askloom.streaming.runner import run_available_now

CHUNK_SCHEMA = f"{CHUNK_KEY} bigint, page_content string, source string, feed string, line_id bigint"
QUARANTINE_SCHEMA = (
    "line_id bigint, feed string, file_name string, status string, line_text string"
)
INDEX_SCHEMA = f"""
    {CHUNK_KEY} bigint, page_content string, source string, model_id string, embedding array<float>,
    norm2 double, embedding_error string, commit_version bigint, change_id bigint, deleted boolean"""


def ingest_lines(lines: DataFrame, path: str) -> DataFrame:
    """Upsert a stream of export lines into the chunk table, keeping the highest ``line_id`` per key.

    Malformed lines and lines without a key are written to ``<path>/quarantine``. Returns the chunk table.
    """
    table = KeyedTable(lines.sparkSession, f"{path}/chunks", CHUNK_SCHEMA, [CHUNK_KEY])
    quarantine = BatchLog(lines.sparkSession, f"{path}/quarantine", QUARANTINE_SCHEMA)
    status = F.col("status")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.filter(~status.isin("good", "blank")), batch_id)
        valid = batch.filter(status == "good")
        latest_row = F.max_by(
            F.struct("page_content", "source", "feed", "line_id"), "line_id"
        ).alias("last")
        existing = table.read_matching(valid).select(
            CHUNK_KEY, F.col("line_id").alias("stored_line_id")
        )
        updates = (
            valid.groupBy(CHUNK_KEY)
            .agg(latest_row)
            .select(CHUNK_KEY, "last.*")
            .join(existing, CHUNK_KEY, "left")
        )
        table.upsert(
            updates.filter(~is_true(F.col("line_id") <= F.col("stored_line_id"))),
            batch_id,
        )

    parsed = rename_chunk_key(parse_chunk_lines(lines).drop("metadata"))
    is_missing_key = (status == "good") & F.col(CHUNK_KEY).isNull()
    run_available_now(
        parsed.withColumn("status", F.when(is_missing_key, "no_key").otherwise(status)),
        path,
        process_batch,
    )
    return table.read()


def _index_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/index", INDEX_SCHEMA, [CHUNK_KEY])


def read_synced_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-deleted entries of the index maintained by ``sync_index``, as of its last complete batch."""
    return _index_table(spark, path).read().filter(~F.col("deleted")).drop("deleted")


def _build_changed_entries(
    updates: DataFrame, existing: DataFrame, embedder: Embedder
) -> DataFrame:
    """Build index entries for updates newer than the existing entries, reusing embeddings where possible."""
    old_entry = F.struct(
        change_order().alias("order"), "page_content", "model_id", "embedding", "norm2"
    )
    newer_updates = updates.join(
        existing.select(CHUNK_KEY, old_entry.alias("old")), CHUNK_KEY, "left"
    ).filter(~is_true(change_order() <= F.col("old.order")))
    is_active = ~F.col("deleted")
    is_reusable = is_true(
        (F.col("old.page_content") == F.col("page_content"))
        & (F.col("old.model_id") == embedder.model_id)
        & F.col("old.embedding").isNotNull()
    )
    new_text = F.when(is_active & ~is_reusable, F.col("page_content"))
    return embed_text(
        newer_updates.withColumn("new_text", new_text),
        "new_text",
        embedder,
        keep_errors=True,
    ).withColumns(
        {
            name: F.when(is_active & is_reusable, F.col("old")[name]).when(
                is_active, F.col(name)
            )
            for name in ("embedding", "norm2")
        }
    )


def _retry_failed_embeddings(table: KeyedTable, embedder: Embedder) -> None:
    failed, n_failed = materialize_with_metrics(
        table.read_where(F.col("embedding_error").isNotNull())
    )
    if n_failed:
        table.amend(embed_text(failed, "page_content", embedder, keep_errors=True))


def _apply_change_batch(
    table: KeyedTable, embedder: Embedder, changes: DataFrame, batch_id: int
) -> None:
    if not table.has_batch(batch_id):
        table.upsert(
            _build_changed_entries(
                latest_changes(changes), table.read_matching(changes), embedder
            ),
            batch_id,
        )


def sync_index_from_snapshot(chunks: DataFrame, embedder: Embedder, path: str) -> None:
    """Sync the index under ``path`` with a chunk table snapshot, embedding only new or changed texts.

    The diff is written as the next version of ``<path>/change_feed``. It is computed against the index
    itself, so the next run recovers from an interrupted one.
    """
    spark = chunks.sparkSession
    feed_path = f"{path}/change_feed"
    version = next_version(spark, feed_path)
    changes = write_version(
        change_feed(read_synced_index(spark, path), chunks, version), feed_path
    )
    _apply_change_batch(_index_table(spark, path), embedder, changes, version)


def repair_index(spark: SparkSession, embedder: Embedder, path: str) -> DataFrame:
    """Retry failed embeddings in the index under ``path`` and return its non-deleted entries."""
    _retry_failed_embeddings(_index_table(spark, path), embedder)
    return read_synced_index(spark, path)


def sync_index(
    changes: DataFrame, chunks: DataFrame, embedder: Embedder, path: str
) -> DataFrame:
    """Apply a change stream to the index under ``path``, bootstrapping it from ``chunks`` on the first run.

    Every key stores the version of its latest change, including tombstones, so an out-of-order change
    neither overwrites a newer one nor restores a deleted key. A text that fails to embed is stored
    with its ``embedding_error``, does not block the stream, and is retried on every later run.
    Returns the non-deleted entries.
    """
    table = _index_table(changes.sparkSession, path)
    if table.is_started():
        _retry_failed_embeddings(table, embedder)
    else:
        null_version = F.lit(None).cast("bigint")
        cdc_defaults = {
            "commit_version": null_version,
            "change_id": null_version,
            "deleted": F.lit(False),
        }
        table.start_from(build_index(chunks, embedder).withColumns(cdc_defaults))
    run_available_now(changes, path, partial(_apply_change_batch, table, embedder))
    return read_synced_index(changes.sparkSession, path)
