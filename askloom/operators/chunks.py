"""Build the chunk table: split documents, union sources and validate the primary key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import let
from askloom.functions.hashing import digest
from askloom.functions.text import words
from askloom.operators.skew import KeySet

CHUNK_KEY = "unique_chunk_index"
CHUNK_COLUMNS = (CHUNK_KEY, "page_content", "source")


def chunk_documents(
    docs: DataFrame, size: int = 200, overlap: int = 40, text_col: str = "text"
) -> DataFrame:
    """Split each document into chunks of ``size`` words, with consecutive chunks sharing ``overlap`` words.

    Replaces ``text_col`` with ``chunk_no``, ``page_content`` and ``n_words``. Documents without words produce no rows.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be at least 0 and smaller than the chunk size."
        )

    def split_into_chunks(all_words: Column) -> Column:
        last_start = F.greatest(F.size(all_words) - overlap, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(size - overlap))
        return F.when(
            F.size(all_words) > 0,
            F.transform(starts, lambda start: F.slice(all_words, start, size)),
        )

    passthrough_cols = [name for name in docs.columns if name != text_col]
    return docs.select(
        *passthrough_cols,
        F.posexplode(let(words(text_col), split_into_chunks)).alias(
            "chunk_no", "words"
        ),
    ).select(
        *passthrough_cols,
        F.col("chunk_no").cast("bigint"),
        F.array_join("words", " ").alias("page_content"),
        F.size("words").cast("bigint").alias("n_words"),
    )


def drop_metadata(
    chunks: DataFrame, columns: Sequence[str] = ("metadata",)
) -> DataFrame:
    """Drop the metadata columns if present, as their schema differs between sources."""
    return chunks.drop(*columns)


def align_columns(chunks: DataFrame) -> DataFrame:
    """Sort the columns by name."""
    return chunks.select(sorted(chunks.columns))


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union sources by column name, keeping duplicates. Fails if any source is missing a column."""
    return reduce(DataFrame.unionByName, sources)


def rename_chunk_key(chunks: DataFrame) -> DataFrame:
    """Rename the exported ``chunk_index`` column to the index's primary key name."""
    return chunks.withColumnRenamed("chunk_index", CHUNK_KEY)


def text_digest() -> Column:
    """Return the ``text_digest`` column used to compare chunk text."""
    return digest("page_content").alias("text_digest")


def _row_fingerprint() -> Column:
    """Return a compact fingerprint for null-safe comparison of rows by text and source."""
    return F.struct(text_digest(), "source")


def check_primary_key(chunks: DataFrame, key: str = CHUNK_KEY) -> DataFrame:
    """Return the primary key violations that block indexing: ``null_key``, ``conflict`` or ``repeat`` (exact duplicate)."""
    violation_type = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("n_variants") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        chunks.groupBy(key, _row_fingerprint())
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col(key).isNull() | (F.col("n_rows") > 1))
        .withColumn("problem", violation_type)
    )


def summarize_keys(chunks: DataFrame) -> DataFrame:
    """Return one row per non-null key, with its ``text_digest`` and a ``conflict`` flag set if its rows differ."""
    return (
        chunks.filter(F.col(CHUNK_KEY).isNotNull())
        .withColumn("fingerprint", _row_fingerprint())
        .groupBy(CHUNK_KEY)
        .agg(
            F.any_value("page_content").alias("page_content"),
            F.min("fingerprint").alias("lowest"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflict"),
        )
        .select(
            CHUNK_KEY, "page_content", "lowest.source", "lowest.text_digest", "conflict"
        )
    )


def filter_valid_keys(key_summary: DataFrame) -> DataFrame:
    """Filter the output of ``summarize_keys`` to the keys without conflicts, which can be indexed."""
    return key_summary.filter(~F.col("conflict")).drop("conflict")


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks to one row per key, dropping null keys and keys with conflicting rows.

    Adds ``text_digest``. Selecting it instead of ``page_content`` avoids shuffling the text.
    """
    return filter_valid_keys(summarize_keys(chunks))


def get_rejected_chunks(chunks: DataFrame, key_summary: DataFrame) -> DataFrame:
    """Return the rows ``deduplicate_chunks`` rejects, each with its ``problem``, given the ``summarize_keys`` output."""
    conflicting_keys = KeySet.of(key_summary.filter("conflict").select(CHUNK_KEY))
    null_key_rows = chunks.filter(F.col(CHUNK_KEY).isNull()).withColumn(
        "problem", F.lit("null_key")
    )
    return null_key_rows.unionByName(
        conflicting_keys.keep(chunks).withColumn("problem", F.lit("conflict"))
    )
