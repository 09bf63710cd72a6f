"""Jobs that ingest, validate and update the chunk table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.functions.hashing import digest
from askloom.operators import changes, chunks, exports
from askloom.operators.skew import LookupTable
from askloom.session import materialize
from askloom.sources.catalog import CHANGE_TRACKING_PROPERTIES, overwrite_table
from askloom.sources.chunk_files import (
    get_invalid_lines,
    get_valid_records,
    is_invalid_line,
    parse_chunk_lines,
    read_chunks_jsonl,
)
from askloom.sources.folders import next_version, write_version
from askloom.sources.tables import read_table
from askloom.sources.uploads import filter_chunk_export_lines, land_chunk_exports
from askloom.workspace import Workspace, open_workspace

BAD_LINES_PATH = "quarantine/chunk_lines"


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_chunk_export_lines(read_table(spark, data_dir, "upload_lines"))


def _read_feeds(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> list[DataFrame]:
    folders = land_chunk_exports(
        read_table(spark, data_dir, "upload_lines"), workspace.path("landing/chunks")
    )
    feed_by_folder = {
        folder: F.lit(unquote(folder.rpartition("feed=")[2])) for folder in folders
    }
    return [
        read_chunks_jsonl(spark, folder).withColumn("feed", feed)
        for folder, feed in feed_by_folder.items()
    ]


def read_chunk_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return every line of the JSONL exports with its feed, parse status and parsed fields."""
    lines = chunks.union_sources(
        *_read_feeds(spark, data_dir, open_workspace(spark, workspace))
    )
    return lines.select(
        "feed", "status", "chunk_index", "page_content", "source", "metadata"
    )


def ingest_chunk_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite the chunk table with the valid lines of every cloud's JSONL exports, and quarantine invalid lines.

    Each line is parsed once. Invalid lines are joined back to their uploaded file on a hash of the line text.
    """
    workspace = open_workspace(spark, workspace)
    feeds = [
        chunks.align_columns(chunks.drop_metadata(feed))
        for feed in _read_feeds(spark, data_dir, workspace)
    ]
    lines = chunks.union_sources(*feeds).withColumn(
        "bad_line", F.when(is_invalid_line(), digest("line_text"))
    )
    parsed = materialize(lines.drop("feed", "file_name", "line_text"))
    uploaded_lines = _read_export_lines(spark, data_dir).withColumn(
        "bad_line", digest("line_text")
    )
    error_lookup = LookupTable.of(
        parsed.filter(is_invalid_line()).select("bad_line", "status").distinct()
    )
    write_version(
        get_invalid_lines(error_lookup.attach(uploaded_lines, "bad_line")),
        workspace.path(BAD_LINES_PATH),
    )
    valid_chunks = chunks.rename_chunk_key(get_valid_records(parsed).drop("bad_line"))
    return overwrite_table(
        valid_chunks, workspace, workspace.chunk_table, CHANGE_TRACKING_PROPERTIES
    )


def chunk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's valid lines, and its rejected lines by reason."""
    return exports.build_load_report(
        parse_chunk_lines(_read_export_lines(spark, data_dir))
    )


def profile_chunk_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's JSON fields and types to reveal schema differences before the feeds are unioned."""
    return exports.profile_fields(_read_export_lines(spark, data_dir))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw documents into overlapping chunks sized for retrieval."""
    return chunks.chunk_documents(read_table(spark, data_dir, "documents", spread=True))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would prevent the chunk table from being indexed."""
    return chunks.check_primary_key(read_table(spark, data_dir, "doc_chunks"))


def diff_chunk_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Diff the latest export against the chunk table and append the changes to the change feed as one version."""
    feed_path = open_workspace(spark, workspace).path("change_feed")
    exported_chunks = chunks.rename_chunk_key(
        get_valid_records(parse_chunk_lines(_read_export_lines(spark, data_dir)))
    )
    change_records = changes.change_feed(
        read_table(spark, data_dir, "doc_chunks"),
        exported_chunks,
        next_version(spark, feed_path),
    )
    return write_version(change_records, feed_path).drop("commit_version", "change_id")


def merge_chunk_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write a new version of the chunk table with each key's latest change applied."""
    merged = changes.apply_changes(
        read_table(spark, data_dir, "doc_chunks"),
        read_table(spark, data_dir, "chunk_changes"),
    )
    return write_version(merged, open_workspace(spark, workspace).path("merged_chunks"))


def change_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily chunk change counts, delivery lag and out-of-order deliveries."""
    return changes.summarize_delivery_lag(read_table(spark, data_dir, "chunk_changes"))
