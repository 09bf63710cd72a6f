"""Persist the approximate index in a workspace so it is built once and reused across searches."""

from collections.abc import Callable
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from askloom.operators.approximate import CellIndex, build_cell_index
from askloom.operators.cells import Centres
from askloom.operators.chunks import CHUNK_KEY
from askloom.operators.neighbors import as_entries
from askloom.sources.folders import (
    latest_version_folder,
    new_folder,
    read_latest_version,
    write_version,
)
from askloom.sources.tables import table_version
from askloom.workspace import Workspace


def cell_index_path(
    spark: SparkSession, data_dir: str, workspace: Workspace, model_id: str = "stored"
) -> str:
    """Return the cell index path for the current ``index_entries`` version and a model (default: stored vectors)."""
    return workspace.path(
        "cells",
        table_version(spark, data_dir, "index_entries"),
        quote(model_id, safe=""),
    )


def save_cell_index(cell_index: CellIndex, path: str) -> CellIndex:
    """Write the centroids and the entries, sorted by cell, as a single version. Returns the saved index."""
    spark = cell_index.entries.sparkSession
    entries = cell_index.entries
    with new_folder(spark, path) as folder:
        write_version(cell_index.centres.table, f"{folder}/centres")
        # Range partitioning by cell and key co-locates each cell's entries while splitting skewed cells across files.
        entries.orderBy("space", "cell_id", CHUNK_KEY).write.parquet(
            f"{folder}/entries"
        )
    return replace(
        cell_index,
        entries=spark.read.schema(entries.schema).parquet(f"{folder}/entries"),
    )


def save_efforts(cell_index: CellIndex, path: str) -> None:
    """Save the tuned search effort settings to the latest cell index version under ``path``."""
    centroids = cell_index.centres.table
    write_version(
        centroids, f"{latest_version_folder(centroids.sparkSession, path)}/centres"
    )


def load_or_build_cell_index(
    spark: SparkSession, path: str, entries: Callable[[], DataFrame]
) -> CellIndex:
    """Load the latest cell index under ``path``, or build it from ``entries`` and save it if none exists."""
    folder = latest_version_folder(spark, path)
    if folder is None:
        return save_cell_index(
            build_cell_index(as_entries(entries(), [CHUNK_KEY]), [CHUNK_KEY]), path
        )
    centroids = Centres.of(read_latest_version(spark, f"{folder}/centres"))
    return CellIndex(spark.read.parquet(f"{folder}/entries"), [CHUNK_KEY], centroids)
