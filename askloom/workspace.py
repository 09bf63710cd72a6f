"""Central configuration for job output locations."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from askloom.session import get_shared_dir


@dataclass(frozen=True)
class Workspace:
    """A shared directory for files and stream checkpoints, and the names of the catalog tables.

    Jobs rerun with the same workspace overwrite their tables and resume their streams.
    """

    root: str
    catalog: str = "spark_catalog"
    schema: str = "askloom"
    chunk_table: str = "doc_chunks"
    index_table: str = "chunk_index"
    eval_table: str = "eval_set"

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join([self.root.rstrip("/"), *parts])


def open_workspace(
    spark: SparkSession, workspace: Workspace | None = None
) -> Workspace:
    """Return the given workspace, or a new one in the cluster's shared directory with a unique schema name."""
    name = f"askloom_{uuid.uuid4().hex[:16]}"
    return workspace or Workspace(f"{get_shared_dir(spark)}/{name}", schema=name)
