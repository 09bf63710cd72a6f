"""Versioned tables stored as immutable folders.

Every write goes to a new, numbered folder, which is committed by adding a completion marker.
Readers only see committed data, an interrupted write leaves the previous state readable, and
nothing is ever overwritten or deleted. Each table supports a single writer at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPLETE_MARKER = "_COMPLETE"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def source_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports URI-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def list_complete_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the committed folders under ``path``, keyed by version number."""
    markers = glob_paths(spark, f"{path}/batch-*/{COMPLETE_MARKER}")
    folders = [marker.removesuffix(f"/{COMPLETE_MARKER}") for marker in markers]
    return {int(folder.rsplit("-", 2)[1]): folder for folder in folders}


def next_version(spark: SparkSession, path: str) -> int:
    """Return the next version number under ``path``."""
    return max(list_complete_folders(spark, path), default=-1) + 1


def latest_version_folder(spark: SparkSession, path: str) -> str | None:
    """Return the committed folder with the highest version under ``path``, or None if there is none."""
    versions = list_complete_folders(spark, path)
    return versions[max(versions)] if versions else None


@contextmanager
def new_folder(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield an output folder path, by default for the next version, and commit it unless the block raises."""
    number = next_version(spark, path) if number is None else number
    folder = f"{path}/batch-{number:010d}-{uuid.uuid4().hex[:12]}"
    yield folder
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{COMPLETE_MARKER}")
    file_system.createNewFile(marker)


class BatchLog:
    """An append-only Parquet table of numbered batches. Appends are idempotent per batch ID.

    The folder is listed once, on initialization. After that, an instance only sees its own appends.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._batches = list_complete_folders(spark, path)

    def batches(self) -> Mapping[int, str]:
        """Return the folder of each committed batch, keyed by batch ID."""
        return self._batches

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the schema's columns of ``df`` as a batch, unless ``batch_id`` is already committed."""
        if batch_id not in self.batches():
            with new_folder(self.spark, self.path, batch_id) as folder:
                df.select(self.schema.names).write.parquet(folder)
            self._batches[batch_id] = folder

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(self.batches().values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given batch folders. Returns an empty DataFrame if there are none."""
        return self.spark.read.schema(self.schema).parquet(*folders)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    with new_folder(df.sparkSession, path) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the Parquet table at ``path``."""
    folder = latest_version_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"No complete version under {path}")
    return spark.read.parquet(folder)
