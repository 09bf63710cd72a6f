"""Schemas and readers for the input tables of the training-data jobs."""

from pyspark.sql import DataFrame, SparkSession

from askloom.sources.tables import read_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, partitioned for expensive per-document processing."""
    return read_parquet(
        spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA, spread=True
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, which cover a subset of the documents."""
    return read_parquet(spark, f"{data_dir}/labels.parquet", LABELS_SCHEMA)
