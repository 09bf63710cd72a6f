"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.models import Models
from askloom.operators.examples import build_curated_examples
from askloom.operators.index import ensure_embedding_model
from askloom.session import materialize_with_metrics
from askloom.sources.program_files import get_valid_programs
from askloom.sources.tables import read_table

# The current hosted embedding model and its vector space.
CURRENT_MODEL = "embed-v2"
CURRENT_SPACE = f"{CURRENT_MODEL}/64"


def load_searchable_entries(
    spark: SparkSession, data_dir: str, models: Models
) -> DataFrame:
    """Load the index entries with vectors from ``models.embedder``, since queries and entries must use the same model."""
    return ensure_embedding_model(
        read_table(spark, data_dir, "index_entries", spread=True), models.embedder
    )


def load_programs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the valid saved programs and the maximum retrieval ``k`` among them."""
    return materialize_with_metrics(
        get_valid_programs(read_table(spark, data_dir, "saved_programs")),
        F.max("program.k"),
    )


def load_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated QA pairs as examples, split into training and validation sets by key."""
    return build_curated_examples(read_table(spark, data_dir, "qa_pairs"))
