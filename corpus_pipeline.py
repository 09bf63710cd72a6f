"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.llm import jobs, minhash, privacy, quality, toxicity
from askloom.llm.tables import read_documents, read_labels
from askloom.llm.toxicity_training import join_toxicity_labels, train_toxicity_model
from askloom.session import apply_job_defaults
from askloom.sources.folders import write_version
from askloom.workspace import Workspace, open_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality.drop_low_quality(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on all labelled documents. Null and empty texts are kept."""
    examples = join_toxicity_labels(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, train_toxicity_model(examples))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% similarity). Texts without words are not clustered."""
    apply_job_defaults(spark)
    return minhash.drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise texts that contain PII and recompute their ``n_chars``. Other rows are unchanged."""
    nested_docs = docs.select(F.struct("*").alias("doc"), "text")
    sanitised_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        sanitised_doc = sanitised_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    doc = F.when(F.col("text") != F.col("doc.text"), sanitised_doc).otherwise(
        F.col("doc")
    )
    return privacy.sanitise(nested_docs).select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment a position in a packed sequence. A null text yields only the EOS token."""
    apply_job_defaults(spark)
    return jobs.packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages, writing each output under ``corpus/<stage>`` and reading it back for the next stage."""
    workspace = open_workspace(spark, workspace)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, sf_dir), workspace.path("corpus", name))
    return docs
