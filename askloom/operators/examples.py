"""Examples for tuning and evaluation: curated Q&A pairs and synthetic questions generated from the corpus."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.chat import make_message
from askloom.functions.hashing import DEFAULT_SEED, SPLIT_BUCKETS, digest, split_bucket
from askloom.functions.text import sentences, tokens
from askloom.limits import get_size_limit
from askloom.models.writers import QuestionWriter
from askloom.operators.chunks import CHUNK_KEY
from askloom.operators.sampling import sample_distinct

SPLIT_WEIGHTS = (0.7, 0.3)
NUM_EVALS = 100
MIN_PASSAGE_TOKENS = 8
AGENT_DESCRIPTION = "The agent answers questions about a product from its manuals, which cover three clouds."


def to_examples(
    rows: DataFrame, mapping: Mapping[str, str], inputs: Sequence[str] = ("question",)
) -> DataFrame:
    """Map columns to a program's fields, nested in ``inputs`` and ``labels`` structs. Unmapped columns pass through."""
    if unmapped_inputs := set(inputs) - set(mapping.values()):
        raise ValueError(f"No column is mapped to the inputs {sorted(unmapped_inputs)}")
    fields = {field: F.col(column).alias(field) for column, field in mapping.items()}
    return rows.select(
        *[name for name in rows.columns if name not in mapping],
        F.struct(*[value for field, value in fields.items() if field in inputs]).alias(
            "inputs"
        ),
        F.struct(
            *[value for field, value in fields.items() if field not in inputs]
        ).alias("labels"),
    )


def split_train_val(
    rows: DataFrame,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``split`` column of ``train`` or ``val``, approximately in proportion to ``weights``.

    With a ``key``, rows are assigned deterministically by its hash. Otherwise this is a seeded random
    split, whose result depends on how the rows are partitioned.
    """
    if key is None:
        train, val = rows.randomSplit([float(weight) for weight in weights], seed)
        return train.withColumn("split", F.lit("train")).unionByName(
            val.withColumn("split", F.lit("val"))
        )
    train_buckets = round(SPLIT_BUCKETS * weights[0] / sum(weights))
    return rows.withColumn(
        "split",
        F.when(split_bucket(key, seed) < train_buckets, "train").otherwise("val"),
    )


def build_curated_examples(qa_pairs: DataFrame) -> DataFrame:
    """Convert curated Q&A pairs to examples with ``example_id``, ``split``, ``inputs`` and ``labels``."""
    pairs = split_train_val(
        qa_pairs.withColumnRenamed("qa_id", "example_id"), key="example_id"
    )
    return to_examples(pairs, {"question": "question", "answer": "response"})


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.filter(F.col("split") == split)


def project_eval_docs(chunks: DataFrame) -> DataFrame:
    """Project chunks to the ``content`` and ``doc_uri`` columns used for question generation."""
    return chunks.select(
        F.col("page_content").alias("content"), F.col("source").alias("doc_uri")
    )


def synthesize_evals(
    docs: DataFrame,
    writer: QuestionWriter,
    num_evals: int = NUM_EVALS,
    agent_description: str = AGENT_DESCRIPTION,
    guidelines: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate evaluation records from ``num_evals`` distinct sentences, including any writer ``error``.

    Distinct sentences of at least eight tokens are sampled uniformly, regardless of how often they occur.
    ``expected_doc_uris`` lists every page that contains the sentence.
    """
    passages = docs.dropna().select(
        F.explode(sentences("content")).alias("passage"), "doc_uri"
    )
    is_eligible = F.size(tokens("passage")) >= MIN_PASSAGE_TOKENS
    sampled = sample_distinct(
        passages.select("passage"), num_evals, seed, docs.count(), is_eligible
    )
    sampled_hashes = sampled.select(F.xxhash64("passage").alias("passage_hash"))
    if num_evals <= get_size_limit(docs, "broadcastKeys"):
        sampled_hashes = F.broadcast(sampled_hashes)
    pages_by_passage = (
        passages.join(
            sampled_hashes, F.xxhash64("passage") == F.col("passage_hash"), "left_semi"
        )
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("doc_uri")).alias("expected_doc_uris"))
    )
    # The unpartitioned window is safe because it only covers the ``num_evals`` sampled rows.
    eval_id = F.row_number().over(Window.orderBy("lot", "passage")).cast("bigint")
    numbered = sampled.withColumn("eval_id", eval_id).join(pages_by_passage, "passage")
    return writer.write(numbered, agent_description, guidelines).select(
        "eval_id",
        F.array(make_message("user", F.col("question"))).alias("messages"),
        "expected_response",
        "expected_doc_uris",
        "error",
    )


def compute_page_coverage(chunks: DataFrame, eval_set: DataFrame) -> DataFrame:
    """Count chunks and evaluation questions per page, and label it ``tested``, ``untested`` or ``gone``."""
    distinct_chunks = chunks.select(
        F.col("source").alias("doc_uri"), CHUNK_KEY, digest("page_content")
    ).distinct()
    expected_uris = eval_set.select(
        F.explode(F.array_distinct("expected_doc_uris")).alias("doc_uri")
    )
    status = (
        F.when(F.col("n_chunks") == 0, "gone")
        .when(F.col("n_questions") == 0, "untested")
        .otherwise("tested")
    )
    return (
        distinct_chunks.select("doc_uri", F.lit(True).alias("is_chunk"))
        .unionByName(expected_uris.withColumn("is_chunk", F.lit(False)))
        .filter(F.col("doc_uri").isNotNull())
        .groupBy("doc_uri")
        .agg(
            F.count_if("is_chunk").alias("n_chunks"),
            F.count_if(~F.col("is_chunk")).alias("n_questions"),
        )
        .withColumn("status", status)
    )
