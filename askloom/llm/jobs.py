"""Jobs that run each training-data operator on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.llm import (
    bpe,
    fingerprints,
    language,
    minhash,
    packing,
    privacy,
    quality,
    secrets,
    toxicity,
)
from askloom.llm.sampling import in_fold
from askloom.llm.spans import filter_spans_by_kind, format_spans
from askloom.llm.tables import read_documents, read_labels
from askloom.llm.toxicity_training import join_toxicity_labels, train_toxicity_model
from askloom.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def _span_summary_columns(*kinds: str) -> list[Column]:
    """Return columns for the span count of each given kind, a digest of those spans, and all spans as text."""
    spans = F.col("spans")
    return [
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token IDs."""
    encoded_df = bpe.encode_texts(
        docs, bpe.Tokenizer.load(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces_df = packing.split_into_pieces(
        encoded_df.select("doc_id", "ids"), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 2, 4)
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that could reveal it."""
    spans_df = privacy.find_private_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return spans_df.select(
        "doc_id", *_span_summary_columns(*(kind.name for kind in privacy.ENTITY_KINDS))
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1,024 tokens."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, 3)
    model = train_toxicity_model(
        join_toxicity_labels(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
        "n_quoted",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 85%."""
    banding = minhash.TensoredBanding(minhash.ShingleSimilarity(percent=85))
    return minhash.near_duplicate_groups(read_documents(spark, data_dir), banding)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint for each document that changes little under small edits."""
    return fingerprints.fingerprint_texts(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def group_edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by character edit distance."""
    return fingerprints.group_by_edit_distance(read_documents(spark, data_dir))


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and keys in each document."""
    spans_df = secrets.find_secrets(read_documents(spark, data_dir))
    return spans_df.select(
        "doc_id", *_span_summary_columns(*(kind.name for kind in secrets.GENERIC_KINDS))
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failed rules, then apply the default policy."""
    metrics_df = materialize(
        quality.build_ledger(
            read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    evaluated_df = quality.apply_policy(
        metrics_df.withColumn(
            "base_failed", quality.violates_policy(quality.BASE_POLICY)
        )
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols),
    )


def ablate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words whose outcome depends solely on each quality rule, per policy."""
    return quality.compute_rule_ablations(
        quality.build_ledger(read_documents(spark, data_dir))
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token IDs and the decoded text."""
    round_trip_df = bpe.encode_and_decode(
        read_documents(spark, data_dir),
        bpe.Tokenizer.load(TOKENIZER_FILE, tokenizer_dir),
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return round_trip_df.select("doc_id", "n_tokens", *digests)
