"""Jobs that produce training datasets. See ``jobs`` for those that report on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.llm import bpe, chat, packing, privacy, secrets
from askloom.llm.jobs import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from askloom.llm.tables import read_documents
from askloom.session import materialize
from askloom.sources.tables import read_table


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets and PII from the documents.

    Secrets are masked first because digits inside a key can match as a card number, and redacting them would
    make the rest of the key undetectable. No rows are dropped. ``n_chars`` is recomputed and is null for null text.
    """
    docs = read_documents(spark, data_dir)
    masked_df = materialize(secrets.mask_secrets(docs).select(docs.columns))
    return privacy.sanitise(masked_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations as text, with each turn's span and a loss mask over the assistant's responses."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def build_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, returning each sequence's token IDs and piece offsets."""
    encoded_df = bpe.encode_texts(
        read_documents(spark, data_dir),
        bpe.Tokenizer.load(TOKENIZER_FILE, tokenizer_dir),
    )
    pieces_df = packing.split_into_pieces(
        encoded_df.select("doc_id", "ids"), END_OF_DOCUMENT_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces_df))
