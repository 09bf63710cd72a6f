"""Text embedding models."""

import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.text import is_ascii, spaced_tokens
from askloom.functions.vectors import squared_norm
from askloom.memory import release_memory
from askloom.models.batch import ModelRole

# Intermediate arrays need tens of bytes per token, so texts are processed in batches to limit memory use.
TEXT_BATCH_SIZE = 512
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Embedder(Protocol):
    """Interface for embedding models. Vectors are only compared with others of the same ``model_id``."""

    model_id: str
    # The SQL type that represents the vector elements losslessly.
    number_type: str

    def embed(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding``, its squared L2 norm ``norm2``, and ``embedding_error`` where the model failed."""


def _split_tokens(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split each text on non-alphanumeric ASCII characters."""
    *other_buffers, data_buffer = texts.buffers()
    translated = pa.py_buffer(
        bytes(data_buffer or b"").translate(_TOKEN_TRANSLATION_TABLE)
    )
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [*other_buffers, translated], offset=texts.offset
    )
    return pc.ascii_split_whitespace(texts)


def hash_tokens(token_lists: pa.Array, slots: int) -> np.ndarray:
    """Return one row per list with the signed counts of its distinct, non-empty tokens. Each token is hashed once."""
    encoded = token_lists.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_pylist()
    digests = b"".join(
        hashlib.md5(word, usedforsecurity=False).digest()[:4] for word in words
    )
    hashes = np.frombuffer(digests, dtype=">u4").astype(np.int64)
    indices = encoded.indices.to_numpy()
    slot = hashes % slots
    sign = (1 - 2 * (hashes // slots % 2)) * np.fromiter(
        map(bool, words), float, len(words)
    )
    matrix = np.empty((len(token_lists), slots), np.float32)
    n_tokens = token_lists.value_lengths().to_numpy()
    for start in range(0, len(matrix), TEXT_BATCH_SIZE):
        lengths = n_tokens[start : start + TEXT_BATCH_SIZE]
        row_ids = np.repeat(np.arange(len(lengths)), lengths)
        packed_keys = np.sort(row_ids << 32 | indices[: len(row_ids)])
        indices = indices[len(row_ids) :]
        word_ids = packed_keys & (2**32 - 1)
        is_first = np.diff(packed_keys, prepend=-1) != 0
        weights = np.bincount(
            row_ids * slots + slot[word_ids],
            sign[word_ids] * is_first,
            len(lengths) * slots,
        )
        matrix[start : start + TEXT_BATCH_SIZE] = weights.reshape(-1, slots)
    return matrix


@dataclass(frozen=True)
class HashEmbedder:
    """Offline embedder that applies signed feature hashing to a text's distinct tokens.

    With ``h`` the first four bytes of its MD5, a token adds 1 to slot ``h mod slots``, or -1 if
    ``h div slots`` is odd. Vectors are not normalized, and text without tokens gives the zero vector.
    """

    slots: int = 256
    number_type = "bigint"

    @property
    def model_id(self) -> str:
        """The identifier stored with each vector."""
        return f"token-hash-{self.slots}"

    def embed(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding`` and ``norm2``, computed with NumPy. Only non-ASCII text needs regex tokenization."""
        slots = self.slots

        @F.arrow_udf("embedding array<float>, norm2 double")
        def hash_embedding(texts: pa.Array) -> pa.Array:
            matrix = hash_tokens(_split_tokens(texts), slots)
            release_memory()
            vectors = pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1, dtype=np.int32) * slots, matrix.ravel()
            )
            norm2 = np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
            return pa.StructArray.from_arrays([vectors, norm2], ["embedding", "norm2"])

        text = F.when(is_ascii(text_col), F.col(text_col)).otherwise(
            spaced_tokens(text_col)
        )
        hashed = rows.withColumn("_hashed", hash_embedding(text))
        embedding_cols = {
            name: F.col("_hashed")[name] for name in ("embedding", "norm2")
        }
        return hashed.withColumns(
            {**embedding_cols, "embedding_error": F.lit(None).cast("string")}
        ).drop("_hashed")


class ModelEmbedder(ModelRole):
    """Embedder backed by a model whose client maps a list of texts to a list of vectors."""

    number_type = "double"

    def embed(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add ``embedding`` and ``norm2``. The embedding is null if the text is null or ``embedding_error`` is set."""
        embedded = self.model.call(
            rows, F.col(text_col), "array<float>", "embedding", "embedding_error"
        )
        return embedded.withColumn("norm2", squared_norm("embedding"))
