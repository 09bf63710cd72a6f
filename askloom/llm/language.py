"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned to the language whose static tree would
compress it into the fewest bits. The coder is PPM with escape method C and exclusion (Moffat, 1990).

A byte n-gram is encoded as a single integer *code*: a sentinel 1 followed by the bytes, oldest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.llm.buffers import flatten_bytes, to_struct_array
from askloom.llm.frames import as_text, model_udf, with_struct_fields
from askloom.llm.sampling import bounded_sample

UNDETERMINED = "und"
MAX_ORDER = 6
_EMPTY_CONTEXT = 1
_LEADING_ONES = 256 ** np.arange(MAX_ORDER + 2)
_BYTES_AT_ONCE = 2_000_000
# Costs are rounded to multiples of this fraction of a bit so that totals do not depend on summation order.
_BIT_COST_RESOLUTION = 2.0**-24


def _last_bytes(codes: np.ndarray, count: int) -> np.ndarray:
    return codes & (256**count - 1) | 256**count


def _drop_oldest_byte(codes: np.ndarray) -> np.ndarray:
    leading_one = _LEADING_ONES[np.searchsorted(_LEADING_ONES, codes, "right") - 1] >> 8
    return codes & (leading_one - 1) | leading_one


def _iter_ngram_codes(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and one n-gram code per byte. Contexts never cross text boundaries."""
    for start in range(0, len(data), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(data))
        padded = np.pad(data[max(start - order, 0) : end], (max(order - start, 0), 0))
        codes = np.full(end - start, _EMPTY_CONTEXT, np.int64)
        for shift in range(order + 1):
            codes <<= 8
            codes |= padded[shift : shift + len(codes)]
        for depth in range(order):
            positions = offsets[:-1] + depth
            positions = (
                positions[
                    (positions < offsets[1:]) & (positions >= start) & (positions < end)
                ]
                - start
            )
            codes[positions] = _last_bytes(codes[positions], depth + 1)
        yield start, codes


@dataclass(frozen=True)
class ContextTree:
    """PPM costs, in bits, of encoding a byte observed in a context and of escaping from a context."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, codes: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build the tree from the frequency of each byte in its longest context."""
        length_masks = {length: codes >= 256**length for length in range(1, order + 2)}
        suffixes = np.concatenate(
            [_last_bytes(codes[mask], length) for length, mask in length_masks.items()]
        )
        grams, gram_idx = np.unique(suffixes, return_inverse=True)
        gram_counts = np.bincount(
            gram_idx, np.concatenate([counts[mask] for mask in length_masks.values()])
        )
        contexts, context_idx, n_successors = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_idx, gram_counts) + n_successors

        # An escape excludes the bytes seen in this context, so all other bytes in the shorter context become more likely.
        excluded_counts = np.bincount(
            context_idx, gram_counts[np.searchsorted(grams, _drop_oldest_byte(grams))]
        )
        remaining_mass = (
            1
            - excluded_counts
            / context_totals[np.searchsorted(contexts, _drop_oldest_byte(contexts))]
        )
        remaining_mass[0] = 1 - n_successors[0] / 256
        return cls(
            pd.Index(np.append(grams, _EMPTY_CONTEXT)),
            np.append(np.log2(context_totals[context_idx] / gram_counts), 8),
            pd.Index(contexts),
            np.log2(remaining_mass * context_totals / n_successors),
        )

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Return the bit cost of each code's last byte, including escapes to shorter contexts until one matches."""
        total_bits = np.zeros(len(codes))
        pending = np.arange(len(codes))
        while len(pending):
            gram_idx = self.grams.get_indexer(codes)
            total_bits[pending[gram_idx >= 0]] += self.gram_bits[
                gram_idx[gram_idx >= 0]
            ]
            pending = pending[gram_idx < 0]
            codes = codes[gram_idx < 0]
            context_idx = self.contexts.get_indexer(codes >> 8)
            total_bits[pending[context_idx >= 0]] += self.escape_bits[
                context_idx[context_idx >= 0]
            ]
            codes = _drop_oldest_byte(codes)
        return np.round(total_bits / _BIT_COST_RESOLUTION) * _BIT_COST_RESOLUTION


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one static context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the encoded length in bits of each text (rows) under each language (columns)."""
        data, offsets = flatten_bytes(texts)
        lengths = np.zeros((len(texts), len(self.trees)))
        for start, codes in _iter_ngram_codes(data, offsets, self.order):
            code_idx, unique_codes = pd.factorize(codes)
            bounds = np.clip(offsets - start, 0, len(codes))
            text_idx = np.flatnonzero(np.diff(bounds))
            for lang_idx, tree in enumerate(self.trees.values()):
                lengths[text_idx, lang_idx] += np.add.reduceat(
                    tree.bits(unique_codes)[code_idx], bounds[text_idx]
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language with the shortest code length for each text. Empty texts are undetermined."""
        n_bytes = pc.binary_length(texts).to_numpy()
        is_known = (n_bytes > 0) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        n_bytes = np.maximum(n_bytes, 1)
        # Bytes are highly correlated, so the unscaled posterior would be 1 for nearly every text.
        odds = np.exp2((min_bits[:, None] - bits) / np.sqrt(n_bytes)[:, None])
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                (bits.argmin(axis=1) + 1) * is_known
            ),
            score=is_known / odds.sum(axis=1),
            bits_per_byte=pa.array(min_bits / n_bytes, mask=~is_known),
        )


def train_language_model(
    examples: DataFrame, order: int = 4, training_bytes: int = 8_000_000
) -> LanguageModel:
    """Train on ``text`` and ``lang`` with contexts of up to ``order`` bytes. Rows missing either are ignored.

    ``training_bytes`` limits the size of the training sample, and therefore of the model.
    This budget is split equally across languages, and duplicate texts count once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, codes in _iter_ngram_codes(
                    *flatten_bytes(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    order,
                ):
                    codes, counts = np.unique(codes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(codes)),
                            "code": codes,
                            "count": counts,
                        }
                    )

    labelled = examples.select(
        F.col("lang").cast("string"), as_text("text").alias("text")
    )
    counts = (
        bounded_sample(labelled, "lang", training_bytes)
        .mapInArrow(count_ngrams, "lang string, code bigint, count bigint")
        .groupBy("lang", "code")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    trees = {
        lang: ContextTree.from_counts(
            grams["code"].to_numpy(), grams["count"].to_numpy(), order
        )
        for lang, grams in counts.groupby("lang", observed=True)
    }
    return LanguageModel(dict(sorted(trees.items())), order)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and the ``bits_per_byte`` of the whole text.

    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does every
    text if the model has no languages. Ties are broken alphabetically by language name.
    """
    predict_udf = model_udf(
        docs.sparkSession,
        model.predict,
        "lang_pred string, score double, bits_per_byte double",
    )
    return with_struct_fields(
        docs, predict_udf(as_text(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))))
    )
