"""Toxicity scoring based on fuzzy lexicon matches, weighted by context.

Each word that matches a lexicon term, exactly or as a misspelling, adds to the text's ``abuse`` value. Matches
are down-weighted inside quotation marks or after a reported-speech cue, and up-weighted near a second-person cue.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.llm.buffers import (
    classify_bytes,
    to_binary_array,
    flatten_bytes,
    to_struct_array,
)
from askloom.llm.frames import (
    as_text,
    filter_by_operator,
    model_udf,
    with_struct_fields,
)
from askloom.llm.fuzzy import LexiconTrie

TOXICITY_THRESHOLD = 0.7
# Default match weights for edit distances 0, 1 and 2, before fitting on labelled data.
PRIOR_WEIGHTS = (1.0, 0.8, 0.5)

# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTING_WORDS = """
    said says called calls wrote writes quoted word words term slur insult
    sagte nannte schrieb wort begriff
    dit traité écrit mot terme
    dijo llamó escribió palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself bist dich dir dein deine toi vous tú eres usted".split()
)
_CUE_WINDOW, _QUOTE_WINDOW = 4, 20
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 1.5

_OTHER, _LETTER, _DISGUISE, _APOSTROPHE, _QUOTE, _LINE_END = range(6)
_SYMBOL_CLASSES = (
    dict.fromkeys("*$@", _DISGUISE)
    | dict.fromkeys("'‘’", _APOSTROPHE)
    | dict.fromkeys('"“”„«»', _QUOTE)
)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _LETTER
    return _LINE_END if character == "\n" else _SYMBOL_CLASSES.get(character, _OTHER)


class TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric tokens, indexed consecutively across the batch.

    A ``*``, ``$`` or ``@`` between two letters counts as a letter, since these symbols are used to obfuscate terms.
    """

    def __init__(self, texts: pa.Array):
        # Terminate each text with a newline so that no token or quotation crosses into the next text.
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        classes = classify_bytes(data, _classify_character)
        symbol_offsets = np.flatnonzero(
            (classes == _DISGUISE) | (classes == _APOSTROPHE)
        )
        is_inside_word = (classes[symbol_offsets - 1] == _LETTER) & (
            classes[symbol_offsets + 1] == _LETTER
        )
        classes[
            symbol_offsets[is_inside_word & (classes[symbol_offsets] == _DISGUISE)]
        ] = _LETTER
        classes[
            symbol_offsets[~is_inside_word & (classes[symbol_offsets] == _APOSTROPHE)]
        ] = _QUOTE

        boundaries = np.flatnonzero(np.diff(classes == _LETTER, prepend=False))
        segments = to_binary_array(data, np.append(boundaries, len(data)))
        encoded = segments.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
        self.distinct = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        self.which = encoded.indices.to_numpy()
        self.starts = boundaries[::2].copy()
        self.offsets = np.searchsorted(self.starts, offsets)
        self.quotes = np.flatnonzero(classes == _QUOTE)
        self.line_ends = np.flatnonzero(classes == _LINE_END)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.offsets, token_indices, "right") - 1

    def has_cue(
        self, token_indices: np.ndarray, cues: list[str], before: int, after: int
    ) -> np.ndarray:
        """Return whether a cue word occurs in the window around each token, within the same text."""
        cue_indices = np.flatnonzero(
            pc.is_in(self.distinct, pa.array(cues)).to_numpy(False)[self.which]
        )
        text_indices = self.text_of(token_indices)
        window_start = np.maximum(token_indices - before, self.offsets[text_indices])
        window_end = np.minimum(
            token_indices + after + 1, self.offsets[text_indices + 1]
        )
        return np.searchsorted(cue_indices, window_end) > np.searchsorted(
            cue_indices, window_start
        )

    def is_quoted(self, token_indices: np.ndarray, window: int) -> np.ndarray:
        """Return whether each token is enclosed by quotation marks on the same line and within ``window`` tokens."""
        quotes = np.r_[-1, self.quotes, self.line_ends[-1]]
        line_ends = np.r_[-1, self.line_ends]
        next_quote = np.searchsorted(quotes, self.starts[token_indices])
        line = np.searchsorted(line_ends, self.starts[token_indices])
        is_open = (
            next_quote - np.searchsorted(quotes, line_ends[line - 1], "right")
        ) % 2 == 1
        start = np.searchsorted(self.starts, quotes[next_quote - 1])
        end = np.searchsorted(self.starts, quotes[next_quote])
        return (
            is_open
            & (quotes[next_quote] < line_ends[line])
            & (token_indices - start < window)
            & (end - token_indices <= window)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic coefficients that convert ``abuse`` to a score.

    ``terms`` maps each term to its weights at edit distances 0, 1 and 2. ``ordinary_words`` is an allowlist of
    harmless words that resemble a term. The score's log-odds are ``intercept + slope * log(1 + abuse)``.
    """

    terms: Mapping[str, tuple[float, ...]]
    ordinary_words: frozenset[str] = field(default_factory=frozenset)
    intercept: float = -3.0
    slope: float = 7.0

    @classmethod
    def from_terms(cls, *terms: str) -> "ToxicityModel":
        """Build a model from a hand-curated lexicon, where one exact match in a neutral context flags a text."""
        return cls(dict.fromkeys(map(str.lower, terms), PRIOR_WEIGHTS))

    @cached_property
    def trie(self) -> LexiconTrie:
        """The trie of lexicon terms, used for fuzzy matching."""
        return LexiconTrie(list(self.terms))

    def _weights(self, words: np.ndarray) -> np.ndarray:
        term_indices, edit_distances = self.trie.closest(words)
        term_weights = list(self.terms.values())
        weights = np.zeros(len(words))
        for i in np.flatnonzero(term_indices >= 0):
            weights[i] = (
                0
                if words[i] in self.ordinary_words
                else term_weights[term_indices[i]][edit_distances[i]]
            )
        return weights

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the match count, quoted match count, abuse value and score for each text."""
        tokens = TokenizedTexts(texts)
        weights = self._weights(tokens.distinct.to_numpy(False))
        matches = np.flatnonzero((weights > 0)[tokens.which])
        is_quoted = tokens.is_quoted(matches, _QUOTE_WINDOW)
        is_reported = tokens.has_cue(matches, REPORTING_WORDS, _CUE_WINDOW, 0)
        is_addressed = (
            tokens.has_cue(matches, SECOND_PERSON_WORDS, _CUE_WINDOW, _CUE_WINDOW)
            & ~is_quoted
        )
        context_weights = (
            _QUOTED**is_quoted * _REPORTED**is_reported * _ADDRESSED**is_addressed
        )

        text_indices = tokens.text_of(matches)
        abuse = np.bincount(
            text_indices, weights[tokens.which[matches]] * context_weights, len(texts)
        ).astype(float)
        return to_struct_array(
            n_matches=np.bincount(text_indices, minlength=len(texts)),
            n_quoted=np.bincount(text_indices[is_quoted], minlength=len(texts)),
            abuse=abuse,
            score=np.exp(
                -np.logaddexp(0, -self.intercept - self.slope * np.log1p(abuse))
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_matches``, ``n_quoted``, ``abuse`` and a ``score`` between 0 and 1, computed over each full text.

    Texts without matches, including null and empty texts, get the model's minimum score.
    """
    schema = "n_matches bigint, n_quoted bigint, abuse double, score double"
    return with_struct_fields(
        docs, model_udf(docs.sparkSession, model.assess, schema)(as_text("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Does not shuffle."""
    return filter_by_operator(
        docs, lambda texts: score_toxicity(texts, model), F.col("score") < threshold
    )
