"""Train a toxicity model from document-level labels."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.llm.buffers import to_list_array, to_struct_array
from askloom.llm.frames import as_text, sliced_udf, with_struct_fields
from askloom.llm.fuzzy import MAX_WORD_LENGTH, LexiconTrie
from askloom.llm.sampling import bounded_sample
from askloom.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    TokenizedTexts,
    score_toxicity,
)
from askloom.operators.skew import LookupTable
from askloom.session import materialize, materialize_with_metrics

# Assumed ratio of an abusive term's frequency in toxic texts to its frequency in clean texts.
_LIFT = 100
# Sets the significance threshold: at most about this many words in the vocabulary should pass by chance.
_EXPECTED_FALSE_POSITIVES = 5
_MIN_STEM, _MAX_ENDING = 4, 3
# A text is a near-duplicate if a quarter of its lowest-hashing five-word shingles occur in earlier texts.
_SKETCH_SIZE, _SHARED_IN_COPY = 16, 4
# Pseudo-count for a misspelling's prior weight, and L2 regularization strength towards the default curve.
_PRIOR_OBSERVATIONS, _CURVE_STIFFNESS = 1.0, 0.2
_NEWTON_STEPS = 50


def join_toxicity_labels(
    docs: DataFrame, labels: DataFrame, ids_per_label: int = 150_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for documents labelled 0 or 1. Conflicting labels for a ``doc_id`` resolve to 1.

    Each label is downsampled to at most about ``ids_per_label`` ids. That is enough for training and
    small enough to broadcast, which avoids shuffling the text.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_labels, n_clean, n_toxic = materialize_with_metrics(
        doc_labels, F.sum(1 - F.col("toxic")), F.sum("toxic")
    )
    class_size = F.when(F.col("toxic") == 1, n_toxic).otherwise(n_clean)
    sampled_labels = doc_labels.filter(
        uniform_hash(DEFAULT_SEED, "doc_id") * class_size < ids_per_label
    )
    return (
        LookupTable.of(sampled_labels)
        .attach(docs.select("doc_id", "text"), "doc_id")
        .drop("doc_id")
    )


def _split_words(texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts(texts)
    return to_struct_array(
        words=to_list_array(tokenized.distinct.take(tokenized.which), tokenized.offsets)
    )


def _drop_near_duplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, because copies of one toxic text would make each of its rare words look abusive."""
    shingles = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5)))
    full_shingles = F.slice(shingles, 1, F.greatest(F.size("words") - 4, F.lit(0)))
    sketch = F.slice(F.sort_array(F.array_distinct(full_shingles)), 1, _SKETCH_SIZE)
    keyed = sample.withColumn("key", F.xxhash64("text", "toxic"))
    exploded = materialize(keyed.select("key", "toxic", F.explode(sketch).alias("run")))
    min_keys = exploded.groupBy("toxic", "run").agg(F.min("key").alias("owner"))
    overlaps = (
        exploded.join(min_keys, ["toxic", "run"])
        .filter(F.col("key") != F.col("owner"))
        .groupBy("key")
        .count()
    )
    return LookupTable.of(overlaps.filter(F.col("count") >= _SHARED_IN_COPY)).attach(
        keyed, "key", "left_anti"
    )


def _log_likelihood_ratio(toxic_fraction: float) -> Column:
    """Return the log-likelihood ratio of a word's counts: abusive versus independent of the label."""
    normaliser = math.log(_LIFT * toxic_fraction + 1 - toxic_fraction)
    return (
        F.col("n_toxic") * (math.log(_LIFT) - normaliser)
        - F.col("n_clean") * normaliser
    )


def _select_significant_terms(vocabulary: DataFrame, n_words: int) -> list[str]:
    """Return the significant words by descending evidence. Evidence is pooled across inflections of a stem."""
    word = F.col("word")
    stems = (
        F.left(word, F.length(word) - suffix_len)
        for suffix_len in range(1, _MAX_ENDING + 1)
    )
    stem_keys = F.array(
        word,
        *(
            F.when(F.length(stem) >= _MIN_STEM, F.concat(stem, F.lit("-")))
            for stem in stems
        ),
    )
    word_stems = vocabulary.withColumn("family", F.explode(F.array_compact(stem_keys)))
    pooled = word_stems.groupBy("family").agg(F.sum("evidence").alias("pooled"))
    significant = pooled.filter(
        F.col("pooled") >= math.log(max(n_words / _EXPECTED_FALSE_POSITIVES, 2))
    )
    candidates = word_stems.filter(
        (F.col("evidence") > 0) & (F.length(word) <= MAX_WORD_LENGTH)
    )
    terms = (
        candidates.join(significant, "family", "left_semi")
        .select("word", "evidence")
        .distinct()
    )
    return [row.word for row in terms.orderBy(F.desc("evidence"), "word").collect()]


def _fit_term_weights(
    terms: list[str],
    known_terms: set[str],
    vocabulary: DataFrame,
    toxic_fraction: float,
) -> ToxicityModel:
    """Weight each term by how much more often it occurs in toxic texts than expected by chance.

    Weights for unseen misspellings are estimated from those seen in exactly one text, which are the closest
    proxy. The more benign words fuzzy-match a term, the lower the prior for its misspellings.
    """
    trie = LexiconTrie(terms)

    def find_closest_terms(words: pa.Array) -> pa.Array:
        term_ids, edits = trie.closest(words.to_numpy(False))
        return to_struct_array(term=term_ids, edits=edits)

    matched = with_struct_fields(
        vocabulary,
        sliced_udf(find_closest_terms, "term bigint, edits bigint")(F.col("word")),
    )
    excess_toxic = Counter()
    n_observed = Counter()
    n_benign_matches = Counter()
    benign_words = set()
    for row in matched.filter(F.col("term") >= 0).collect():
        if row.edits and row.evidence < 0:
            benign_words.add(row.word)
            n_benign_matches[row.term] += 1
        if row.n_toxic + row.n_clean == 1 if row.edits else row.word not in known_terms:
            excess_toxic[
                row.term, row.edits
            ] += row.n_toxic - row.n_clean * toxic_fraction / (1 - toxic_fraction)
            n_observed[row.term, row.edits] += row.n_toxic + row.n_clean

    def estimate_weight(term_id: int, edits: int) -> float:
        prior = PRIOR_WEIGHTS[edits] / (1 + n_benign_matches[term_id] if edits else 1)
        total = excess_toxic[term_id, edits] + _PRIOR_OBSERVATIONS * prior
        return round(
            max(total, 0) / (n_observed[term_id, edits] + _PRIOR_OBSERVATIONS), 6
        )

    weights = {
        term: tuple(estimate_weight(i, edits) for edits in range(len(PRIOR_WEIGHTS)))
        for i, term in enumerate(terms)
    }
    return ToxicityModel(weights, frozenset(benign_words))


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the ``abuse``-to-score calibration curve by logistic regression, regularized towards the default curve."""
    strength = F.round(F.log1p("abuse"), 2).alias("strength")
    histogram = score_toxicity(sample, model).groupBy(strength, "toxic").count()
    strengths, labels, counts = np.array(sorted(histogram.collect()), float).T
    features = np.column_stack([np.ones(len(counts)), strengths])
    coefs = default_coefs = np.array([model.intercept, model.slope])
    for _ in range(_NEWTON_STEPS):
        scores = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (counts * (scores - labels)) + _CURVE_STIFFNESS * (
            coefs - default_coefs
        )
        hessian = (
            features.T * counts * scores * (1 - scores)
        ) @ features + _CURVE_STIFFNESS * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(np.abs(step).max(), 1)
    return replace(
        model, intercept=min(float(coefs[0]), 0.0), slope=max(float(coefs[1]), 1.0)
    )


def train_toxicity_model(
    examples: DataFrame,
    known_terms: Sequence[str] = (),
    training_bytes: int = 64_000_000,
) -> ToxicityModel:
    """Learn the lexicon, term weights and calibration curve from rows of ``text`` and ``toxic`` (0 or 1).

    ``training_bytes`` limits the training sample, and therefore the data collected to the driver. It is
    split equally between the two labels. ``known_terms`` are always included in the lexicon. If either
    label has no words, the lexicon contains only ``known_terms``.
    """
    base_model = ToxicityModel.from_terms(*known_terms)
    raw_sample = bounded_sample(
        examples.select("toxic", as_text("text").alias("text")), "toxic", training_bytes
    )
    split_udf = sliced_udf(_split_words, "words array<string>")
    sample = _drop_near_duplicate_examples(
        materialize(with_struct_fields(raw_sample, split_udf(F.col("text"))))
    )
    vocabulary = materialize(
        sample.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean")
        )
    )
    n_words, n_toxic, n_clean = vocabulary.agg(
        F.count("*"), F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not (n_toxic and n_clean):
        return base_model

    toxic_fraction = n_toxic / (n_toxic + n_clean)
    vocabulary = vocabulary.withColumn(
        "evidence", _log_likelihood_ratio(toxic_fraction)
    )
    terms = list(
        dict.fromkeys(
            [*base_model.terms, *_select_significant_terms(vocabulary, n_words)]
        )
    )
    return _calibrate_model(
        _fit_term_weights(terms, set(base_model.terms), vocabulary, toxic_fraction),
        sample.select("text", "toxic"),
    )
