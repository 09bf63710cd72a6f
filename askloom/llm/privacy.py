"""Information-theoretic sanitisation of personal data (PII), using only DataFrame functions.

Regular expressions detect the *entities* to protect: addresses and numbers that identify a person. Redacting them
is not enough if another term in the text, such as a rare surname, discloses them. Following Sánchez and Batet (2016),
the *disclosure* of an entity by a term is their pointwise mutual information over the corpus, normalised
by the entity's information content. It is 1 when the term never occurs without the entity.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once, is_true, let
from askloom.llm.frames import as_text, columns_except, count_smaller
from askloom.llm.spans import (
    find_spans,
    empty_spans,
    placeholder,
    redact,
    prefix_scan,
    with_substring_lookup,
)
from askloom.operators.skew import LookupTable, skew_join
from askloom.session import materialize

GENERALISED, REMOVED = "generalised", "removed"
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}++"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: is_true(octet.try_cast("int") <= 255)
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    values = F.transform(
        F.split(F.reverse(_extract_digits(match)), "").cast("array<int>"), luhn_value
    )
    return F.length(_extract_digits(match)).between(13, 19) & (
        F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


@dataclass(frozen=True)
class EntityKind:
    """An entity type: its regex, a match validator, and a substring of every match (``clue``) used as a prefilter."""

    name: str
    pattern: str
    accept: Callable[[Column], Column]
    clue: str = ""


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
        clue="@",
    ),
    EntityKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        clue="+",
    ),
)


def first_letters(term: Column) -> Column:
    """Return the default generalisation of a term: its first two characters followed by an asterisk."""
    return F.concat(F.left(term, F.lit(2)), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for when a term discloses an entity and how that term is generalised.

    A term and an entity co-occur in every document that contains both, at any distance. They must co-occur in at
    least ``min_texts`` distinct texts. The default is 1, because a name that appears only once in the corpus, in a
    text with an address, has maximal disclosure. Raising it preserves words that are merely rare, but also leaves
    such names unredacted. ``generalise`` maps a term to a broader label that is not itself a term.
    """

    max_disclosure: float = 0.95
    min_texts: int = 1
    generalise: Callable[[Column], Column] = first_letters


DEFAULT_POLICY = DisclosurePolicy()


def entity_spans(text: Column) -> Column:
    """Return the entity spans of a non-null text, ordered by kind as in ``ENTITY_KINDS``, then by start."""
    spans_by_kind = (
        F.when(
            text.contains(kind.clue),
            find_spans(text, kind.name, kind.pattern, kind.accept),
        ).otherwise(empty_spans())
        for kind in ENTITY_KINDS
    )
    return F.when(text.rlike("[0-9@]"), F.concat(*spans_by_kind)).otherwise(
        empty_spans()
    )


def _extract_terms_and_labels(text: Column, policy: DisclosurePolicy) -> Column:
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    )
    return let(
        distinct_terms,
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, policy.generalise))
        ),
    )


def _get_texts_with_entities(texts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` that has entities, with its ``text_key``, ``n_copies`` and distinct ``entities``."""
    text = F.col("text")

    def hash_entities(substring: Callable[[Column, Column], Column]) -> Column:
        def hash_entity(span: Column) -> Column:
            match = substring(span["start"], span["end"])
            value = F.when(span["kind"] == "email", F.lower(match)).otherwise(match)
            value = F.when(
                span["kind"].isin("card", "phone"), _extract_digits(value)
            ).otherwise(value)
            return F.xxhash64(span["kind"], value)

        return F.array_distinct(F.transform("spans", hash_entity))

    return (
        texts.withColumn("spans", compute_once(entity_spans(text)))
        .filter(F.size("spans") > 0)
        .groupBy(
            F.xxhash64(text).alias("text_key"),
            text,
            with_substring_lookup(text, hash_entities).alias("entities"),
        )
        .agg(F.count("*").alias("n_copies"))
    )


def _get_entity_occurrences(entity_texts: DataFrame) -> DataFrame:
    """Return one row per ``text_key`` and ``entity``, with ``n_copies`` and the document frequency ``n_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one of them is kept.
    """
    occurrences = entity_texts.select(
        "text_key", "n_copies", F.explode("entities").alias("entity")
    )
    texts_digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2))
    )
    representatives = (
        occurrences.groupBy("entity")
        .agg(F.sum("n_copies").alias("n_entity"), texts_digest.alias("texts"))
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return skew_join(
        occurrences, representatives.drop("texts"), "entity", spread_by="text_key"
    )


def _find_revealing_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(text_key, term)`` rows for terms that disclose an entity in their text. May contain duplicates."""
    # Add one to the document count so that an entity found in every document still has non-zero information content.
    inverse_doc_freq = F.lit(texts.count() + 1) / F.col("n_entity")

    def exceeds_max_disclosure(n_together: Column) -> Column:
        return (
            1 + F.log(n_together / F.col("n_term")) / F.log(inverse_doc_freq)
            > policy.max_disclosure
        )

    entity_texts = materialize(_get_texts_with_entities(texts))
    term = F.explode(_extract_terms_and_labels(F.col("text"), policy)).alias("term")
    doc_frequencies = (
        texts.select(term).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    terms_by_text = (
        skew_join(
            entity_texts.select("text_key", term),
            doc_frequencies,
            "term",
            spread_by="text_key",
        )
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("term", "n_term")).alias("terms"))
    )
    occurrences = materialize(_get_entity_occurrences(entity_texts))
    # A pair co-occurs in at most min(n_entity, n_term) documents. Prune pairs that are safe even at that upper bound.
    candidate_pairs = materialize(
        skew_join(
            occurrences,
            terms_by_text,
            "text_key",
            spread_by="entity",
            limit="entitiesPerSalt",
        )
        .select(*occurrences.columns, F.inline("terms"))
        .filter(exceeds_max_disclosure(F.least("n_entity", "n_term")))
    )
    revealing_pairs = (
        candidate_pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("n_copies").alias("n_together"), F.count("*").alias("n_texts"))
        .filter(
            (F.col("n_texts") >= policy.min_texts)
            & exceeds_max_disclosure(F.col("n_together"))
        )
        .select("entity", "term")
    )
    return (
        LookupTable.of(revealing_pairs)
        .attach(candidate_pairs, ["entity", "term"])
        .select("text_key", "term")
    )


def _exclude_entity_spans(entities: Column, spans: Column) -> Column:
    """Return the spans that are not fully contained in one of the ``entities``."""

    def filter_uncovered(starts: Column, ends: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            return ~is_true(
                F.get(ends, count_smaller(starts, span["start"] + 1) - 1) >= span["end"]
            )

        return F.filter(spans, is_uncovered)

    def exclude_contained(sorted_entities: Column) -> Column:
        max_ends = prefix_scan(sorted_entities["end"], F.greatest)
        return let(
            sorted_entities["start"],
            lambda starts: let(max_ends, lambda ends: filter_uncovered(starts, ends)),
        )

    return let(
        F.sort_array(F.transform(entities, lambda span: span.dropFields("kind"))),
        exclude_contained,
    )


def _find_term_spans(
    text: Column, revealing_terms: Column, policy: DisclosurePolicy
) -> Column:
    """Find spans of the sorted ``revealing_terms``, marking a term as removed if its generalisation is also revealing."""

    def is_revealing(term: Column) -> Column:
        return let(
            term,
            lambda target: F.get(
                revealing_terms, count_smaller(revealing_terms, target)
            ).eqNullSafe(target),
        )

    term_spans = find_spans(
        text, GENERALISED, _TERM, lambda term: is_revealing(F.lower(term))
    )

    def classify_spans(substring: Callable[[Column, Column], Column]) -> Column:
        def with_redaction_kind(span: Column) -> Column:
            label = policy.generalise(F.lower(substring(span["start"], span["end"])))
            return span.withField(
                "kind", F.when(is_revealing(label), REMOVED).otherwise(GENERALISED)
            )

        return F.sort_array(F.transform(term_spans, with_redaction_kind))

    return F.when(revealing_terms.isNull(), empty_spans()).otherwise(
        with_substring_lookup(text, classify_spans)
    )


def _with_redaction_spans(
    docs: DataFrame, row_struct: Column, policy: DisclosurePolicy
) -> DataFrame:
    texts = docs.select(as_text("text").alias("text"))
    terms = _find_revealing_terms(texts, policy)
    terms_by_text = terms.groupBy("text_key").agg(
        F.sort_array(F.collect_set("term")).alias("revealing")
    )
    keyed_docs = docs.select(
        row_struct.alias("carried"), F.xxhash64(as_text("text")).alias("text_key")
    )
    # For the size estimate, a short term takes about as much space as an id.
    estimated_size = F.sum(
        F.size("revealing") + F.floor(F.octet_length(F.concat_ws("", "revealing")) / 32)
    )
    text = as_text("carried.text")
    term_spans = _find_term_spans(text, F.col("revealing"), policy)
    spans = let(
        let(text, entity_spans),
        lambda entities: F.concat(
            entities, _exclude_entity_spans(entities, term_spans)
        ),
    )
    joined = LookupTable.of(terms_by_text, estimated_size).attach(
        keyed_docs, "text_key", "left"
    )
    return joined.select("carried", compute_once(spans).alias("spans"))


def find_private_spans(
    docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add a ``spans`` column: entities first, then terms to generalise or remove, each ordered by kind and start.

    Frequencies are computed over all rows of ``docs``. A term that discloses an entity is marked throughout
    every text containing that entity, except inside an entity span. Null texts and texts without entities have no spans.
    """
    return _with_redaction_spans(
        docs, F.struct(*columns_except(docs, ["spans"])), policy
    ).select("carried.*", "spans")


def sanitise(docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY) -> DataFrame:
    """Replace entities in ``text`` with placeholders such as ``[EMAIL]``, and generalise or remove revealing terms.

    All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """

    def get_replacement(kind: Column, original: Column) -> Column:
        return F.when(
            kind == GENERALISED, policy.generalise(F.lower(original))
        ).otherwise(placeholder(kind))

    text = F.make_valid_utf8(F.col("carried.text").cast("string"))
    redacted_row = F.col("carried").withField(
        "text", redact(text, F.col("spans"), get_replacement)
    )
    return _with_redaction_spans(docs, F.struct("*"), policy).select(
        F.inline(F.array(redacted_row))
    )
