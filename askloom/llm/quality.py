"""Rule-based text quality filtering, using only DataFrame functions.

Metrics and rules are evaluated once per text. The resulting *ledger* stores the metrics and a bitmask
of the failed rules. A policy is a mask over those bits, so changing the policy or measuring the impact
of a rule does not require rescanning the texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import let
from askloom.llm.frames import as_text, filter_by_operator, with_struct_fields

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule, expressed as a SQL condition over a text's quality metrics."""

    name: str
    fails_if: str


# A rule's bit position is its index in this tuple. Persisted ledgers depend on the order, so only append new rules.
RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule("many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule("few_real_words", "100 * n_letterless_words > 20 * n_words"),
    QualityRule("shouting", "100 * n_capitals > 40 * word_chars"),
    QualityRule("mostly_duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule("bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule("teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule("some_duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule("unfinished_lines", "100 * n_finished_lines < 50 * n_lines"),
    QualityRule("too_long", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules to enforce."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules."""
        bits = {rule.name: 1 << index for index, rule in enumerate(RULES)}
        return sum({bits[name] for name in self.rules})


BASE_POLICY = QualityPolicy(1, ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "few_real_words",
        "shouting",
        "mostly_duplicate_lines",
        "bullet_list",
        "teasers",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "some_duplicate_lines", "unfinished_lines", "too_long")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Candidates are found by sorting longs that pack a trigram's hash (high bits) and position (low bits).
    Only those candidates are compared as strings.
    """
    starts = F.slice(
        F.sequence(F.lit(0), F.size(words)), 1, F.greatest(F.size(words) - 2, F.lit(0))
    )
    packed_keys = F.transform(
        starts,
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]).bitwiseAND(
            ~_LOW_32_BITS_MASK
        )
        + i,
    )
    candidates = _filter_duplicates(
        packed_keys, lambda packed: F.shiftright(packed, 32)
    )
    trigrams = F.transform(
        F.transform(
            candidates, lambda packed: packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        ),
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("text"),
            i.alias("start"),
        ),
    )
    repeated_starts = _filter_duplicates(trigrams, lambda trigram: trigram["text"])[
        "start"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeated_starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _compute_quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_lines(condition: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(lines, lambda line: condition(F.btrim(line, F.lit(" \t\v\f\r"))))
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_lines(
            lambda line: F.left(line, F.lit(1)).isin(*"-*•◦‣")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_finished_lines": count_lines(
            lambda line: F.right(line, F.lit(1)).isin(*".!?\"'”»。")
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Add quality metrics for each full text, and ``failure_bits``, a bitmask of the ``RULES`` it fails.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are
    ignored. A null text is treated as empty, so it fails only ``too_short``.
    """

    def compute_metrics(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        return let(
            all_words,
            lambda words: let(
                all_lines, lambda lines: _compute_quality_metrics(text, words, lines)
            ),
        )

    bits = (
        F.shiftleft(F.expr(rule.fails_if).cast("bigint"), index)
        for index, rule in enumerate(RULES)
    )
    failure_bits = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return with_struct_fields(docs, let(as_text("text"), compute_metrics)).withColumn(
        "failure_bits", failure_bits
    )


def violates_policy(policy: QualityPolicy) -> Column:
    """Return whether a ledger row fails any rule in the policy."""
    return F.col("failure_bits").bitwiseAND(policy.mask) != 0


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for whether each ledger row passes the policy, and the ``policy_version`` applied."""
    return ledger.withColumns(
        {"kept": ~violates_policy(policy), "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Does not shuffle."""
    return filter_by_operator(docs, build_ledger, ~violates_policy(policy))


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents and words whose outcome would change if the rule were toggled.

    Disabling an ``enforced`` rule keeps the documents that fail no other enforced rule. Enabling any other rule rejects
    the kept documents that fail it. ``implied_bits`` holds the rules failed by every document that fails this one,
    which identifies redundant rules. The ledger is pre-aggregated to one row per distinct ``failure_bits`` value.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("enforced"),
            F.lit(1 << index).cast("bigint").alias("bit"),
            F.lit(policy.mask & ~(1 << index)).cast("bigint").alias("other_bits"),
        )
        for policy in policies
        for index, rule in enumerate(RULES)
    ]
    failure_bits = F.col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (failure_bits.bitwiseAND(F.col("other_bits")) == 0)
    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            F.sum(F.col("docs") * fails_rule.cast("int")).alias("n_failing"),
            F.sum(F.col("docs") * is_sole_failure.cast("int")).alias("n_decided"),
            F.sum(F.col("words") * is_sole_failure.cast("int")).alias("words_decided"),
            F.bit_and(F.when(fails_rule, failure_bits)).alias("implied_bits"),
        )
    )
