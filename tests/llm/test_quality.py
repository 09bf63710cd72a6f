"""Tests that quality metrics match a reference implementation and that policies and ablations use the failure bitmask."""

import re
from collections import Counter

from askloom.llm.jobs import rate_quality
from askloom.llm.quality import (
    POLICIES,
    RULES,
    STANDARD_POLICY,
    QualityPolicy,
    apply_policy,
    build_ledger,
    compute_rule_ablations,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_concatenations,
    random_words,
    random_sentence,
    write_corpus,
)
from tests.support import get_physical_plan, read_table_rows

# Synthetic low-quality texts, keyed by the rule that each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": random_sentence(1, 49),
    "repetitive": " ".join(random_words(1, 21) * 2 + random_words(2, 39)) + ".",
    "odd_word_length": " ".join(word * 3 for word in random_words(1, 80)) + ".",
    "many_symbols": random_sentence(1) + " tag" + "#" * 9 + ".",
    "few_real_words": random_sentence(1) + " " + " ".join(map(str, range(21))) + ".",
    "shouting": random_sentence(1).upper(),
    "bullet_list": "\n".join("- " + random_sentence(n, 20) for n in range(5)),
    "teasers": "\n".join(random_sentence(n, 20) + ".. " for n in range(5)),
    "some_duplicate_lines": random_sentence(1) + "\nMenu.\nMenu.",
    "unfinished_lines": " ".join(random_words(1, 80)),
    "too_long": random_sentence(1, 100_001),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference(spark, tmp_path):
    texts = (
        random_concatenations(
            ["a ", "a ", "b ", "A", "😀", "\n", "\r\n", "\t", " ", "#", "<"], 800, 150
        )
        + EDGE_CASE_TEXTS
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            rate_quality(spark, write_corpus(tmp_path, enumerate(texts)))
        ),
        strict=True,
    ):
        assert reference_metrics(text or "").items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_sets_its_own_bit_without_python_udfs_or_shuffle(spark, capsys):
    ledger_df = build_ledger(
        create_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), random_sentence(1, 50), None]
        )
    )
    expected = [QualityPolicy(0, (name,)).mask for name in LOW_QUALITY_TEXTS]
    assert [row["failure_bits"] for row in collect_sorted_by_id(ledger_df)] == [
        *expected,
        0,
        1,
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(ledger_df, capsys)
    )


def test_ablation_matches_policy_with_rule_toggled(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        *(text.upper() for text in LOW_QUALITY_TEXTS.values()),
        random_sentence(2),
    ]
    ledger_df = (
        build_ledger(create_documents_df(spark, texts))
        .select("failure_bits", "n_words")
        .checkpoint()
    )
    n_kept = apply_policy(ledger_df).where("kept").count()
    ablations = compute_rule_ablations(ledger_df).collect()
    assert len(ablations) == len(POLICIES) * len(RULES)
    for row in (
        row for row in ablations if row.policy_version == STANDARD_POLICY.version
    ):
        toggled_policy = QualityPolicy(
            0, tuple(set(STANDARD_POLICY.rules) ^ {row.rule})
        )
        assert row.n_decided == abs(
            apply_policy(ledger_df, toggled_policy).where("kept").count() - n_kept
        )


def test_standard_policy_agrees_with_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in collect_sorted_by_id(rate_quality(spark, sample_dir))
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in rows) >= 0.99 * len(rows)
