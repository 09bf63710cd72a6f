"""Tests that every job and operator handles empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from askloom.cli import discover_jobs, main
from askloom.llm import (
    bpe,
    fingerprints,
    jobs,
    language,
    minhash,
    packing,
    privacy,
    quality,
    secrets,
    toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_sentence,
    write_corpus,
)
from tests.support import create_df, to_sorted_tuples

JOBS = [
    jobs.identify_languages,
    jobs.find_personal_data,
    jobs.pack_documents,
    jobs.rate_toxicity,
    jobs.group_near_duplicates,
    jobs.fingerprint_documents,
    jobs.group_edited_copies,
    jobs.scan_for_secrets,
    jobs.rate_quality,
    jobs.round_trip_tokens,
]
CONFLICTING_COLUMNS = """
    score SPANS ids n_tokens kept n_words failure_bits fingerprint size digest node identity length piece start offset
    number key carried whole_row doc text_key revealing count col _salt _block a.b a`b
""".split()


@pytest.mark.parametrize("job", [*JOBS, jobs.ablate_quality_rules])
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_preserves_rows_with_null_and_duplicate_ids(spark, tmp_path, job):
    rows = [
        (None, None, None),
        (None, "one", "en"),
        (1, "two", "en"),
        (1, "two", "en"),
        (1, "three", None),
    ]
    rows += [(-(2**63), text, "de") for text in EDGE_CASE_TEXTS[:7]]
    result_df = job(
        spark,
        write_corpus(tmp_path, rows, [(1, 1), (1, 0), (1, None), (None, 1), (9, 0)]),
    )
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == sorted(
        (row[0] for row in rows), key=str
    )


@pytest.fixture(scope="module")
def operators(spark, tokenizer):
    language_model = language.train_language_model(
        create_df(spark, "lang string, text string", [("en", "some words")])
    )
    toxicity_model = toxicity.ToxicityModel.from_terms("dolt")
    return {
        "language": lambda df: language.predict_language(df, language_model),
        "privacy": privacy.find_private_spans,
        "packing": lambda df: packing.pack_pieces(
            packing.split_into_pieces(bpe.encode_texts(df, tokenizer), 2)
        ),
        "toxicity": lambda df: toxicity.score_toxicity(df, toxicity_model),
        "minhash": minhash.near_duplicate_groups,
        "fingerprints": fingerprints.fingerprint_texts,
        "secrets": secrets.mask_secrets,
        "quality": lambda df: quality.apply_policy(quality.build_ledger(df)),
        "bpe": lambda df: bpe.decode_ids(bpe.encode_texts(df, tokenizer), tokenizer),
    }


@pytest.mark.parametrize(
    "name",
    [
        "language",
        "privacy",
        "packing",
        "toxicity",
        "minhash",
        "fingerprints",
        "secrets",
        "quality",
        "bpe",
    ],
)
def test_extra_columns_and_invalid_utf8_do_not_affect_results(spark, operators, name):
    # The email address and token are synthetic.
    docs_df = create_documents_df(
        spark,
        [
            random_sentence(1),
            random_sentence(1),
            "dolt a@example.com token=abcdefg �",
            None,
        ],
    )
    invalid_utf8_col = F.replace(
        "text", F.lit("�"), F.lit(b"\xff").cast("string")
    ).alias("text")
    expected_df = operators[name](docs_df).drop("text")
    actual_df = operators[name](
        docs_df.select(
            "doc_id",
            invalid_utf8_col,
            *(F.lit("x").alias(column) for column in CONFLICTING_COLUMNS),
        )
    )
    assert to_sorted_tuples(actual_df.select(expected_df.columns)) == to_sorted_tuples(
        expected_df
    )


def test_cli_exposes_exactly_the_expected_jobs(spark, tmp_path):
    assert set(discover_jobs([jobs]).values()) == {*JOBS, jobs.ablate_quality_rules}
    main(
        [
            "rate_quality",
            write_corpus(tmp_path, [(1, random_sentence(1))]),
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
        [jobs],
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().kept
