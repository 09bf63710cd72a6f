"""Tests for secret prefiltering, checksum validation and masking. All credentials are synthetic."""

import hashlib
import re
import string
import zlib

import pytest

from askloom.llm.jobs import scan_for_secrets
from askloom.llm.secrets import STRUCTURED_KINDS, SecretScanner, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_concatenations,
    sha256,
    format_spans,
    write_corpus,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each secret kind to (regex, capture group to check, minimum length of that group).
REFERENCE_DETECTORS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(alphabet, number, width):
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


def checksummed_token(body="Z" * 30):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"npm_{body}{encode_base_n(alphabet, zlib.crc32(body.encode()), 6)}"


def wallet_key(payload=bytes.fromhex("0488ade4") + bytes(74)):
    alphabet = re.sub(
        "[0OIl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
    )
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(alphabet, int.from_bytes(payload + checksum), 111)


def test_scan_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "secre",
        "ſecret",
        "api_key",
        "APIKEY",
        "=",
        ": ",
        '"',
        "'",
    ]
    fragments += [
        " ",
        "\n",
        "😀",
        "x",
        "value",
        "AKIA",
        "akia",
        "QRST2345",
        "deadbeef0123",
        "0123456789a",
        "tok0n",
    ]
    texts = random_concatenations(fragments, 4_000) + EDGE_CASE_TEXTS
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            scan_for_secrets(spark, write_corpus(tmp_path, enumerate(texts)))
        ),
        strict=True,
    ):
        expected = reference_spans(text)
        assert (row["spans"], row["base_sha256"]) == (
            format_spans(expected),
            sha256(format_spans(expected)),
        ), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            [s[0] for s in expected].count(k) for k in REFERENCE_DETECTORS
        ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("checksummed_token", checksummed_token()),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_scanner_requires_valid_checksum(kind, secret):
    scanner = SecretScanner(STRUCTURED_KINDS)
    assert scanner.scan(f"😀 {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.scan(f"{secret[:20]}7{secret[21:]}") == []


def test_masking_removes_overlapping_secrets_and_key_blocks(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    texts = [f"é token={'ab' * 20}, then\n{pem_block}\n", "a token of thanks", None]
    masked = [
        row["text"]
        for row in collect_sorted_by_id(mask_secrets(create_documents_df(spark, texts)))
    ]
    assert masked == ["é [ASSIGN], then\n[PRIVATE_KEY]\n", *texts[1:]]
