"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import hashlib
import random
import string

import pyarrow.parquet as pq

from askloom.llm.tables import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import create_arrow_table, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "12345 !?",
    "no break space\x1c\x85\x00",
    "﻿😀 İstanbul ΟΔΟΣ é 中文",
    "a" * 30_000,
    "7" * 30_000,
    "again and again " * 20_000,
]


def random_words(seed, n_words):
    """Return seeded random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]


def random_sentence(seed, n_words=80):
    """Return a sentence of seeded random words."""
    return " ".join(random_words(seed, n_words)) + "."


def random_concatenations(fragments, n_texts, max_fragments=14):
    """Return texts built by concatenating randomly chosen fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def create_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def write_corpus(data_dir, rows, labels=()):
    """Write ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows and their labels to Parquet and return the directory."""
    rows = [
        dict(
            zip(("doc_id", "text", "lang"), row, strict=False),
            n_chars=len(row[1] or ""),
        )
        for row in rows
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def collect_sorted_by_id(df):
    """Collect a DataFrame as a list of dictionaries sorted by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def sha256(content):
    """Return the SHA-256 hex digest of bytes or of a UTF-8 encoded string."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans):
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def brute_force_components(n_nodes, has_edge):
    """Return each node's connected component id, computed by checking all pairs."""
    components = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if components[i] != components[j] and has_edge(i, j):
                low, high = sorted((components[i], components[j]))
                components = [
                    low if component == high else component for component in components
                ]
    return components
