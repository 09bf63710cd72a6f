"""Secret scanning: an Aho-Corasick keyword prefilter, regex matching at each hit, then checksum validation."""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.llm.frames import as_text, sliced_udf, with_struct_fields
from askloom.llm.spans import SPANS_TYPE, redact

# Alphabets of the token encodings, and the generator of the Bech32 checksum (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword matching is case-insensitive and maps every hex digit to "0", so a run of hex digits can also be a keyword.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _normalize_text(text: str) -> str:
    """Normalise a text for keyword matching, preserving character offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _has_base58_checksum(match: re.Match) -> bool:
    data = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]:
        generator_terms = (
            term
            for bit, term in enumerate(_BECH32_GENERATOR)
            if remainder >> (25 + bit) & 1
        )
        remainder = reduce(
            int.__xor__, generator_terms, (remainder & 0x1FFFFFF) << 5 ^ value
        )
    return remainder == 1


@dataclass(frozen=True)
class SecretKind:
    """A secret type: its keywords, regex and match validator. Every match must start with one of the keywords."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    accept: Callable[[re.Match], bool] = bool


GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
    ),
    SecretKind("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretKind("hex", ("0" * 24,), "[0-9a-f]{24,}"),
)
STRUCTURED_KINDS = (
    SecretKind(
        "checksummed_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        "(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})",
        _has_crc32,
    ),
    SecretKind(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{_BASE58}]{{107}}",
        _has_base58_checksum,
    ),
    SecretKind(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        _has_bech32_checksum,
    ),
    SecretKind(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?P<label>[A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]+-----END (?P=label)-----",
    ),
)
SECRET_KINDS = GENERIC_KINDS + STRUCTURED_KINDS


class SecretScanner:
    """Scans text for secrets of the given kinds."""

    def __init__(self, kinds: Sequence[SecretKind]):
        self.kinds = kinds
        self.patterns = [re.compile(kind.pattern) for kind in kinds]
        kinds_by_keyword = defaultdict(set)
        for kind_id, kind in enumerate(kinds):
            # Hits are ordered by end offset. Truncating a kind's keywords to equal length also orders its hits by start.
            min_length = min(map(len, kind.keywords))
            for keyword in kind.keywords:
                kinds_by_keyword[_normalize_text(keyword[:min_length])].add(kind_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, kind_ids in kinds_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), kind_ids))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret in the text."""
        spans, last_match_ends = [], [0] * len(self.kinds)
        for end_index, (length, kind_ids) in self.automaton.iter(_normalize_text(text)):
            start = end_index + 1 - length
            for kind_id in kind_ids:
                if start >= last_match_ends[kind_id] and (
                    match := self.patterns[kind_id].match(text, start)
                ):
                    last_match_ends[kind_id] = match.end()
                    if self.kinds[kind_id].accept(match):
                        spans.append((start, kind_id, match.end()))
        return [
            (self.kinds[kind_id].name, start, end)
            for start, kind_id, end in sorted(spans)
        ]


def find_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = SECRET_KINDS
) -> DataFrame:
    """Add a ``spans`` column with the secrets in each full text, ordered by start, then by position in ``kinds``.

    For each kind, the leftmost non-overlapping matches are found first, then those that fail validation are dropped.
    Spans of different kinds may overlap. A null text has no spans.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(SecretScanner(kinds).scan, texts.to_pylist()), _SPANS_ARROW_TYPE
        )

    return with_struct_fields(
        docs, F.struct(sliced_udf(scan, SPANS_TYPE)(as_text("text")).alias("spans"))
    )


def mask_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = SECRET_KINDS
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with its kind in brackets. A null text stays null."""
    return find_secrets(docs, kinds).withColumn(
        "text", redact(F.make_valid_utf8("text"), F.col("spans"))
    )
