"""Detect secrets in documents using regex matching and structural validation.

Three kinds are detected by regex alone: ``assign`` (a password, secret, token or API key
assignment), ``access`` (an access key ID) and ``hex`` (a long lowercase hexadecimal string).
Two more are reported only after their base64 or hex payload is decoded and parsed: ``private_key``
and ``signed_token``. This validation excludes certificates, public keys and similar-looking data.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farecraft.llm import key_formats
from farecraft.llm.arrays import to_numpy
from farecraft.llm.texts import with_kernel_columns, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(
    rf"""({_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.ASCII
)
_MIN_ASSIGNED_CHARS = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:(?!-----).)*+)-----END \1-----", re.S
)
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_RUN = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}+")
# Use a lookahead so an invalid candidate does not consume a token starting at its second segment.
_TOKEN = re.compile(r"(?<![\w-])(?=([\w-]{16,}+)\.([\w-]*+)\.([\w-]{40,}+))", re.ASCII)

# Matches every text that has a finding. Arrow evaluates it in linear time and rules out most texts.
_PREFILTER_PATTERN = (
    rf"(?i:{_NAMES})|AKIA|[0-9a-f]{{16}}|-----BEGIN|[A-Za-z0-9+/_-]{{40}}"
)

Span = tuple[str, int, int]


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span()
    for kind, pattern in ("access", _ACCESS), ("hex", _HEX):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def _find_armoured_keys(text: str) -> Iterator[re.Match[str]]:
    return (
        m for m in _ARMOUR.finditer(text) if key_formats.is_private_key_armour(m[2])
    )


def _is_encoded_key(data: bytes) -> bool:
    """Check decoded bytes for a binary key or a whole key file, as embedded in deployment files."""
    return key_formats.is_private_key(data) or any(
        _find_armoured_keys(data.decode("latin-1"))
    )


def _find_unarmoured_keys(text: str, start: int, end: int) -> Iterator[Span]:
    for pattern, decode in (_BASE64_RUN, key_formats.decode_base64), (
        _HEX_RUN,
        bytes.fromhex,
    ):
        for match in pattern.finditer(text, start, end):
            if _is_encoded_key(decode(match[0])):
                yield "private_key", *match.span()


def _find_validated_spans(text: str) -> Iterator[Span]:
    offset = 0
    for match in _find_armoured_keys(text):
        yield from _find_unarmoured_keys(text, offset, match.start())
        yield "private_key", *match.span()
        offset = match.end()
    yield from _find_unarmoured_keys(text, offset, len(text))
    for match in _TOKEN.finditer(text):
        if key_formats.is_signed_token(*match.groups()):
            yield "signed_token", match.start(1), match.end(3)


def find_secrets(text: str) -> list[Span]:
    """Return findings as (kind, start, end), sorted by start offset and then by ``KINDS`` order."""
    spans = [*_find_pattern_spans(text), *_find_validated_spans(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(texts: pa.Array) -> list[list[list[Span]]]:
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        to_numpy(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    ):
        findings[row] = find_secrets(texts[row].as_py())
    return [findings]


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs, empty for null text.

    Offsets are zero-based code points with an exclusive end. An assignment's span runs from its
    keyword to the end of its value. Matches of a single pattern are leftmost and non-overlapping,
    but spans of different kinds may overlap.
    """
    output_ddl = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_kernel_columns(
        docs, [sanitize_text(text_column)], output_ddl, lambda: _scan
    )
