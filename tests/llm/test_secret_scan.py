"""Secret scan tests: patterns are reported on match; keys and tokens must be structurally valid.

All keys, tokens and passwords here are synthetic: realistic formats filled with placeholder data.
"""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farecraft.llm import key_formats, queries
from farecraft.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.made_up import (
    write_corpus,
    documents,
    collect_sorted,
    deterministic_settings,
)

FILLER = bytes(range(1, 256)) * 2


def encode_der(tag: int, *parts: bytes) -> bytes:
    size = len(body := b"".join(parts))
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + body
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armour(data: bytes, label: str = "PRIVATE KEY", header: str = "") -> str:
    return f"-----BEGIN {label}-----\n{header}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def token(header: object, signature_length: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', FILLER[:signature_length]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, FILLER[:64])] * 8),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, FILLER[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04")),
    ),
    "wrapped": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, FILLER[:32])),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, FILLER),
    ),
    "openssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_length_prefixed(b"none", b"none", b""),
        encode_length_prefixed(FILLER[:51], FILLER[:136]),
    ),
}
PUBLIC_KEY = encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, FILLER[:33]))
LEGACY_PEM_ENCRYPTION_HEADER = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,ABCDEFABCDEFABCD\n\n"
)

CONFIRMED_SECRETS = [
    *(
        ("private_key", encode(key))
        for key in KEYS.values()
        for encode in (armour, b64, bytes.hex)
    ),
    ("private_key", armour(KEYS["rsa"]).replace("\n", "\\n")),
    ("private_key", b64(armour(KEYS["wrapped"]).encode())),
    ("private_key", KEYS["wrapped"].hex().upper()),
    (
        "private_key",
        armour(FILLER[:128], "RSA PRIVATE KEY", LEGACY_PEM_ENCRYPTION_HEADER),
    ),
    ("signed_token", token({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", token({"alg": "RS256"}, 256)),
]
HARD_NEGATIVES = [
    *(armour(key[:-1]) for key in KEYS.values()),
    *(b64(key + b"\0") for key in KEYS.values()),
    armour(KEYS["rsa"].replace(b"\x02\x40", b"\x02\x41", 1)),
    armour(PUBLIC_KEY, "PUBLIC KEY"),
    armour(FILLER),
    b64(FILLER),
    token({"alg": "HS256"}, 33),
    token({"alg": "none"}, 32),
    token({"alg": ["HS256"]}, 32),
    token(["not", "a", "header"], 32),
]


def confirmed(spans):
    return [tuple(span) for span in spans if span[0] not in PATTERN_KINDS]


def test_confirms_only_structurally_valid_secrets(spark):
    texts = [
        f"😀 é: {secret}, end"
        for secret in [*dict(map(reversed, CONFIRMED_SECRETS)), *HARD_NEGATIVES]
    ]
    actual = collect_sorted(scan_secrets(documents(spark, texts)), "secrets")
    expected = [[(kind, 5, 5 + len(secret))] for kind, secret in CONFIRMED_SECRETS]
    assert list(map(confirmed, actual)) == expected + [[]] * len(HARD_NEGATIVES)


def find_reference_spans(text):
    keyword_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value():
    # These credentials are synthetic test data.
    assert find_secrets('😀 Token = "0123456789abcdef"') == [
        ("assign", 2, 27),
        ("hex", 11, 27),
    ]
    assert find_secrets("db_password:" + "x" * 12) == [("assign", 3, 24)]
    assert find_secrets("db_password:" + "x" * 11) == []


def test_pattern_spans_counts_and_digest_match_reference(spark, tmp_path):
    parts = [
        "token=",
        "API_Key' : \"",
        "ſecret=",
        "passwd:",
        "AKIA",
        "AKIA0123456",
        "0123456",
        "f",
    ]
    parts += ["abcdef01", "XYZ", " ", "\n", "😀", "-"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    result_df = queries.secret_scan(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    for row in result_df.collect():
        spans = find_reference_spans(texts[row.doc_id])
        expected = ",".join(span for _, _, span in spans)
        assert row[1:4] == tuple(expected.count(kind) for kind in PATTERN_KINDS)
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected.encode()).hexdigest(),
            expected,
        )
    assert result_df.filter("n_assign > 0 AND n_access > 0 AND n_hex > 0").count() > 0


@pytest.mark.parametrize(
    "unit", ["A", "token", "-----BEGIN A-----", "A" * 50 + ".", "3081"]
)
def test_long_adversarial_texts_have_no_confirmed_secrets(unit):
    assert confirmed(find_secrets(unit * (300_000 // len(unit)))) == []


@deterministic_settings
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert key_formats.is_private_key(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (True, False)
