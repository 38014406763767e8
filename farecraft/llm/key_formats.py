"""Recognise private keys and signed tokens by their structure, not by how random they look."""

import base64
import binascii
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING = 32
# Object identifier prefixes of password-based encryption in PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for the algorithms of JSON Web Signature.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}

_LINE_BREAKS = re.compile(r"\s+|\\[nr]")
_LEGACY_CIPHER = re.compile(
    r"Proc-Type: *4,ENCRYPTED\s+DEK-Info: *[A-Z0-9-]+,[0-9A-Fa-f]{16,32}\s"
)

# A DER element: its tag, and its bytes or, if it is constructed, its own elements.
DerElement = tuple[int, bytes | list]


def decode_base64(text: str) -> bytes:
    """Standard or URL-safe base64, padded or not; no bytes at all if it is neither."""
    bare = text.rstrip("=")
    try:
        return base64.b64decode(
            bare + "=" * (-len(bare) % 4), altchars=b"-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[DerElement] | None:
    """The elements that fill ``data`` exactly at every level of nesting, or None."""
    elements, at = [], 0
    while at < len(data):
        if at + 2 > len(data) or depth > _MAX_NESTING or data[at + 1] == 0x80:
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            digits = length - 0x80
            length = int.from_bytes(data[at : at + digits])
            at = at + digits
        if at + length > len(data):
            return None
        body, at = data[at : at + length], at + length
        if (
            tag & _DER_CONSTRUCTED_BIT
            and (body := _parse_der_elements(body, depth + 1)) is None
        ):
            return None
        elements.append((tag, body))
    return elements


def _is_der_private_key(data: bytes) -> bool:
    """PKCS #1, DSA, SEC 1, PKCS #8 (plain or encrypted) and PKCS #12; no public structures."""
    outer = _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not outer or len(outer) > 1 or len(outer[0][1]) < 2:
        return False
    tags, values = zip(*outer[0][1], strict=True)

    def scheme(place: int) -> bytes:
        named = (
            tags[place] == _SEQUENCE and values[place] and values[place][0][0] == _OID
        )
        return values[place][0][1] if named else b""

    if tags == (_SEQUENCE, _OCTETS):
        return scheme(0).startswith(_PBE_OID_PREFIXES)
    version = values[0] if tags[0] == _INTEGER else None
    if version == b"\3":
        return bool(scheme(1))
    rsa_or_dsa = tags[:9] == (_INTEGER,) * 9 or tags == (_INTEGER,) * 6
    curve = tags[1] == _OCTETS and len(values[1]) >= 20
    wrapped = bool(scheme(1)) and tags[2:3] == (_OCTETS,)
    return version in (b"\0", b"\1") and (rsa_or_dsa or curve or wrapped)


def _is_openssh_private_key(data: bytes) -> bool:
    """Cipher, key derivation and its options, a count, the public keys and the private part."""
    if not data.startswith(_OPENSSH_MAGIC):
        return False

    def after_strings(at: int, count: int) -> int:
        while count and at <= len(data):
            at = at + 4 + int.from_bytes(data[at : at + 4])
            count = count - 1
        return at

    at = after_strings(len(_OPENSSH_MAGIC), 3)
    keys = int.from_bytes(data[at : at + 4])
    return keys > 0 and after_strings(at + 4, keys + 1) == len(data)


def is_private_key(data: bytes) -> bool:
    """Whether these bytes are exactly one private key in a DER or OpenSSH encoding."""
    return _is_der_private_key(data) or _is_openssh_private_key(data)


def is_private_key_armour(body: str) -> bool:
    """Whether the text between BEGIN and END lines holds a key; line breaks may be escaped.

    A key encrypted the old way shows only its cipher header and a whole number of cipher blocks.
    """
    body = _LINE_BREAKS.sub(" ", body).strip()
    if header := _LEGACY_CIPHER.match(body):
        encrypted = decode_base64(body[header.end() :].replace(" ", ""))
        return len(encrypted) >= 48 and len(encrypted) % 8 == 0
    return is_private_key(decode_base64(body.replace(" ", "")))


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether a token's JSON header names an algorithm, and the signature has that one's size."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    if not isinstance(fields, dict) or (payload and not decode_base64(payload)):
        return False
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )
