"""Detect private keys and signed tokens by their structure. Public keys and certificates are not treated as secrets."""

from __future__ import annotations

import base64
import binascii
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# DER-encoded OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Well above the size of any real key: a 16,384-bit key takes 9 kB.
_MAX_KEY_BYTES = 2**16


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if it is invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def max_key_length(prefix: bytes) -> int:
    """Return the maximum number of bytes to decode, or 0 if ``prefix`` matches no known key format."""
    return (
        _MAX_KEY_BYTES if prefix.startswith((_OPENSSH_MAGIC, bytes([_SEQUENCE]))) else 0
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the key at the start of ``data`` if all nested lengths are valid, else None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_length(data)
        tag, body, end = _parse_der_element(data, 0)
        key_type = (
            _der_key_kind(_parse_der_elements(body)) if tag == _SEQUENCE else None
        )
        return (key_type, end) if key_type else None
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether a JSON Web Signature header declares a known algorithm and the signature length matches it."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    size = len(decode_base64(signature))
    if hmac_match := re.fullmatch(r"HS(256|384|512)", str(algorithm)):
        return size * 8 == int(hmac_match[1])
    return (
        size >= 64
        and re.fullmatch(
            r"[REP]S(256|384|512)|ES256K|EdDSA|Ed25519|Ed448", str(algorithm)
        )
        is not None
    )


def _der_key_kind(fields: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_pkcs8_key"
            if _parse_algorithm_oid(fields[0][1]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if fields[:1] not in ([(_INTEGER, b"\0")], [(_INTEGER, b"\1")]):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(fields[1][1])
            and len(_parse_der_elements(fields[2][1])) == 1
            else None
        )
    if tags[1:2] == [_OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}:
        return (
            "ec_key"
            if fields[0][1] == b"\1" and 20 <= len(fields[1][1]) <= 72
            else None
        )
    if tags[:9] == [_INTEGER] * 9:
        modulus, factor = (int.from_bytes(fields[i][1]) for i in (1, 4))
        return "rsa_key" if 1 < factor < modulus and modulus % factor == 0 else None
    if tags == [_INTEGER] * 6:
        prime, order = (int.from_bytes(fields[i][1]) for i in (1, 2))
        return "dsa_key" if 1 < order < prime and prime % order == 1 else None
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, oid, _ = _parse_der_element(identifier, 0)
    return oid if tag == _OBJECT_ID else b""


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, body) pairs. The elements must span ``data`` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, body, offset = _parse_der_element(data, offset)
        elements.append((tag, body))
    return elements


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    tag, length = _read_exact(data, offset, 2)
    start = offset + 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(_read_exact(data, offset + 2, length & 0x7F))
    return tag, _read_exact(data, start, length), start + length


def _openssh_length(data: bytes) -> int:
    """Return the key's length by skipping its cipher, KDF, KDF options, key count, and public and private sections."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + len(
                _read_exact(
                    data, offset + 4, int.from_bytes(_read_exact(data, offset, 4))
                )
            )
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    if int.from_bytes(_read_exact(data, offset, 4)) != 1:
        raise ValueError("a key file holds one key")
    return skip_strings(offset + 4, 2)


def _read_exact(data: bytes, offset: int, length: int) -> bytes:
    if offset + length > len(data):
        raise ValueError("a length runs past the end")
    return data[offset : offset + length]
