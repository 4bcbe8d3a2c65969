"""Structural validation to distinguish private keys and signed tokens from random bytes.

Each format declares nested lengths that must add up exactly, which rules out chance matches.
Public keys and certificates also parse, but aren't secrets and aren't reported.
"""

import base64
import json
import re

# ASN.1 tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30

# Signature length in bytes for each JWS algorithm (RFC 7518 and 8037). RSA signatures are as long as the modulus.
SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
} | {
    f"{padding}S{bits}": range(128, 1025)
    for padding in "RP"
    for bits in (256, 384, 512)
}

OPENSSH_MAGIC = b"openssh-key-v1\0"

# OID of the PKCS #7 data content type, found at the start of a PKCS #12 bundle's content.
PKCS7_DATA = bytes.fromhex("2a864886f70d010701")

# OpenPGP (RFC 9580): the tags of secret key and subkey packets, their versions and the public-key algorithms.
OPENPGP_SECRET_TAGS = {5, 7}
OPENPGP_VERSIONS = {4, 5, 6}
OPENPGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

MIN_KEY_BYTES = 16


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key if all of `data` parses as one, otherwise None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_kind(data)
        return (
            _detect_der_kind(data)
            if data[0] == SEQUENCE
            else _detect_openpgp_kind(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the parts of a compact JWS decode and the signature length matches the header's algorithm."""
    algorithm = str(_parse_json_object(decode_base64(header)).get("alg"))
    return bool(decode_base64(payload)) and len(
        decode_base64(signature)
    ) in SIGNATURE_BYTES.get(algorithm, ())


def is_private_web_key(text: str) -> bool:
    """Check whether `text` is a JSON Web Key (RFC 7517) whose decoded secret has a valid length for its key type."""
    fields = _parse_json_object(text)
    secret_len, exponent_len, modulus_len, point_len = (
        len(decode_base64(str(fields.get(name, "")))) for name in "kdnx"
    )
    match fields.get("kty"):
        case "oct":
            return secret_len >= MIN_KEY_BYTES
        case "EC" | "OKP":
            return MIN_KEY_BYTES <= exponent_len == point_len
        case "RSA":
            return MIN_KEY_BYTES <= modulus_len // 2 < exponent_len <= modulus_len
    return False


def _parse_json_object(text: str | bytes) -> dict:
    """Parse a JSON object, returning an empty dict for any other input."""
    try:
        fields = json.loads(text)
    except (ValueError, RecursionError):
        return {}
    return fields if isinstance(fields, dict) else {}


def _detect_der_kind(data: bytes) -> str | None:
    """Detect PKCS #1 (RFC 8017), SEC 1 (RFC 5915), PKCS #8 (RFC 5958), PKCS #12 (RFC 7292) and OpenSSL DSA keys."""
    [(_, body)] = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(body))
    if tags[:9] == (INTEGER,) * 9:
        version, modulus, _, _, first_prime, second_prime = map(
            int.from_bytes, values[:6]
        )
        product = first_prime * second_prime
        return (
            "rsa_private_key"
            if version <= 1 and product > 1 and modulus % product == 0
            else None
        )
    if tags == (INTEGER,) * 6:
        version, prime, subprime = map(int.from_bytes, values[:3])
        return (
            "dsa_private_key"
            if version == 0 and subprime > 1 and prime % subprime == 1
            else None
        )
    if (
        tags[:2] == (INTEGER, OCTET_STRING)
        and values[0] == b"\x01"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key"
    if tags[:3] == (INTEGER, SEQUENCE, OCTET_STRING) and _is_algorithm_identifier(
        values[1]
    ):
        return "pkcs8_private_key" if len(_parse_der_elements(values[2])) == 1 else None
    if tags[:2] == (INTEGER, SEQUENCE) and values[0] == b"\x03":
        return (
            "pkcs12_bundle"
            if _parse_der_elements(values[1])[0] == (OBJECT_ID, PKCS7_DATA)
            else None
        )
    # A digest has the same outer structure, but its algorithm identifier has no parameter sequence.
    if tags == (SEQUENCE, OCTET_STRING) and [
        tag for tag, _ in _parse_der_elements(values[0])
    ] == [OBJECT_ID, SEQUENCE]:
        return "encrypted_private_key"
    return None


def _is_algorithm_identifier(identifier: bytes) -> bool:
    return _parse_der_elements(identifier)[0][0] == OBJECT_ID


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, content) pairs. The elements must span `data` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length >= 0x80:
            n_length_bytes = length - 0x80
            if not 1 <= n_length_bytes <= 4:
                raise ValueError("not a definite length")
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data):
            raise ValueError("an element is longer than its parent")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _detect_openpgp_kind(data: bytes) -> str | None:
    """Detect a secret key packet: a version, a four-byte timestamp, an algorithm, then public and private key material."""
    tag, body = _parse_openpgp_packets(data)[0]
    is_key = (
        tag in OPENPGP_SECRET_TAGS
        and body[0] in OPENPGP_VERSIONS
        and body[5] in OPENPGP_ALGORITHMS
    )
    return "openpgp_private_key" if is_key and len(body) > 4 * MIN_KEY_BYTES else None


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse OpenPGP packets into (tag, body) pairs. The packets must span `data` exactly."""
    packets, offset = [], 0
    while offset < len(data):
        tag, body_start, length = _parse_openpgp_header(data, offset)
        offset = body_start + length
        if offset > len(data):
            raise ValueError("a packet is longer than its message")
        packets.append((tag, data[body_start:offset]))
    return packets


def _parse_openpgp_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Parse a packet header in the legacy or current format into (tag, body offset, body length)."""
    first_byte = data[offset]
    second_byte = data[offset + 1]
    if first_byte >> 6 == 0b10 and first_byte & 3 != 3:
        body_start = offset + 1 + (1 << (first_byte & 3))
        return (
            first_byte >> 2 & 15,
            body_start,
            int.from_bytes(data[offset + 1 : body_start]),
        )
    if first_byte >> 6 != 0b11 or 224 <= second_byte < 255:
        raise ValueError("not a packet of definite length")
    if second_byte < 192:
        return first_byte & 63, offset + 2, second_byte
    if second_byte < 224:
        return (
            first_byte & 63,
            offset + 3,
            (second_byte - 192) * 256 + data[offset + 2] + 192,
        )
    return first_byte & 63, offset + 6, int.from_bytes(data[offset + 2 : offset + 6])


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key: cipher, KDF name and options, a key count of 1, public key and private section."""
    cipher, rest = _read_ssh_string(data.removeprefix(OPENSSH_MAGIC))
    _, rest = _read_ssh_string(rest)
    _, rest = _read_ssh_string(rest)
    n_keys = int.from_bytes(rest[:4])
    public_key, rest = _read_ssh_string(rest[4:])
    private_section, rest = _read_ssh_string(rest)
    known_type = re.match(rb"(sk-)?(ssh|ecdsa)-", _read_ssh_string(public_key)[0])
    # The private section starts with two check integers, which must match when it is unencrypted.
    checkints_ok = cipher != b"none" or private_section[:4] == private_section[4:8]
    return (
        "openssh_private_key"
        if n_keys == 1 and known_type and checkints_ok and len(private_section) > 8
        else None
    )


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    """Read a length-prefixed string and return it with the remaining bytes."""
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a string is longer than its parent")
    return data[4:end], data[end:]
