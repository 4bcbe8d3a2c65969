import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermart.llm.jobs import secret_findings
from rostermart.llm.key_formats import (
    OPENSSH_MAGIC,
    PKCS7_DATA,
    detect_private_key_kind,
)
from rostermart.llm.secret_scan import find_secrets, scan_secrets
from rostermart.llm.spans import redact
from tests.llm.support import column_values_by_id, documents
from tests.support import make_df, rows_of

# All keys and tokens here are synthetic: structurally valid, with random content.
RANDOM = random.Random(5)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes(
            [tag, len(body)] if len(body) < 128 else [tag, 0x82, *len(body).to_bytes(2)]
        )
        + body
    )


def encode_der_integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def signed_token(algorithm: str, signature_bytes: int) -> str:
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        RANDOM.randbytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def make_jwk(key_type: str, **lengths: int) -> str:
    members = {
        name: base64.urlsafe_b64encode(RANDOM.randbytes(size))
        for name, size in lengths.items()
    }
    return json.dumps(
        {"kty": key_type}
        | {name: value.decode().rstrip("=") for name, value in members.items()}
    )


def encode_openpgp(data: bytes) -> str:
    return encode_pem("PGP PRIVATE KEY BLOCK", data, "Comment: made up\n\n").replace(
        "\n-----END", "\n=AbC1\n-----END"
    )


P = RANDOM.getrandbits(256)
Q = RANDOM.getrandbits(256)
RSA = encode_der(
    0x30, encode_der_integers(0, P * Q, 65537, RANDOM.getrandbits(500), P, Q, 3, 5, 7)
)
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8 = encode_der(
    0x30,
    encode_der_integers(0),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, RANDOM.randbytes(32))),
)
EC = encode_der(0x30, encode_der_integers(1), encode_der(4, RANDOM.randbytes(32)))
DSA = encode_der(0x30, encode_der_integers(0, 2 * P * Q + 1, Q, 2, 3, 4))
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, b"\x2a\x86"), ALGORITHM_IDENTIFIER),
    encode_der(4, RANDOM.randbytes(64)),
)
OPENSSH = OPENSSH_MAGIC + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
OPENSSH += encode_ssh_strings(
    encode_ssh_strings(b"ssh-ed25519", bytes(32)), b"sync" * 2 + RANDOM.randbytes(80)
)
PKCS12 = encode_der(
    0x30,
    encode_der_integers(3),
    encode_der(
        0x30,
        encode_der(6, PKCS7_DATA),
        encode_der(0xA0, encode_der(4, RANDOM.randbytes(200))),
    ),
)
KEY_PACKET = bytes([4, 0, 0, 0, 0, 22]) + RANDOM.randbytes(294)
USER_PACKET = b"\xb4\x06nobody"
PEM_ENCRYPTION_HEADERS = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "AB" * 16 + "\n\n"
)

VALID_SECRETS = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_private_key", textwrap.fill(b64(RSA), 64)),
    ("rsa_private_key", b64(encode_pem("RSA PRIVATE KEY", RSA).encode())),
    ("pkcs8_private_key", b64(PKCS8)),
    ("pkcs8_private_key", PKCS8.hex().upper()),
    ("ec_private_key", EC.hex(":")),
    ("dsa_private_key", encode_pem("DSA PRIVATE KEY", DSA)),
    ("encrypted_private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED)),
    (
        "encrypted_private_key",
        encode_pem("RSA PRIVATE KEY", RANDOM.randbytes(320), PEM_ENCRYPTION_HEADERS),
    ),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    ("pkcs12_bundle", b64(PKCS12)),
    ("openpgp_private_key", encode_openpgp(b"\x95\x01\x2c" + KEY_PACKET + USER_PACKET)),
    ("openpgp_private_key", encode_openpgp(b"\xc5\xc0\x6c" + KEY_PACKET + USER_PACKET)),
    ("openpgp_private_key", b64(b"\xc5\xff\x00\x00\x01\x2c" + KEY_PACKET)),
    ("json_web_key", make_jwk("oct", k=16)),
    ("json_web_key", make_jwk("EC", x=32, y=32, d=32)),
    ("json_web_key", b64(make_jwk("RSA", n=256, e=3, d=255).encode())),
    ("signed_token", signed_token("HS256", 32)),
    ("signed_token", signed_token("RS256", 256)),
    ("signed_token", b64(signed_token("ES256", 64).encode()).encode().hex().upper()),
]
INVALID_SECRETS = [
    encode_pem("RSA PRIVATE KEY", RSA[:-1]),
    encode_pem(
        "RSA PRIVATE KEY",
        encode_der(0x30, encode_der_integers(0, P * Q + 2, 65537, 9, P, Q, 3, 5, 7)),
    ),
    encode_pem("PRIVATE KEY", RANDOM.randbytes(300)),
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, RANDOM.randbytes(33))),
    ),
    encode_pem("RSA PRIVATE KEY", RANDOM.randbytes(321), PEM_ENCRYPTION_HEADERS),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-9]),
    b64(encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(4, RANDOM.randbytes(32)))),
    b64(b"An ordinary sentence that happens to be encoded."),
    b64(PKCS12[:-1]),
    encode_openpgp(b"\x95\x01\x2d" + KEY_PACKET + USER_PACKET),
    encode_openpgp(b"\x99\x01\x2c" + KEY_PACKET + USER_PACKET),
    make_jwk("EC", x=32, y=32),
    make_jwk("EC", x=32, y=32, d=20),
    signed_token("HS256", 31),
    signed_token("none", 32),
    "Basic understanding",
]


def find_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_only_structurally_valid_secrets_are_confirmed(spark):
    texts = [f"😀 see {secret} here" for _, secret in VALID_SECRETS] + [
        f"Basic {b64(b'nobody:made-up')}",
        *INVALID_SECRETS,
    ]
    spans_per_doc = column_values_by_id(
        scan_secrets(documents(spark, texts)), "secrets"
    )
    confirmed = [
        [(s["kind"], s["start"], s["end"]) for s in spans if not s["literal"]]
        for spans in spans_per_doc
    ]
    expected = [[(kind, 6, 6 + len(secret))] for kind, secret in VALID_SECRETS] + [
        [("basic_login", 6, 26)]
    ]
    assert confirmed == expected + [[]] * len(INVALID_SECRETS)


def test_keys_on_consecutive_lines_get_separate_spans():
    key = b64(PKCS8)
    assert [span[1:3] for span in find_secrets(f"{key}\n{key}\nthanks")] == [
        (0, 64),
        (65, 129),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "api_key",
                "ſecret",
                *"=:' \n",
                "AKIA",
                "ABC123",
                "0123456789abcdef",
                "x",
            ]
        )
    )
)
def test_literal_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_secrets(text) if span.literal
    ] == find_pattern_matches(text)


def test_random_bytes_are_not_detected_as_private_keys():
    assert not any(
        detect_private_key_kind(b"\x30\x2e" + RANDOM.randbytes(46))
        for _ in range(20_000)
    )


@pytest.mark.parametrize(
    "unit",
    ["a", "eyJ", "-----BEGIN A-----", "ab:", "token ", "A" * 64 + "\n", '{"kty"'],
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert all(span.literal for span in find_secrets(unit * (1_000_000 // len(unit))))


def test_scan_terminates_on_deeply_nested_base64():
    text = "nothing to see"
    for _ in range(28):
        text = base64.encodebytes(text.encode()).decode()
    assert find_secrets(text) == []


def test_secret_findings_lists_matches_for_every_document(spark, corpus_dir, corpus):
    def build_expected_row(doc):
        spans = find_pattern_matches(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert rows_of(secret_findings(spark, corpus_dir)) == sorted(
        map(build_expected_row, corpus)
    )


def test_scan_and_redact_handle_null_empty_and_duplicate_rows(spark):
    secret_text = f"é token = '{'ab' * 20}' ok"
    rows = [(None, None, 1), (1, "", 1), (2, secret_text, 1), (2, secret_text, 1)]
    docs_df = make_df(spark, "doc_id long, text string, secrets int", rows)
    redacted_rows = rows_of(redact(scan_secrets(docs_df), "secrets"), "doc_id", "text")
    assert redacted_rows == [
        (None, None),
        (1, ""),
        (2, "é [ASSIGN]' ok"),
        (2, "é [ASSIGN]' ok"),
    ]
    assert scan_secrets(docs_df.limit(0)).isEmpty()
