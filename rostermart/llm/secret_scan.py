"""Detect credentials in text.

Three regex patterns flag likely secrets. In addition, base64 and hex candidates are decoded and
reported only if they parse as a private key, a signed token or login credentials, including under
nested encodings. Every pattern runs in linear time, and no shuffle is required.
"""

import re
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import DataFrame

from rostermart.llm.key_formats import (
    decode_base64,
    is_private_web_key,
    is_signed_token,
    detect_private_key_kind,
)
from rostermart.llm.spans import Span, add_spans

LITERAL_KINDS = ("assign", "access", "hex")

# Decoded text is rescanned through at most this many nested encodings. Each level can double the work.
MAX_DECODE_DEPTH = 4

# Returns the kind of secret in the decoded bytes, or None if there is none.
Classifier = Callable[[bytes], str | None]

_ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT = re.compile(
    _ASSIGNED_NAME + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED_CHARS = 8

# A literal or escaped line break (as in JSON and source code), followed by optional indentation.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_CIPHER_HEADER = re.compile(
    r"Proc-Type: 4,ENCRYPTED\s+DEK-Info: [A-Z0-9-]+,([0-9A-F]{32}|[0-9A-F]{16})\s"
)
_ARMOUR_HEADER_OR_CHECKSUM = re.compile(
    r"^(?:[\w-]++: .*|=[A-Za-z0-9+/]{4})$", re.MULTILINE
)
_BASE64_LINE = _BASE64_CHAR + "{40,}+"
_BASE64 = re.compile(
    rf"({_BASE64_LINE}(?:{_LINE_BREAK}{_BASE64_LINE})*+={{0,2}})((?<!=){_LINE_BREAK}{_BASE64_CHAR}++={{0,2}})?"
)
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2}(?::\s*+)?){31,}[0-9A-Fa-f]{2}")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,}+)\.([\w-]++)\.([\w-]++)", re.ASCII)
_FLAT_JSON_OBJECT = re.compile(r"\{[^{}]*+\}")
_KEY_TYPE = '"kty"'
_BASIC_AUTH = re.compile(r"Basic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]+:[\x21-\x7e]{3,}")

_PREFILTER = "|".join(
    [
        _ASSIGNED_NAME,
        _ACCESS_KEY.pattern,
        _BASIC_AUTH.pattern,
        rf"{_BASE64_CHAR}{{32}}",
        r"[0-9A-Fa-f]{2}:\s*[0-9A-Fa-f]{2}",
        "-----BEGIN ",
        _KEY_TYPE,
    ]
)


def scan_secrets(
    docs: DataFrame, text: str = "text", output_col: str = "secrets"
) -> DataFrame:
    """Add an array column of the secret spans in each text, ordered by start offset and then kind.

    Literal spans have one of `LITERAL_KINDS`. Confirmed spans are named after their format and may
    overlap literal ones. Rows are scanned independently and none are dropped; null or empty text has
    no spans. Other columns are preserved, but an existing `output_col` is overwritten. Use
    `spans.redact` to redact the matches.
    """
    return add_spans(docs, text, output_col, find_secrets, _PREFILTER)


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in a single text. The sort is stable, so literal spans come first at the same offset."""
    return sorted(
        [*_find_literal_secrets(text), *sorted(_find_confirmed_secrets(text))],
        key=lambda span: span.start,
    )


def _find_literal_secrets(text: str) -> Iterator[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_CHARS
    )
    for kind, matches in zip(
        LITERAL_KINDS,
        (assignments, _ACCESS_KEY.finditer(text), _LONG_HEX.finditer(text)),
    ):
        yield from (Span(kind, *match.span(), True) for match in matches)


def _find_confirmed_secrets(
    text: str, remaining_depth: int = MAX_DECODE_DEPTH
) -> list[Span]:
    """Find secrets that parse as a known format, most specific first. Skip matches that overlap an earlier one."""

    def classify(data: bytes) -> str | None:
        if kind := detect_private_key_kind(data):
            return kind
        nested_spans = (
            _find_confirmed_secrets(data.decode(), remaining_depth - 1)
            if remaining_depth and data.isascii()
            else []
        )
        return nested_spans[0].kind if nested_spans else None

    spans, covered_mask = [], bytearray(len(text))
    structured_matches = chain(
        _find_armoured_keys(text, classify),
        _find_json_web_keys(text),
        _find_signed_tokens(text),
        _find_basic_auth_credentials(text),
    )
    for kind, start, end in chain(
        structured_matches,
        _find_hex_secrets(text, classify),
        _find_base64_secrets(text, classify),
    ):
        if kind and covered_mask.find(1, start, end) < 0:
            spans.append(Span(kind, start, end, False))
            covered_mask[start:end] = b"\1" * (end - start)
    return spans


def _find_armoured_keys(text: str, classify: Classifier) -> Iterator[tuple]:
    for match in _ARMOUR.finditer(text):
        body = re.sub(_LINE_BREAK, "\n", match[2])
        cipher_header = _CIPHER_HEADER.search(body)
        encoded = (
            body[cipher_header.end() :]
            if cipher_header
            else _ARMOUR_HEADER_OR_CHECKSUM.sub("", body)
        )
        data = decode_base64("".join(encoded.split()))
        if cipher_header:
            # Without the passphrase, only block alignment can be checked. The IV length gives the block size.
            is_block_aligned = (
                len(data) >= 48 and len(data) % (len(cipher_header[1]) // 2) == 0
            )
            yield "encrypted_private_key" if is_block_aligned else None, *match.span()
        else:
            yield classify(data), *match.span()


def _find_json_web_keys(text: str) -> Iterator[tuple]:
    for match in _FLAT_JSON_OBJECT.finditer(text):
        if _KEY_TYPE in match[0] and is_private_web_key(match[0]):
            yield "json_web_key", *match.span()


def _find_signed_tokens(text: str) -> Iterator[tuple]:
    return (
        ("signed_token", *match.span())
        for match in _JWT.finditer(text)
        if is_signed_token(*match.groups())
    )


def _find_basic_auth_credentials(text: str) -> Iterator[tuple]:
    for match in _BASIC_AUTH.finditer(text):
        if len(match[1]) % 4 == 0 and _USER_AND_PASSWORD.fullmatch(
            decode_base64(match[1])
        ):
            yield "basic_login", *match.span(1)


def _find_hex_secrets(text: str, classify: Classifier) -> Iterator[tuple]:
    for match in _HEX.finditer(text):
        yield classify(bytes.fromhex(re.sub(r"[:\s]", "", match[0]))), *match.span()


def _find_base64_secrets(text: str, classify: Classifier) -> Iterator[tuple]:
    """Classify base64 lines as one line-wrapped value, with and without a short trailing line, then individually."""
    for match in _BASE64.finditer(text):
        start = match.start()
        for end in sorted({match.end(1), match.end()}, reverse=match[0].endswith("=")):
            yield classify(
                decode_base64(re.sub(_LINE_BREAK, "", text[start:end]))
            ), start, end
        if re.search(_LINE_BREAK, match[1]):
            for line in re.finditer(
                rf"(?:^|{_LINE_BREAK})({_BASE64_CHAR}+=*)", match[1]
            ):
                yield classify(decode_base64(line[1])), start + line.start(
                    1
                ), start + line.end(1)
