"""Detect plain and obfuscated personally identifiable information (PII) in text.

The detectors run on the original text and again on its deobfuscated form. Matches in the latter
are mapped back, so every span uses offsets into the original text. No shuffle is required.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from rostermart.llm.deobfuscation import OBFUSCATION_PREFILTER, DeobfuscatedText
from rostermart.llm.spans import Span, add_spans


class Detector(NamedTuple):
    """Finds the leftmost non-overlapping matches of a pattern. Invalid matches are dropped, not rescanned."""

    pattern: regex.Pattern
    is_valid: Callable[[str], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span()
            for match in self.pattern.finditer(text)
            if self.is_valid(match[0])
        ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# The email and IP patterns only match from the start of a character run or the end of the previous match.
# This finds the same matches as trying every position, but avoids quadratic time on long runs.
DETECTORS = {
    "email": Detector(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": Detector(regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": Detector(regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"), _is_card_number),
    "phone": Detector(regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}


def scan_pii(docs: DataFrame, text: str = "text", output_col: str = "pii") -> DataFrame:
    """Add an array column of the PII spans in each text, in `DETECTORS` order and then by start offset.

    Spans found only after deobfuscation have `literal` set to false. Rows are scanned independently and
    none are dropped; null or empty text has no spans. Other columns are preserved, but an existing
    `output_col` is overwritten. Use `spans.redact` to redact the matches.
    """
    return add_spans(
        docs, text, output_col, find_pii, f"[0-9@]|{OBFUSCATION_PREFILTER}"
    )


def find_pii(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    deobfuscated = DeobfuscatedText(text)
    return [
        span
        for kind in DETECTORS
        for span in sorted(_find_spans_of_kind(kind, text, deobfuscated))
    ]


def _find_spans_of_kind(
    kind: str, text: str, deobfuscated: DeobfuscatedText
) -> Iterator[Span]:
    literal_spans = DETECTORS[kind].find(text)
    yield from (Span(kind, start, end, True) for start, end in literal_spans)
    if deobfuscated.text == text:
        return
    for match_span in DETECTORS[kind].find(deobfuscated.text):
        start, end = deobfuscated.source_span(*match_span)
        insert_index = bisect_right(literal_spans, start, key=lambda span: span[0])
        if not insert_index or literal_spans[insert_index - 1][1] < end:
            yield Span(kind, start, end, False)
