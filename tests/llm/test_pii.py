import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermart.llm.deobfuscation import DeobfuscatedText
from rostermart.llm.jobs import pii_findings
from rostermart.llm.pii import find_pii, scan_pii
from rostermart.llm.spans import redact
from tests.llm.support import column_values_by_id, documents
from tests.support import make_df, rows_of

# All addresses and numbers here are synthetic.
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(at)example.com"),
    ("email", "jane dot doe at mail dot example dot com"),
    ("email", "jane AT example.com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane&#64;example[.]com"),
    ("email", "jane arroba example punto com"),
    ("email", "jаnе＠ex\u200bample．com"),
    ("email", "j a n e @ e x a m p l e . c o m"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "l92.O.2.1O"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "１９２．０．２．１７"),
    ("card", "four one one one 1111 1111 double one double one"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("card", "41I1 llll 1111 111l"),
    ("phone", "+1 2O2 555 О143"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+1 (two oh two) five-five-five 0143"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins null null"),
]
NON_PII_TEXTS = [
    "We meet at noon at example.com, which is the point of it all.",
    "One or two of the three, plus four more.",
    "Cuesta +12 345 678 o 9 euros, and in 10.2.3.I saw a b c @ 5 a piece.",
    "Il a lu un 4111111111111113 pages.",
    "Привет, как дела? Version 1.2.3 costs 300.1.2.4 or +12 34.",
]


def find_pattern_matches(text: str) -> list[tuple]:
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        values = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            13 <= len(values) <= 19
            and sum(value - 9 * (value > 9) for value in values) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_obfuscated_pii_spans_map_to_source_offsets(spark):
    texts = [
        f"😀 ﬁnd {obfuscated}; thanks" for _, obfuscated in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    actual = [
        [tuple(span.values()) for span in spans]
        for spans in column_values_by_id(scan_pii(documents(spark, texts)), "pii")
    ]
    assert actual == [
        [(kind, 6, 6 + len(obfuscated), False)] for kind, obfuscated in OBFUSCATED_PII
    ] + [[]] * len(NON_PII_TEXTS)


def test_literal_match_is_kept_alongside_overlapping_obfuscated_match():
    assert find_pii("jаne@example.com") == [
        ("email", 0, 16, False),
        ("email", 2, 16, True),
    ]
    assert find_pii("ﬁ jane@example.com") == [("email", 2, 18, True)]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (", "a@b.c", "1.2", "255", "256", "007", "4111", "1111", "+1"]
        ),
        max_size=30,
    )
)
def test_literal_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_pii(text) if span.literal
    ] == find_pattern_matches(text)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "#",
                " ",
                "x",
                "[at]",
                " dot ",
                "ﬁ",
                "\u200b",
                "five ",
                "double ",
                "&#64;",
                "７",
            ]
        )
    )
)
def test_unchanged_characters_map_to_source_offsets(parts):
    source = "".join(parts)
    deobfuscated = DeobfuscatedText(source)
    source_spans = [
        deobfuscated.source_span(*match.span())
        for match in re.finditer("x", deobfuscated.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("x", source)]


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "999.", "+1 ", "x at ", "[", "a_", "l", "1 ll "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_pii(unit * (500_000 // len(unit)) + " @") == []


def test_pii_findings_lists_matches_for_every_document(spark, corpus_dir, corpus):
    def build_expected_row(doc):
        spans = find_pattern_matches(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert rows_of(pii_findings(spark, corpus_dir)) == sorted(
        map(build_expected_row, corpus)
    )


def test_scan_and_redact_handle_null_empty_and_duplicate_rows(spark):
    pii_text = "Ask jane [at] example [dot] com or +1 202 555 0143."
    docs_df = make_df(
        spark,
        "doc_id long, text string, pii int",
        [(None, None, 1), (1, "", 1), (2, pii_text, 1), (2, pii_text, 1)],
    )
    redacted_rows = rows_of(redact(scan_pii(docs_df), "pii"), "doc_id", "text")
    assert redacted_rows == [
        (None, None),
        (1, ""),
        (2, "Ask [EMAIL] or [PHONE]."),
        (2, "Ask [EMAIL] or [PHONE]."),
    ]
    assert scan_pii(docs_df.limit(0)).isEmpty()
