"""Deobfuscate contact details while tracking each character's offset in the source text.

A transducer rewrites matches of a pattern and logs its edits. Chaining transducers produces the
deobfuscated text, and the edit logs map any span of that text back to the source.
"""

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex

# Cyrillic and Greek letters that look like Latin ones, then look-alike dots and dashes.
HOMOGLYPHS = str.maketrans(
    "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。·•" "‐‒–—−",
    "acdehijopqswxyABCEHIJKMOPSTXY" "aikvopuABEZHIKMNOPTYX" "..." "-----",
)

# Latin letters that look like digits.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
REPEAT_COUNTS = {"double": 2, "triple": 3}

# The words for "@" and "." in the same languages.
AT_WORDS = "at|ät|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"

_DIGIT_WORDS = "|".join(WORD_TO_DIGIT)
# Any character other than ASCII and accented Latin letters.
_UNUSUAL_CHAR = "[^\x01-\x7fÀ-ɏ]"
_ENCODED_CHAR = r"&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&commat;|&period;|%40"

# RE2 pattern for text that contains no digit or @ but may contain an identifier after deobfuscation.
OBFUSCATION_PREFILTER = "|".join(
    [
        _UNUSUAL_CHAR,
        _ENCODED_CHAR,
        rf"(?i:[\[({{<_] ?(?:{AT_WORDS}|\.)|\b(?:{DOT_WORDS})\b|_(?:{DOT_WORDS})_)",
        rf"(?i:[._]\w+ (?:{AT_WORDS}) )| (?:{AT_WORDS.upper()}) ",
        rf"(?i:(?:{_DIGIT_WORDS})[ (),.-]+(?:{_DIGIT_WORDS}|{'|'.join(REPEAT_COUNTS)})\b)",
    ]
)


class Edit(NamedTuple):
    """A replacement's span in the output and the input span that it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Replaces each match of a pattern with a fixed string or the result of a callback."""

    def __init__(self, pattern: str, output: str | Callable[[regex.Match], str]):
        self._pattern = regex.compile(pattern)
        self._output = output if callable(output) else lambda _: output

    def run(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def rewrite(match: regex.Match) -> str:
            output = self._output(match)
            if output != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self._pattern.sub(rewrite, text), edits


def _fold_to_ascii(match: regex.Match) -> str:
    """Fold a character to its ASCII equivalent if it has one. Invisible format characters are removed."""
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    folded = unicodedata.normalize("NFKC", character).translate(HOMOGLYPHS)
    return folded if folded.isascii() else character


def _bracketed_pattern(words: str) -> str:
    return rf"(?i) ?[\[({{<] ?(?:{words}) ?[\])}}>] ?|_(?:{words})_"


_DIGIT_BEFORE = regex.compile(
    rf"(?i)(?<=(?:(\b(?:{_DIGIT_WORDS}))|[0-9+])[ (),.-]{{0,3}})"
)
_DIGIT_AFTER = regex.compile(
    rf"(?i)[ (),.-]{{0,3}}(?:((?:{_DIGIT_WORDS}|{'|'.join(REPEAT_COUNTS)})\b)|[0-9])"
)


def _replace_digit_word(match: regex.Match) -> str:
    """Convert a spelled-out digit only if it is part of a number, so the article in "un 4000" is left unchanged."""
    before = _DIGIT_BEFORE.match(match.string, match.start())
    after = _DIGIT_AFTER.match(match.string, match.end("name"))
    name = match["name"].casefold()
    has_adjacent_digit_word = before and before[1] or after and after[1]
    in_number = has_adjacent_digit_word or (
        before and after if name == "un" else before or after
    )
    if not in_number or name not in WORD_TO_DIGIT:
        return match[0]
    return WORD_TO_DIGIT[name] * REPEAT_COUNTS.get((match["times"] or "").casefold(), 1)


_DOMAIN_LABEL = r"[A-Za-z0-9-]{1,63}+"
_OBFUSCATED_DOT = rf"(?: (?:{DOT_WORDS}) |{_bracketed_pattern(DOT_WORDS + '|[.]').removeprefix('(?i)')})"
_REPEAT_WORDS = "|".join(REPEAT_COUNTS)

# Treat letters as digits in a group that also contains a real digit, or between two digit groups. In the
# latter case a single letter must be surrounded by dots or dashes, since the "o" in "4 o 5" is a word.
_LETTERS_AS_DIGITS = "|".join(
    [
        r"\b(?:[0-9]++[OoIl]|[OoIl]++[0-9])[0-9OoIl]*+\b",
        r"(?<=[0-9][ .-])[OoIl]{2,}+(?=[ .-][0-9])",
        r"(?<=[0-9][.-])[OoIl](?=[.-][0-9])",
    ]
)

# Match a space between two single characters in a spaced-out sequence that contains an @.
_EMAIL_CHAR = r"[\w.@+-]"
_LETTER_SPACING = rf" (?<=(?<!\S){_EMAIL_CHAR} )(?={_EMAIL_CHAR}(?!\w))(?:(?=(?:{_EMAIL_CHAR} ){{0,64}}?@ )|(?<= @ (?:{_EMAIL_CHAR} ){{0,64}}?))"

TRANSDUCERS = (
    Transducer(
        _ENCODED_CHAR,
        lambda match: "@" if match[0] == "%40" else html.unescape(match[0]),
    ),
    Transducer(_UNUSUAL_CHAR, _fold_to_ascii),
    Transducer(_LETTER_SPACING, ""),
    Transducer(_LETTERS_AS_DIGITS, lambda match: match[0].translate(DIGIT_HOMOGLYPHS)),
    Transducer(_bracketed_pattern(AT_WORDS + "|@") + r"|(?<=\w) @ (?=\w)", "@"),
    # A bare "at" is usually prose, as in "sold at example.com". Replace it only before a domain with an
    # obfuscated dot, or before a plain domain if it is uppercase or follows something like a username.
    Transducer(
        rf"(?i)(?<=\w) (?:{AT_WORDS}) (?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{_OBFUSCATED_DOT}\w)",
        "@",
    ),
    Transducer(
        rf" (?:{AT_WORDS.upper()}|(?:{AT_WORDS})(?<=(?:[0-9]|\w[._]\w{{1,64}}) \w+)) (?={_DOMAIN_LABEL}\.[A-Za-z0-9])",
        "@",
    ),
    Transducer(rf"(?i)(?<=\w){_OBFUSCATED_DOT}(?=\w)", "."),
    Transducer(
        rf"(?i)\b(?:(?P<times>{_REPEAT_WORDS}) )?(?P<name>{_DIGIT_WORDS})\b(?:(?:,? |-)(?=(?:{_DIGIT_WORDS}|{_REPEAT_WORDS})\b))?",
        _replace_digit_word,
    ),
    Transducer(r"(?i)(?:\bplus ?|\+ )(?=[0-9])", "+"),
)


class DeobfuscatedText:
    """Deobfuscated `text`, with the edit logs that map it back to its source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._logs = []
        for transducer in transducers:
            self.text, edits = transducer.run(self.text)
            self._logs.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced `text[start:end]`, which must not be empty."""
        for edits in reversed(self._logs):
            start = _map_to_input_span(edits, start)[0]
            end = _map_to_input_span(edits, end - 1)[1]
        return start, end


def _map_to_input_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `offset`."""
    index = bisect_right(edits, offset, key=lambda edit: edit.start) - 1
    if index < 0:
        return offset, offset + 1
    edit = edits[index]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    offset += edit.source_end - edit.end
    return offset, offset + 1
