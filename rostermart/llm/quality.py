"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is required and
no Python runs on the executors. A text of n words takes O(n log n) time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rostermart.llm.columns import (
    has_word,
    let,
    null_to_empty,
    expand_struct,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not or
    der die und den von zu das mit sich im für des ist auf nicht dem ein eine als
    de la le et les en un du une que pour est qui dans par au sur pas avec
    el y los se del las por con no una su para es al lo
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Requires a text's `signal`, or its ratio to the signal `per`, to lie within the given bounds.

    Bounds are inclusive and compared exactly. A ratio is only checked once `per` reaches `min_per`,
    since ratios over a few words or lines are unreliable.
    """

    name: str
    signal: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    min_per: int = 1

    def is_broken(self, signals: Column) -> Column:
        value = signals[self.signal]
        base = signals[self.per] if self.per else lit(1)
        is_violated = lit(False)
        for bound, sign in ((self.at_least, -1), (self.at_most, 1)):
            if bound is not None:
                numerator, denominator = (
                    Fraction(bound).limit_denominator().as_integer_ratio()
                )
                is_violated |= (value * denominator - base * numerator) * sign > 0
        return is_violated & (base >= self.min_per)


# Rules that apply to all text, regardless of language or genre.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule(
        "few_letters", "n_non_letters", per="word_chars", at_most=0.4, min_per=200
    ),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.03, min_per=50
    ),
    QualityRule("stutter", "n_echo_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, min_per=3
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, min_per=4
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the `text_signals` columns, the names of the `failed_rules`, and a `kept` flag set when all rules pass.

    Rows are evaluated independently, so duplicates get identical results and no row is dropped. Null
    text is treated as empty. Other columns are preserved unless an output column has the same name.
    """

    def evaluate_rules(signals: Column) -> Column:
        failed = array(
            *(when(rule.is_broken(signals), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            *(signals[name].alias(name) for name in SIGNALS),
            array_compact(failed).alias("failed_rules")
        )

    evaluated = expand_struct(
        docs, let(text_signals(col(text), stop_words), evaluate_rules)
    )
    return evaluated.withColumn("kept", size("failed_rules") == 0)


# The signals available to rules, and what each one counts.
SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "markup and shell characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a five-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_stop_words": "stop words, in any usual case and without closing punctuation",
    "n_echo_words": "words equal to the word before",
    "n_capitals": "upper-case letters",
    "n_non_letters": "code points in words that are neither letters nor accents",
}


def text_signals(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts listed in `SIGNALS`; all are 0 for null or blank text."""
    text = null_to_empty(text)
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_signals(words: Column, lines: Column) -> Column:
        non_letters = regexp_extract_all(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]+"), 0)
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_windows(words), _words_in_repeated_windows),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
            "n_stop_words": size(
                F.filter(
                    words,
                    lambda word: rtrim(word, lit(".,;:!?")).isin(stop_word_variants),
                )
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": length(array_join(non_letters, "")),
        }
        return struct(*(signals[name].cast("long").alias(name) for name in SIGNALS))

    lines = F.filter(split(text, "\n"), has_word)
    return let(
        split_words(text),
        lambda words: let(
            lines, lambda bound_lines: compute_signals(words, bound_lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count words in duplicate n-grams, found by sorting. Most texts have none, so a hash-based check runs first."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
    )
