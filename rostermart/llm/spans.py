"""Batch detection, formatting and redaction of labelled text spans.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from rostermart.llm.columns import null_to_empty, expand_struct
from rostermart.llm.runtime import prepare_workers

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "literal": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A detected range of text. `literal` is true if a pattern matched the original text without any decoding."""

    kind: str
    start: int
    end: int
    literal: bool


def add_spans(
    docs: DataFrame,
    text: str,
    output_col: str,
    find_spans: Callable[[str], list[Span]],
    prefilter: str,
) -> DataFrame:
    """Add an array column of the spans that `find_spans` returns for each text. Null text has no spans.

    `prefilter` is an RE2 pattern that must match somewhere in every text that has a span. Arrow evaluates
    it on whole batches in linear time, so non-matching texts are never converted to Python strings.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        spans_per_row = [()] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans_per_row[row_index] = find_spans(texts[row_index].as_py())
        return pa.array(spans_per_row, _SPANS_TYPE)

    return expand_struct(
        docs,
        struct(find_spans_udf(make_valid_utf8(null_to_empty(text))).alias(output_col)),
    )


def redact(docs: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans_per_row: pa.Array) -> pa.Array:
        return pa.array(
            map(_without, texts.to_pylist(), spans_per_row.to_pylist()), pa.string()
        )

    return expand_struct(
        docs, struct(redact_udf(make_valid_utf8(text), spans).alias(text))
    )


def listed(spans: Column) -> Column:
    """Format the spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _without(text: str | None, spans: Iterable[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
