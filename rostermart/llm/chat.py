"""Encode conversations as token sequences with loss masks, and decode them back into turns.

Each turn is formatted as `<|im_start|>` role, newline, text `<|im_end|>` newline. Role and text are
encoded separately and special tokens are inserted as reserved ids, so no token crosses a loss mask
boundary and input text cannot inject a special token. Control strings in the text are also escaped,
which keeps the decoded form unambiguous.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rostermart.llm.arrays import unpack_list_array
from rostermart.llm.columns import null_to_empty, expand_struct
from rostermart.llm.runtime import stored
from rostermart.llm.tokenization import Tokenizer
from rostermart.llm.vocabulary import Vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Prefix sums are computed within blocks of this many turn numbers and then across blocks, so that no
# single task has to sort an entire conversation.
TURNS_PER_BLOCK = 1024

_TURNS = pa.list_(
    pa.struct(dict.fromkeys(("role", "text", "loss_text", "formatted"), pa.string()))
)


class ReservedIds(NamedTuple):
    """Special token ids for turn start and end. They follow the vocabulary and one id reserved for end-of-text."""

    start: int
    end: int

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "ReservedIds":
        return cls(len(vocabulary.tokens) + 1, len(vocabulary.tokens) + 2)


def escape(text: Column) -> Column:
    r"""Escape control strings by inserting a backslash: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def format_chats(
    turns: DataFrame,
    tokenizer: Tokenizer,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
    part_tokens: int = 32768,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into training sequences.

    Returns `conv_id`, `part`, `n_turns`, `input_ids` and a `loss_mask` that is 1 on the text of
    `loss_roles`, and on their end tokens if `loss_on_turn_end` is set. Conversations are split at turn
    boundaries: a turn starting at token offset n goes to part n // `part_tokens`. Nothing is truncated.

    Turns are ordered by number, nulls last, then by role and text; duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    reserved = ReservedIds.of(tokenizer.vocabulary)
    suffix_ids = [reserved.end, *tokenizer.vocabulary.encode("\n").tolist()]
    segments = turns.select(
        "conv_id",
        "turn",
        floor(col("turn") / TURNS_PER_BLOCK).alias("block"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        tokenizer.ids_of(concat(url_encode(null_to_empty("role")), lit("\n"))).alias(
            "header"
        ),
        tokenizer.ids_of(escape(col("text"))).alias("content"),
    )
    encoded = segments.withColumns(
        {
            "ids": concat(
                array(lit(reserved.start)), "header", "content", lit(suffix_ids)
            ),
            "lead": size("header") + 1,
            "loss": when(
                col("role").isin(*loss_roles), size("content") + int(loss_on_turn_end)
            ).otherwise(0),
        }
    )
    with_offsets = _add_turn_offsets(
        stored(
            encoded.withColumn("length", size("ids")).drop("header", "content"), "turns"
        )
    )

    loss_start = col("start") + col("lead")
    turn = struct(
        "start",
        loss_start.alias("loss_start"),
        (loss_start + col("loss")).alias("loss_end"),
        "ids",
    )
    parts = with_offsets.groupBy(
        "conv_id", expr(f"start div {part_tokens}").alias("part")
    )
    return parts.agg(sort_array(collect_list(turn)).alias("turns")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        flatten(col("turns.ids")).alias("input_ids"),
        flatten(transform("turns", _build_loss_mask)).alias("loss_mask"),
    )


def decode_chats(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `turns` column, decoded using only each sequence's `input_ids` and `loss_mask`.

    Each turn contains its `role`, `text` and `loss_text` (the text where the mask is 1), all
    unescaped, and the `formatted` text that a model sees.
    """
    broadcast_vocab = tokenizer.shared

    @arrow_udf(from_arrow_type(_TURNS))
    def decode_udf(ids: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_decode_turns(broadcast_vocab.value, *row))
                for row in zip(unpack_list_array(ids), unpack_list_array(masks))
            ],
            _TURNS,
        )

    return expand_struct(
        sequences, struct(decode_udf("input_ids", "loss_mask").alias("turns"))
    )


def _add_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's starting token offset within its conversation."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("length").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("length")

    blocks = turns.groupBy("conv_id", "block").agg(F.sum("length").alias("length"))
    blocks = blocks.select(
        struct("conv_id", "block").alias("place"),
        exclusive_prefix_sum(
            Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
        ).alias("block_start"),
    )
    block_window = Window.partitionBy("place").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    joined = turns.withColumn("place", struct("conv_id", "block")).join(
        blocks.hint("shuffle_hash"), "place"
    )
    return joined.withColumn(
        "start", col("block_start") + exclusive_prefix_sum(block_window)
    )


def _build_loss_mask(turn: Column) -> Column:
    positions = sequence(turn["start"], turn["start"] + size(turn["ids"]) - 1)
    return transform(
        positions,
        lambda pos: ((pos >= turn["loss_start"]) & (pos < turn["loss_end"])).cast(
            "tinyint"
        ),
    )


def _decode_turns(
    vocabulary: Vocabulary, ids: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[str, str, str, str]]:
    def decode_text(tokens: np.ndarray) -> str:
        return vocabulary.decode(
            tokens[tokens < len(vocabulary.tokens)].tolist()
        ).decode()

    reserved = ReservedIds.of(vocabulary)
    starts = np.flatnonzero(ids == reserved.start)
    ends = np.flatnonzero(ids == reserved.end)
    for start, end, next_start in zip(starts, ends, [*starts[1:], len(ids)]):
        body = decode_text(ids[start:end])
        role, _, text = body.partition("\n")
        loss_text = decode_text(ids[start:next_start][mask[start:next_start] == 1])
        formatted = TURN_START + body + TURN_END + decode_text(ids[end:next_start])
        yield unquote_plus(role), unescape(text), unescape(loss_text), formatted
