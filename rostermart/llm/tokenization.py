"""Byte-level BPE tokenization for DataFrames: encoding, decoding, and incremental re-encoding after edits.

All operations are row-wise transformations with no shuffle. No rows are dropped, and duplicate rows
produce identical results. Input columns are preserved unless an output column has the same name.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from rostermart.llm.arrays import pack_list_array, unpack_list_array
from rostermart.llm.columns import null_to_empty, expand_struct
from rostermart.llm.runtime import prepare_workers
from rostermart.llm.vocabulary import Vocabulary, pretokenize
from rostermart.sources.folders import Folder

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# No pretokenized piece spans the start of a whitespace run, so each side can be encoded independently.
_SPLIT_BOUNDARY = r"(?<=\S)(?=\s)"
_NEXT_SEAM = regex.compile(_SPLIT_BOUNDARY)
_PREVIOUS_SEAM = regex.compile(_SPLIT_BOUNDARY, regex.REVERSE)


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary, whose size depends on the rank file and not the corpus."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        prepare_workers(spark)
        self.vocabulary = vocabulary
        self.shared = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        filename: str = DEFAULT_RANKS,
        folder: str | None = None,
    ) -> "Tokenizer":
        """Load a rank file from a Spark-accessible folder, which defaults to `TOKENIZER_DIR`."""
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls(spark, _parse_vocabulary(Folder(spark, folder).read_text(filename)))

    def ids_of(self, text_col: Column | str) -> Column:
        """Encode text as token ids. Null gives an empty array, and special tokens are treated as plain text."""
        broadcast_vocab = self.shared

        @arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            return pack_list_array(
                [broadcast_vocab.value.encode(text) for text in texts.to_pylist()],
                np.int32,
            )

        return encode_batch(make_valid_utf8(null_to_empty(text_col)))

    def bytes_of(self, ids_col: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id gives null."""
        broadcast_vocab = self.shared

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _decode_ids(broadcast_vocab.value, ids)
                    for ids in unpack_list_array(id_lists)
                ],
                pa.binary(),
            )

        return decode_batch(ids_col)

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `token_ids` column. Null text is treated as empty."""
        return expand_struct(df, struct(self.ids_of(text_col).alias("token_ids")))

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a binary `decoded` column, which is valid UTF-8 if the ids encode a complete text."""
        return expand_struct(df, struct(self.bytes_of(ids_col).alias("decoded")))

    def encode_verified(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Like `encode`, but also decode on the same worker and set `round_trips` if the text matches."""
        broadcast_vocab = self.shared

        @arrow_udf("struct<token_ids: array<int>, round_trips: boolean>")
        def encode_and_verify(texts: pa.Array) -> pa.Array:
            vocabulary, texts = broadcast_vocab.value, texts.to_pylist()
            id_lists = [vocabulary.encode(text) for text in texts]
            matches = pa.array(
                [
                    _decode_ids(vocabulary, ids) == text.encode()
                    for ids, text in zip(id_lists, texts)
                ],
                pa.bool_(),
            )
            return pa.StructArray.from_arrays(
                [pack_list_array(id_lists, np.int32), matches],
                ["token_ids", "round_trips"],
            )

        return expand_struct(
            df, encode_and_verify(make_valid_utf8(null_to_empty(text_col)))
        )

    def encode_editable(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Like `encode`, but also store each byte prefix's last token in `last_tokens` for `append` and `edit`."""
        empty_table = array().cast("array<int>")
        return self._spliced(
            df, text_col, lit(""), empty_table, lit(0), lit(0), col(text_col)
        )

    def append(
        self, encoded_df: DataFrame, suffix: Column, text_col: str = "text"
    ) -> DataFrame:
        """Append text to rows from `encode_editable`. The result matches a full re-encode."""
        return self.edit(
            encoded_df, length(text_col), length(text_col), suffix, text_col
        )

    def edit(
        self,
        encoded_df: DataFrame,
        start: Column,
        end: Column,
        replacement: Column,
        text_col: str = "text",
    ) -> DataFrame:
        """Replace code points `[start, end)` in rows from `encode_editable`, re-encoding only the affected words.

        Updates the text, `last_tokens` and `token_ids`. Offsets are zero-based and clamped to the text.
        When null, `start` defaults to the end of the text, `end` to `start`, and `replacement` to empty.
        """
        return self._spliced(
            encoded_df,
            text_col,
            col(text_col),
            col("last_tokens"),
            start,
            end,
            replacement,
        )

    def _spliced(
        self,
        df: DataFrame,
        text_col: str,
        old_text: Column,
        table: Column,
        start: Column,
        end: Column,
        replacement: Column,
    ) -> DataFrame:
        broadcast_vocab = self.shared

        @arrow_udf(
            f"struct<`{text_col}`: string, last_tokens: array<int>, token_ids: array<int>>"
        )
        def edit_batch(tables: pa.Array, *edit_args: pa.Array) -> pa.Array:
            vocabulary = broadcast_vocab.value
            results = [
                _apply_edit(vocabulary, *row)
                for row in zip(
                    unpack_list_array(tables), *(arg.to_pylist() for arg in edit_args)
                )
            ]
            columns = [
                pa.array([text for text, _ in results], pa.string()),
                pack_list_array([last_tokens for _, last_tokens in results], np.int32),
                pack_list_array(
                    [
                        vocabulary.ids_from(last_tokens.tolist())
                        for _, last_tokens in results
                    ],
                    np.int32,
                ),
            ]
            return pa.StructArray.from_arrays(
                columns, [text_col, "last_tokens", "token_ids"]
            )

        old_text, replacement = (
            make_valid_utf8(null_to_empty(column)) for column in (old_text, replacement)
        )
        start = greatest(least(start, length(old_text)), lit(0))
        end = least(greatest(end, start), length(old_text))
        return expand_struct(df, edit_batch(table, old_text, start, end, replacement))


@lru_cache(maxsize=2)
def _parse_vocabulary(rank_file: str) -> Vocabulary:
    return Vocabulary.from_ranks(rank_file.splitlines())


def _decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> bytes | None:
    all_known = ((ids >= 0) & (ids < len(vocabulary.tokens))).all()
    return (
        vocabulary.decode(ids.astype(np.int32, copy=False).tolist())
        if all_known
        else None
    )


def _apply_edit(
    vocabulary: Vocabulary,
    table: np.ndarray,
    text: str,
    start: int,
    end: int,
    replacement: str,
) -> tuple[str, np.ndarray]:
    """Return the edited text and its last-token table, recomputed only from the edit to the next split boundary."""
    edited_text = text[:start] + replacement + text[end:]
    if len(table) != len(text.encode()):
        return _apply_edit(vocabulary, table[:0], "", 0, 0, edited_text)
    prev_boundary = _PREVIOUS_SEAM.search(text, 0, start)
    next_boundary = _NEXT_SEAM.search(text, end + 1)
    left = prev_boundary.start() if prev_boundary else 0
    right = next_boundary.start() if next_boundary else len(text)
    byte_pos, edit_start_byte, suffix_start_byte = (
        len(text[:offset].encode()) for offset in (left, start, right)
    )

    old_bounds = byte_pos + np.cumsum(
        [0, *(len(piece.encode()) for piece in pretokenize(text[left:right]))]
    )
    old_end_by_start = dict(zip(old_bounds.tolist(), old_bounds[1:].tolist()))
    segments = [table[:byte_pos]]
    for piece in map(
        str.encode, pretokenize(text[left:start] + replacement + text[end:right])
    ):
        # If a piece starts at the same offset as an old one, reuse the entries for their common prefix.
        reuse_end = min(
            old_end_by_start.get(byte_pos, byte_pos),
            edit_start_byte,
            byte_pos + len(piece),
        )
        segments.append(
            vocabulary.last_tokens(piece, table[byte_pos:reuse_end].tolist())
        )
        byte_pos += len(piece)
    return edited_text, np.concatenate(
        [*segments, table[suffix_start_byte:]], dtype=np.int32, casting="unsafe"
    )
