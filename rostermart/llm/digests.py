"""Checksums of tokenized output for cheaply comparing two runs or implementations."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from rostermart.llm.arrays import unpack_list_array
from rostermart.llm.chat import decode_chats
from rostermart.llm.tokenization import Tokenizer

_TOKEN_DIGEST_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)
_CHAT_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def token_digests(ids: Column, tokenizer: Tokenizer) -> Column:
    """Return a struct of `n_tokens` and the hex digests of the ids (as little-endian uint32) and their decoded bytes.

    When applied directly to `Tokenizer.ids_of`, this runs in the same Python worker and the ids never reach the JVM.
    """
    broadcast_vocab = tokenizer.shared

    @arrow_udf(from_arrow_type(_TOKEN_DIGEST_TYPE))
    def digest_udf(id_lists: pa.Array) -> pa.Array:
        def digest_row(row: np.ndarray) -> tuple[int, str, str]:
            decoded = broadcast_vocab.value.decode(row.tolist())
            return (
                len(row),
                sha256(row.astype("<u4")).hexdigest(),
                sha256(decoded).hexdigest(),
            )

        return pa.array(
            map(digest_row, unpack_list_array(id_lists)), _TOKEN_DIGEST_TYPE
        )

    return digest_udf(ids)


def chat_digests(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode formatted conversations and return one row of counts and checksums per conversation.

    `turns_sha256` covers role, newline, text, newline of every turn; `loss_chars` and `loss_sha256`
    cover the text where the loss mask is 1. Partial digests can't be merged, so the parts of a
    conversation are streamed in order through a single task, one batch at a time.
    """
    schema = StructType(
        [sequences.schema["conv_id"], *StructType.fromDDL(_CHAT_DIGEST_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_digest_conversation(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    parts = decode_chats(sequences, tokenizer).select("conv_id", "part", "turns")
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, schema)
    )


def _digest_conversation(parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            n_turns += 1
            loss_chars += len(turn["loss_text"])
            formatted_chars += len(turn["formatted"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
