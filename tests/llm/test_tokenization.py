import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rostermart.llm.jobs import token_round_trip
from rostermart.llm.vocabulary import Vocabulary
from tests.llm.support import column_values_by_id
from tests.support import executed_plan, make_df, rows_of

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FRAGMENTS = [
    *"aab  \n\t'slé日😀1.=",
    "the",
    " ing",
    "'ll",
    "<|endoftext|>",
    "\x1c",
    "\xa0",
    "\x00",
]


def build_reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = Vocabulary.from_ranks(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text().splitlines()
    )
    return vocabulary, build_reference_encoder(vocabulary)


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_encoding_matches_reference_bpe_and_round_trips(encoders, text):
    vocabulary, reference_encode = encoders
    token_ids = vocabulary.encode(text).tolist()
    assert token_ids == reference_encode(text)
    assert vocabulary.decode(token_ids) == text.encode()


def test_repeated_characters_merge_leftmost_pair_first(encoders):
    vocabulary, reference_encode = encoders
    for text in (
        character * count for character in "a=. \n0" for count in (*range(1, 70), 5000)
    ):
        assert vocabulary.encode(text).tolist() == reference_encode(text)


def test_last_token_table_encodes_every_prefix_and_extends_incrementally(encoders):
    vocabulary, reference_encode = encoders
    word = "antidisestablishmentarianismthenandthere"
    table = vocabulary.last_tokens(word.encode())
    for end in range(len(word)):
        assert vocabulary.ids_from(table[:end]) == reference_encode(word[:end])
        assert vocabulary.last_tokens(word.encode(), known=table[:end]) == table


def test_rejects_token_not_produced_by_any_merge():
    with pytest.raises(ValueError, match="No merge"):
        Vocabulary([*(bytes([byte]) for byte in range(256)), b"abc"])


def test_incremental_edits_and_appends_match_full_reencoding(spark, tokenizer):
    rng = random.Random(8)

    def generate_text(fragment_limit):
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    rows = [
        (
            doc_id,
            generate_text(30),
            *sorted(rng.choices(range(40), k=2)),
            generate_text(4),
            generate_text(4),
        )
        for doc_id in range(3000)
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, start int, end int, insert string, more string",
        rows,
    )
    edited_df = tokenizer.edit(
        tokenizer.encode_editable(docs_df), col("start"), col("end"), col("insert")
    )
    reference_encode = build_reference_encoder(tokenizer.vocabulary)
    expected_texts = [
        text[:start] + replacement + text[end:] + suffix
        for _, text, start, end, replacement, suffix in rows
    ]
    actual = rows_of(
        tokenizer.append(edited_df, col("more")), "doc_id", "text", "token_ids"
    )
    assert actual == [
        (doc_id, text, reference_encode(text))
        for doc_id, text in enumerate(expected_texts)
    ]


def test_round_trip_job_matches_reference_encoder(spark, tokenizer, corpus_dir, corpus):
    reference_encode = build_reference_encoder(tokenizer.vocabulary)

    def build_expected_row(doc):
        token_ids = reference_encode(doc["text"])
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc["doc_id"],
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    digests_df = token_round_trip(spark, corpus_dir)
    assert rows_of(digests_df) == sorted(map(build_expected_row, corpus))
    assert executed_plan(digests_df).count("ArrowEvalPython") == 1


def test_tokenizer_handles_edge_case_rows(spark, tokenizer):
    texts = [None, "", "same", "same", "x" * 300_000]
    docs_df = make_df(
        spark,
        "doc_id long, text string, token_ids int",
        [(doc_id, text, 0) for doc_id, text in enumerate(texts)],
    )
    assert column_values_by_id(
        tokenizer.decode(tokenizer.encode(docs_df)), "decoded"
    ) == [(text or "").encode() for text in texts]
    assert tokenizer.encode(docs_df.limit(0)).isEmpty()
    token_ids_df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([None, [64], [64, None], [-1], [50256]]),
    )
    assert column_values_by_id(
        tokenizer.decode(token_ids_df.coalesce(1)), "decoded"
    ) == [b"", b"a", None, None, None]
