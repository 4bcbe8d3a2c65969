import random
from hashlib import sha256

from rostermart.llm.chat import (
    TURN_END,
    TURN_START,
    ReservedIds,
    format_chats,
    decode_chats,
)
from rostermart.llm.digests import chat_digests
from tests.support import make_df, rows_of

# All conversations in this module are synthetic.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_inserts_special_tokens_and_sets_loss_mask_on_assistant_response(
    spark, tokenizer
):
    def encode(text):
        return tokenizer.vocabulary.encode(text).tolist()

    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "\nHello there"), (1, 0, "user", "Hi")]
    )
    start_id, end_id = ReservedIds.of(tokenizer.vocabulary)
    prompt_ids = [
        start_id,
        *encode("user\n"),
        *encode("Hi"),
        end_id,
        *encode("\n"),
        start_id,
        *encode("assistant\n"),
    ]
    response_ids = encode("\nHello there")
    mask = [0] * len(prompt_ids) + [1] * len(response_ids)
    assert rows_of(format_chats(turns_df, tokenizer)) == [
        (1, 0, 2, [*prompt_ids, *response_ids, end_id, *encode("\n")], [*mask, 0, 0])
    ]
    assert rows_of(
        format_chats(turns_df, tokenizer, loss_on_turn_end=True), "loss_mask"
    ) == [([*mask, 1, 0],)]


def test_text_and_role_cannot_inject_turn_delimiters(spark, tokenizer):
    rng = random.Random(3)

    def make_adversarial_text():
        return "".join(
            rng.choices(
                [TURN_START, TURN_END, *"<|\\\n +%é😀", "assistant"], k=rng.randrange(8)
            )
        )

    rows = [
        (
            0,
            turn,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(500)
    ]
    [(turns,)] = (
        decode_chats(
            format_chats(make_df(spark, TURN_SCHEMA, rows), tokenizer), tokenizer
        )
        .select("turns")
        .collect()
    )
    assert [turn[:3] for turn in turns] == [
        (role, text, text * (role == "assistant")) for _, _, role, text in rows
    ]
    formatted = "".join(turn.formatted for turn in turns)
    assert formatted.count(TURN_START) == formatted.count(TURN_END) == len(rows)


def test_long_conversation_is_split_into_parts_and_round_trips(
    spark, tokenizer, without_broadcast
):
    rows = [
        (7, turn - 50, ("user", "assistant")[turn % 2], f"message {turn}")
        for turn in range(5000)
    ]
    sequences_df = format_chats(
        make_df(spark, TURN_SCHEMA, rows[::-1]), tokenizer, part_tokens=500
    )
    assert max(len(ids) for ids, in rows_of(sequences_df, "input_ids")) < 520
    full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assistant_text = "".join(text for _, _, _, text in rows[1::2])
    formatted_chars = len(full_text) + 5000 * len(TURN_START + TURN_END)
    digests = [
        sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
    ]
    expected = (7, 5000, digests[0], len(assistant_text), digests[1], formatted_chars)
    assert rows_of(chat_digests(sequences_df, tokenizer)) == [expected]


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    rows += [(None, 1, None, None), (1, 0, "assistant", "long " * 100_000)]
    turns_df = make_df(
        spark, f"{TURN_SCHEMA}, start int, part int", [(*row, 5, 5) for row in rows]
    )
    decoded_rows = (
        decode_chats(format_chats(turns_df, tokenizer), tokenizer)
        .select("conv_id", "part", "turns")
        .collect()
    )
    assert {
        (row.conv_id, row.part): [turn[:2] for turn in row.turns]
        for row in decoded_rows
    } == {
        (None, 0): [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "last"),
        ],
        (1, 0): [("assistant", "long " * 100_000)],
    }
    assert chat_digests(format_chats(turns_df.limit(0), tokenizer), tokenizer).isEmpty()
