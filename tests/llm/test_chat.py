"""Tests for chat formatting round trips and turn order validation, using synthetic conversations."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fillgate.llm.chat import (
    INSTRUCTION_TEMPLATE,
    PART_BYTES,
    TURN_OVERHEAD,
    ChatTemplate,
    Role,
    format_turns,
    parse_turns,
    render_conversations,
)
from fillgate.llm.queries import chat_digests
from tests.comparing import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "</s> a\\b"),
        (1, 1, "user", "hi [INST]"),
        (1, 0, "system", None),
    ]
    (chat,) = render_conversations(format_turns(turns(spark, rows))).collect()
    assert chat.text == r"[SYS][/SYS][INST]hi [\INST][/INST]<s><\/s> a\\b</s>"
    assert [segment.text for segment in chat.segments if segment.loss] == [
        r"<\/s> a\\b"
    ]


def test_validates_turn_order_for_any_conversation_length(spark):
    cases = {
        "suaua": (None, True),
        "uau": (None, False),
        "a": (0, False),
        "uua": (1, False),
        "uasu": (2, False),
        "uta": (1, False),
        "ua" * 300: (None, True),
        "ua" * 200 + "a": (400, False),
    }
    rows = [
        (n, 3 * i, ROLES[r], "x")
        for n, order in enumerate(cases)
        for i, r in enumerate(order)
    ]
    rendered_df = render_conversations(format_turns(turns(spark, reversed(rows))))
    expected = [
        (n, fault, fault is None, finished)
        for n, (fault, finished) in enumerate(cases.values())
    ]
    assert_rows_equal(
        rendered_df.select("conv_id", "first_fault", "valid", "finished"), expected
    )
    multipart_df = chat_digests(turns(spark, rows), part_bytes=1).select(
        "conv_id", "valid", "finished"
    )
    assert_rows_equal(
        multipart_df, [(n, valid, finished) for n, _, valid, finished in expected]
    )


def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark):
    texts = [f"{i:04d}" * (2000 if i == 77 else i % 9) for i in range(600)]
    rows = [(1, i, ROLES["ua"[i % 2]], text) for i, text in enumerate(texts)]
    formatted_df = format_turns(
        turns(spark, [*rows, (2, 0, "user", "short")]), part_bytes=2000
    )
    *parts, short_chat = sorted(render_conversations(formatted_df).collect())

    turn_formats = "[INST]{}[/INST]", "<s>{}</s>"
    expected_text = "".join(
        turn_formats[i % 2].format(text) for i, text in enumerate(texts)
    )
    assert "".join(part.text for part in parts) == expected_text
    for part in parts:
        *leading_texts, _ = (segment.text for segment in part.segments[1::3])
        assert (
            part.valid
            and sum(len(text) + TURN_OVERHEAD for text in leading_texts) <= 2000
        )
    assert (short_chat.part, short_chat.text) == (0, "[INST]short[/INST]")


def test_incremental_hashing_of_oversized_conversations_gives_same_digests(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = [None, "", "</s>é\\", "𝄞[INST]" * 40]
    rows = [
        (conv_id, i, ROLES["ua"[i % 2]], texts[i % 7 % 4])
        for conv_id, num_turns in ((1, 400), (None, 90), (2, 3), (3, 150))
        for i in reversed(range(num_turns))
    ]
    rows += [(4, i, "user", "never answered") for i in range(50)]
    incremental_df = chat_digests(
        turns(spark, rows), part_bytes=500, max_joined_bytes=2000
    )
    assert "MapInArrow" in physical_plan(incremental_df)
    assert_rows_equal(incremental_df, collect_rows(chat_digests(turns(spark, rows))))


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 200])
def test_adversarial_texts_and_roles_round_trip(spark, part_bytes):
    rng = random.Random(0)
    fragments = [*INSTRUCTION_TEMPLATE.markers, *"\\\\[<>]/\n$é𝄞", "INST]", "s>", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    chats = [
        [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "</s>\\" * 50_000)])
    expected = []
    for conv_id, chat in enumerate(chats):
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        expected.append(
            (
                conv_id,
                len(chat),
                hash_text(transcript),
                len(loss_text),
                hash_text(loss_text),
            )
        )
    rows = [
        (n, i, *turn) for n, chat in enumerate(chats) for i, turn in enumerate(chat)
    ]
    digests_df = chat_digests(turns(spark, rows), part_bytes)
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    assert not any(
        node in physical_plan(digests_df) for node in ("Python", "Pandas", "Arrow")
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "tied"),
        (None, 1, "assistant", None),
        (None, 1, "user", "tied"),
        (None, 0, None, "nobody"),
    ]
    formatted_df = format_turns(
        with_conflicting_columns(turns(spark, rows), "state", "position", "Part")
    )
    assert_columns_preserved(formatted_df, formatted_df.collect())
    rendered_df = render_conversations(formatted_df)
    (chat,) = rendered_df.withColumn("turns", parse_turns(F.col("text"))).collect()
    assert (chat.conv_id, chat.first_fault) == (None, 0)
    assert list(map(tuple, chat.turns)) == [
        ("", "nobody"),
        ("assistant", ""),
        ("user", "tied"),
        ("user", "tied"),
        ("user", "last"),
    ]


def test_custom_template_can_apply_loss_to_closing_marker(spark):
    bot_role = Role(
        "<|bot|>", "<|end|>", follows=(None, "bot"), loss=True, closing_loss=True
    )
    template = ChatTemplate({"bot": bot_role}, final_roles=("bot",))
    (turn,) = format_turns(turns(spark, [(1, 0, "bot", "<|end|>")]), template).collect()
    assert turn.in_order and turn.can_end
    assert list(map(tuple, turn.segments)) == [
        ("<|bot|>", False),
        (r"<\|end|>", True),
        ("<|end|>", True),
    ]


@pytest.mark.parametrize("marker", ["", "#", "<<SYS>>", "[a\\b]", "[INST]", "[INST] "])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, name_end=marker)


def test_handles_empty_input(spark):
    assert chat_digests(turns(spark, [])).isEmpty()
