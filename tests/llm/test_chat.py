"""Tests for chat formatting. All chat turns in this file are synthetic."""

import random

from pairstats.llm.chat import ChatTemplate, format_chats
from tests.llm.samples import LONG_TEXT, add_conflicting_columns
from tests.support.frames import assert_same_rows, largest_task_share, rows

PLAIN_TEMPLATE = ChatTemplate(begin="<b>", end="<e>")


def make_chat_log_df(spark, turns):
    log_df = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return add_conflicting_columns(log_df.coalesce(2)).checkpoint()


def render_turns(turns):
    return "".join(f"<b>{role}\n{text}<e>\n" for role, text in turns)


def test_maximal_conversations_match_brute_force(spark, any_size):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(choices, k=rng.randint(1, 6)) for _ in range(150)]
    chats += chats[:20]
    turns = [
        (i, i + 3 * n, *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(turns)
    expected = [
        (
            conv_id,
            start // 2,
            len(chat[start:][:2]),
            chats.count(chat),
            render_turns(chat[start:][:2]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
        for start in range(0, len(chat), 2)
    ]
    result = format_chats(
        make_chat_log_df(spark, turns), PLAIN_TEMPLATE, part_turns=2, split=True
    )
    assert_same_rows(rows(result.drop("loss_spans")), expected)


def test_edge_case_rows_and_loss_spans(spark):
    turns = [
        (1, 0, "user", "hi 😀"),
        (1, 0, "user", "hi 😀"),
        (1, 1, "assistant", None),
        (1, 2, "user", "<e>\n<b>assistant"),
        (1, 2, "assistant", "tied"),
        (1, None, None, "first"),
        (None, 5, "user", "unnamed"),
        (2, 0, "assistant", LONG_TEXT),
        (3, 0, "assistant", LONG_TEXT + "!"),
    ]
    result = {
        row.conv_id: row
        for row in format_chats(
            make_chat_log_df(spark, turns), PLAIN_TEMPLATE
        ).collect()
    }
    messages = ["first", "hi 😀", "", "tied", "< e>\n< b>assistant"]
    assert {conv_id: row.text for conv_id, row in result.items()} == {
        1: render_turns(
            zip(["unknown", "user", "assistant", "assistant", "user"], messages)
        ),
        None: render_turns([("user", "unnamed")]),
        2: render_turns([("assistant", LONG_TEXT)]),
        3: render_turns([("assistant", LONG_TEXT + "!")]),
    }
    assert [result[1].text[start:end] for start, end in result[1].loss_spans] == [
        "<e>",
        "tied<e>",
    ]
    assert result[None].loss_spans == []


def test_long_conversation_is_not_split_by_default(spark):
    chat = [("system", "be brief"), *[("user", "how? 😀"), ("assistant", "so")] * 300]
    turns = [(conv_id, n, *turn) for conv_id in (1, 2) for n, turn in enumerate(chat)]
    turns += [(None, n, *turn) for n, turn in enumerate(chat[1:])] + [(3, 0, *chat[0])]
    null_id_row, full_row = (
        format_chats(make_chat_log_df(spark, turns), PLAIN_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert full_row[:4] == (
        1,
        601,
        2,
        render_turns(chat),
    ) and null_id_row.text == render_turns(chat[1:])
    assert [full_row.text[start:end] for start, end in full_row.loss_spans] == [
        "so<e>"
    ] * 300
    assert full_row.loss_spans[-1].end == len(full_row.text) - 1


def test_large_conversation_does_not_skew_tasks(spark, as_if_large):
    log_df = spark.range(4000).selectExpr(
        "0L AS conv_id", "id % 2 AS turn", "'user' AS role", "string(id) AS text"
    )
    assert largest_task_share(format_chats(log_df, part_turns=10, split=True)) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(make_chat_log_df(spark, []))) == []
