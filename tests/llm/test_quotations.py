"""Tests for quote parsing and conversation threading. All messages are synthetic."""

from __future__ import annotations

import pytest

from layover.llm.quotations import format_chats, link_conversations, parse_quotes
from layover.operators import ordering
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    prose,
    uses_python_workers,
    table,
    collect_sorted,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = "message_id long, sent_at int, role string, text string"
QUESTION = "Which train reaches the coast before noon?\nI would rather not change."
ANSWER = "The one at nine goes straight through."


def run_link_conversations(spark, rows):
    return link_conversations(
        with_conflicting_columns(table(spark, rows, MESSAGE_SCHEMA))
    )


def test_parses_nested_quote_levels(spark):
    text = "Bo wrote:\n\n> Al wrote:\n> > the oldest words\n>>go on here\n"
    text += ">\n> the middle words\n\nmy own words > yours"
    [parsed] = parse_quotes(
        table(spark, [(text,)], "text string"), min_letters=8
    ).collect()
    assert parsed.text == "my own words > yours"
    assert sorted((passage.level, passage["size"]) for passage in parsed.passages) == [
        (0, 15),
        (1, 14),
        (2, 8),
        (2, 14),
        (2, 22),
    ]


def test_converts_thread_to_chats_and_strips_quotes(spark, written_plans):
    rewrapped_quote = "> WHICH train reaches the coast\r\n> before noon? I would\r\n> rather not change."
    rows = [
        (30, 1, "user", QUESTION),
        (20, 2, "assistant", f"On Monday, Al wrote:\n{rewrapped_quote}\n\n{ANSWER}"),
        (10, 3, None, f"Thank you!\n\n> {ANSWER}\n>\n> > I would rather not change."),
        (40, 4, "assistant", "> I would rather not change.\nThen take the bus."),
    ]
    turns = run_link_conversations(spark, rows)
    assert collect_sorted(turns) == [
        (30, 0, 30, None, "user", QUESTION),
        (30, 1, 20, 30, "assistant", ANSWER),
        (30, 2, 10, 20, None, "Thank you!"),
        (40, 0, 30, None, "user", QUESTION),
        (40, 1, 40, 30, "assistant", "Then take the bus."),
    ]
    chats = format_chats(turns, turns_per_part=2, turn_format="[%s] %s\n")
    assert collect_sorted(chats) == [
        (30, 0, [30, 20], f"[user] {QUESTION}\n[assistant] {ANSWER}\n"),
        (30, 1, [10], "[user] Thank you!\n"),
        (40, 0, [30, 40], f"[user] {QUESTION}\n[assistant] Then take the bus.\n"),
    ]
    assert not uses_python_workers([*written_plans, get_query_plan(chats)])


def test_resolves_parents_of_edge_case_messages(spark):
    long_text = "\n".join(prose(n, 12) for n in range(3000))
    rows = [
        (1, None, "user", QUESTION, None),
        (
            2,
            5,
            "user",
            "> a reply that was lost\n>> I would rather not change.\nAgreed.",
            1,
        ),
        (3, 5, "user", None, None),
        (4, 5, "user", "", None),
        (5, 6, "user", f"> {ANSWER}\nQuoted before it was written.", None),
        (6, 7, "user", f"{ANSWER}\n> {ANSWER}", None),
        (7, 7, "user", f"> {ANSWER}", 6),
        (8, 8, "user", "Yes.", None),
        (9, 9, "user", "> Yes.\nShort, but all that was said.", 8),
        (10, 9, "user", long_text, None),
        (
            11,
            10,
            "user",
            f"> {prose(2999, 12)}\n> {prose(2998, 12)}\nMostly this.\n> {ANSWER}",
            10,
        ),
    ]
    ignored_rows = [
        rows[1][:4],
        (2, 99, "user", "a later row with the same id"),
        (None, 0, "user", QUESTION),
    ]
    turns = run_link_conversations(spark, [row[:4] for row in rows] + ignored_rows)
    assert collect_sorted(turns.select("message_id", "parent_id")) == collect_sorted(
        row[::4] for row in rows
    )


def test_preserves_parent_links_for_short_turns(spark):
    rows = [(1, "Hi", None), (2, f"> Hi\n{QUESTION}", 1)]
    for n, short_reply in enumerate(
        ["Yes.", "Yes.", "OK", "好的，谢谢。", "👍", "?", ""]
    ):
        question = prose(n, 9)
        rows += [
            (10 + n, question, None),
            (20 + n, f"{short_reply}\n> {question}", 10 + n),
            (30 + n, f"> {short_reply}\n> > {question}\n{ANSWER}", 20 + n),
        ]
    turns = run_link_conversations(
        spark, [(msg_id, msg_id, "user", text) for msg_id, text, _ in rows]
    )
    assert collect_sorted(turns.select("message_id", "parent_id")) == collect_sorted(
        row[::2] for row in rows
    )


def test_nested_quote_disambiguates_short_quote(spark):
    quoted_question = QUESTION.replace("\n", "\n> ")
    rows = [
        (1, QUESTION, None),
        (2, ANSWER, None),
        (3, "Shall I book a seat?", None),
        (4, f"> {quoted_question}\nYes.", 1),
        (5, f"> {ANSWER}\nYes.\n\nBo", 2),
        (6, "> Yes.\n> > I would rather not change.\nThe deeper quote is trimmed.", 4),
        (7, f"> Yes.\n> > {ANSWER}\nThe signature is trimmed.", 5),
        (8, "> Yes.\n> > Shall I book a seat?\nThe parent is lost.", 3),
    ]
    turns = run_link_conversations(
        spark, [(msg_id, msg_id, "user", text) for msg_id, text, _ in rows]
    )
    assert collect_sorted(turns.select("message_id", "parent_id")) == collect_sorted(
        row[::2] for row in rows
    )


@pytest.mark.parametrize("evenly", [True, False])
def test_common_passage_links_to_latest_source_message(spark, monkeypatch, evenly):
    monkeypatch.setattr(ordering, "spreads_evenly", lambda *_: evenly)
    rows = [
        (n, n, "user", f"> {ANSWER}\nreply {n}" if n % 2 else ANSWER)
        for n in range(200)
    ]
    turns = run_link_conversations(spark, rows).select(
        "conversation_id", "turn", "message_id"
    )
    assert collect_sorted(turns) == collect_sorted(
        (n - n % 2, n % 2, n) for n in range(200)
    )


@pytest.mark.parametrize("evenly", [True, False])
def test_interleaved_threads_with_identical_messages_are_not_merged(
    spark, monkeypatch, evenly
):
    monkeypatch.setattr(ordering, "spreads_evenly", lambda *_: evenly)
    rows = [
        (1, "Is there a direct train?", None),
        (2, "Is there a direct ferry?", None),
        (3, f"> Is there a direct train?\n{ANSWER}", 1),
        (4, f"> Is there a direct ferry?\n{ANSWER}", 2),
        (5, f"> {ANSWER}\n> > Is there a direct train?\nFrom which platform?", 3),
        (6, f"> {ANSWER}\n> > Is there a direct ferry?\nFrom which pier?", 4),
        (7, f"> {ANSWER}\n> > Is there a direct train?\nNot on Sundays.", 3),
        (8, "Can somebody help me?", None),
        (9, "Can somebody help me?", None),
        (10, "> Can somebody help me?\nWith what?", 9),
        (11, "> Can somebody help me?\nOf course.", 8),
    ]
    turns = run_link_conversations(
        spark, [(msg_id, msg_id, "user", text) for msg_id, text, _ in rows]
    )
    links = turns.select("message_id", "parent_id").distinct()
    assert collect_sorted(links) == collect_sorted(row[::2] for row in rows)


def test_preserves_turn_order_in_long_reply_chain(spark):
    rows = [
        (100 - n, n, "user", f"> {prose(n - 1, 9)}\n{prose(n, 9)}") for n in range(37)
    ]
    turns = run_link_conversations(spark, rows).select(
        "conversation_id", "turn", "text"
    )
    assert collect_sorted(turns) == collect_sorted(
        (100, n, prose(n, 9)) for n in range(37)
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(run_link_conversations(spark, [])).collect() == []
