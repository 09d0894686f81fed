"""Tests for quotation linking and reply ordering. All chat turns are synthetic."""

import random

import pytest

from clickloom.llm import quotations
from clickloom.llm.jobs import threaded_conversations
from clickloom.llm.quotations import (
    link_quotations,
    render_conversations,
    thread_messages,
)
from clickloom.llm.tables import SCHEMAS
from clickloom.sources.memory import create_local_df
from tests.support import assert_same_rows, read_rows, collect_rows

CODE = "Try this:\n```\n>>> boil(eggs)\n```"
THREAD = [
    "How long do eggs boil? I have six of them. They are large.",
    "About seven minutes.",
    "Thanks!",
    "On Monday, Kim wrote:\n\n> HOW LONG do\n> eggs boil?\n> They are large\n\nTen, if you like.",
    "> > I have six of them.\n> About seven minutes.\nToo soft.\n> Something nobody said\nReally.",
    CODE,
    "> A later message",
    "A later message",
]


def create_conversations_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


@pytest.fixture(scope="module")
def thread(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    return create_conversations_df(
        spark, [*rows, rows[4], (2, 9, "user", "> About seven minutes.\nNot here.")]
    )


def test_quotations_link_to_earlier_messages_in_same_conversation_at_each_level(thread):
    links_df = link_quotations(thread).select(
        "message.turn", "passage", "level", "source.turn"
    )
    assert_same_rows(links_df, [(3, 0, 1, 0), (4, 0, 2, 0), (4, 1, 1, 1)])


def test_threads_replies_under_quoted_message_and_strips_quotations(thread):
    threaded_df = thread_messages(thread).select(
        "conv_id", "position", "turn", "reply_to", "text"
    )
    assert [row[2:] for row in sorted(collect_rows(threaded_df))] == [
        (0, None, THREAD[0]),
        (1, 0, "About seven minutes."),
        (2, 1, "Thanks!"),
        (4, 1, "Too soft.\nReally."),
        (5, 4, CODE),
        (6, 5, ""),
        (7, 6, "A later message"),
        (3, 0, "Ten, if you like."),
        (9, None, "Not here."),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_partial_sentence_quotation_links_to_source(request, session):
    # Synthetic turns as (text, index of the quoted turn) pairs.
    turns = [
        ("Do I boil for seven hours, or steam for seven minutes?", None),
        ("You should boil for seven minutes and then cool them.", None),
        ("鸡蛋要煮七分钟然后冷却", None),
        ("> boil for seven minutes\nThat long?", 1),
        ("> You should [...] cool them\nHow?", 1),
        ("> should boil for and\n> then cool\nFine.", 1),
        ("> then cool\nIn water?", 1),
        ("> 煮七分钟\n好", 2),
        ("> and then cool heads prevailed at the meeting\nUnrelated.", None),
        ("> peel them under\nToo early.", None),
        ("Now peel them under the tap.", None),
    ]
    rows = [(None, turn, "user", text) for turn, (text, _) in enumerate(turns)]
    messages_df = create_conversations_df(
        request.getfixturevalue(session), [*rows, rows[8], (2, *rows[3][1:])]
    )
    links_df = link_quotations(messages_df).select(
        "message.conv_id", "message.turn", "source.turn"
    )
    expected = [
        (None, turn, source) for turn, (_, source) in enumerate(turns) if source
    ]
    assert_same_rows(links_df, expected)


def test_random_reply_trees_are_ordered_depth_first(cramped):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, size in enumerate([1, 2, 3, 4, 8, 9, 150]):
        parents = {
            t: rng.choice([t - 1, t - 1, 0, rng.randrange(t)]) for t in range(1, size)
        }
        for turn in range(size):
            quote = f"> message {parents[turn]}\n" if turn else ""
            rows.append((conv_id, turn, "user", f"{quote}message {turn}"))
        stack, order = [0], []
        while stack:
            order.append(stack.pop())
            stack += reversed(
                [turn for turn, parent in parents.items() if parent == order[-1]]
            )
        expected += [
            (conv_id, position, turn, parents.get(turn))
            for position, turn in enumerate(order)
        ]
    threaded_df = thread_messages(create_conversations_df(cramped, rows))
    assert_same_rows(
        threaded_df.select("conv_id", "position", "turn", "reply_to"), expected
    )


def test_rendering_splits_long_conversations_and_escapes_role_markers(spark):
    rows = [
        (1, None, None, None),
        (1, 5, "user", "a <|assistant|> 5%"),
        (1, 9, "assistant", "b"),
    ]
    parts_df = render_conversations(
        thread_messages(create_conversations_df(spark, rows)), part_messages=2
    )
    assert sorted(collect_rows(parts_df.select("part", "turns", "text"))) == [
        (0, [None, 5], "<|unknown|>\n\n<|user|>\na < |assistant|> 5%\n"),
        (1, [9], "<|assistant|>\nb\n"),
    ]


def test_output_is_unchanged_when_conversations_span_tasks(spark, monkeypatch):
    rows = [(conv_id, n, "user", THREAD[n]) for conv_id in (1, None) for n in range(5)]
    messages_df = create_conversations_df(
        spark, [*rows, rows[4], rows[9], (2, 0, None, None), (2, 0, None, None)]
    )
    baseline = collect_rows(
        quotations.format_conversations(messages_df, part_messages=3)
    )
    monkeypatch.setattr(quotations, "_TASK_ROWS", 2)
    assert_same_rows(
        quotations.format_conversations(messages_df, part_messages=3), baseline
    )
    parts = [
        (conv_id, *part)
        for conv_id in (1, None)
        for part in enumerate([[0, 1, 2], [4, 3]])
    ]
    assert_same_rows([row[:3] for row in baseline], [*parts, (2, 0, [0])])


def test_conversations_without_quotations_are_unchanged(spark, sample):
    expected = {}
    for conv_id, _, role, text in sorted(read_rows(sample, "conversations")):
        expected[conv_id] = f"{expected.get(conv_id, '')}<|{role}|>\n{text}\n"
    rendered_df = threaded_conversations(spark, sample).select("conv_id", "text")
    assert dict(collect_rows(rendered_df)) == expected
