"""Test reply thread reconstruction from quoted text. All chat turns are synthetic."""

import random

import pytest

from gavel.llm.queries import chat_transcripts
from gavel.llm.quotations import format_chats, thread_messages
from gavel.sources.tables import create_small_df
from tests.compare import written_plans
from tests.llm.corpus import generate_prose, sort_rows, with_conflicting_columns
from tests.rows import read_rows


def create_messages_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def quote_text(text: str) -> str:
    return "".join(f"> {line}\n" for line in text.split("\n"))


@pytest.mark.parametrize("part_size", [7, 256])
def test_reconstructs_random_reply_trees_in_depth_first_order(spark, part_size):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, num_turns in enumerate([1, 2, 7, 40]):
        parents = [rng.choice([None, *range(turn)]) for turn in range(num_turns)]
        bodies = [
            f"{generate_prose(turn, 6)}\n{generate_prose(100 + turn, 5)}"
            for turn in range(num_turns)
        ]
        messages = []
        for parent, text in zip(parents, bodies):
            messages.append(
                text
                if parent is None
                else f"Ann wrote:\n{quote_text(messages[parent])}\n{text}"
            )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(messages)]

        def visit(parent, parents=parents):
            for turn in (
                turn
                for turn, parent_turn in enumerate(parents)
                if parent_turn == parent
            ):
                yield from (turn, *visit(turn))

        expected += [
            (conv_id, n // part_size, n, turn, parents[turn], "user", bodies[turn])
            for n, turn in enumerate(visit(None))
        ]
    with written_plans() as plans:
        assert sort_rows(
            thread_messages(create_messages_df(spark, rows), part_size)
        ) == sort_rows(expected)
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize(
    "part_size, transcripts",
    [
        (256, [(2, 0, [0, 1, 2], [None, None, 1], "a: one;b: two;c: ;")]),
        (
            2,
            [
                (2, 0, [0, 1], [None, None], "a: one;b: two;"),
                (2, 1, [2], [1], "c: ;"),
                (None, 1, [7], [None], "unknown: ;"),
            ],
        ),
    ],
)
def test_handles_edge_case_quotes_and_rows(spark, part_size, transcripts):
    long_text = "\n".join(generate_prose(n, 10) for n in range(5000))
    rows = [
        (1, 0, "a", "Is the kite\nstill for sale?"),
        (1, 1, "b", "Unrelated."),
        (1, 2, "c", "It is."),
        # The quote differs in wrapping and case; its nesting shows that turn 2 replied to turn 0.
        (
            1,
            3,
            "a",
            ">>IS THE\r\n > > kite  still\r\n>> for sale?\r\n> it is.\r\nGood: 2 > 1",
        ),
        (1, 4, "b", "> From nowhere\n> Later words"),
        (1, 5, "c", "Later words"),
        # Two candidate parents tie, and text from another conversation must not match.
        *[(2, 0, "a", "one"), (2, 1, "b", "two")] * 2,
        *[(2, 2, "c", "> one\n\n> two\n\n> Unrelated.")] * 2,
        (None, 7, None, None),
        (None, None, "a", long_text),
        (None, 8, "b", quote_text(long_text) + ">" * 50_000 + "\nok"),
        (3, 0, "a", "same turn"),
        (3, 0, "b", "same turn"),
    ]
    threaded_df = thread_messages(create_messages_df(spark, rows), part_size)
    assert sort_rows(threaded_df.drop("part", "role")) == sort_rows(
        [
            (1, 0, 0, None, "Is the kite\nstill for sale?"),
            (1, 1, 2, 0, "It is."),
            (1, 2, 3, 2, "Good: 2 > 1"),
            (1, 3, 1, None, "Unrelated."),
            (1, 4, 4, None, ""),
            (1, 5, 5, None, "Later words"),
            (2, 0, 0, None, "one"),
            (2, 1, 1, None, "two"),
            (2, 2, 2, 1, ""),
            (None, 0, None, None, long_text),
            (None, 1, 8, None, "ok"),
            (None, 2, 7, None, ""),
            (3, 0, 0, None, "same turn"),
            (3, 1, 0, None, "same turn"),
        ]
    )
    transcripts_df = format_chats(threaded_df, "%s: %s;").where(
        "conv_id = 2 OR conv_id IS NULL"
    )
    assert sort_rows(transcripts_df.where("conv_id = 2 OR part = 1")) == transcripts


def test_merging_numbering_and_formatting_share_one_shuffle(spark, tiny_dir):
    plan = (
        chat_transcripts(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("Union")[0].count("Exchange") == 1


def test_empty_input_produces_no_transcripts(spark):
    assert format_chats(thread_messages(create_messages_df(spark, []))).collect() == []


def test_chats_without_quotes_preserve_turn_order(spark, tiny_dir):
    expected = {}
    for row in sorted(
        read_rows(tiny_dir, "conversations"), key=lambda row: row["turn"]
    ):
        formatted_turn = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + formatted_turn
    assert (
        dict(chat_transcripts(spark, tiny_dir).select("conv_id", "text").collect())
        == expected
    )
