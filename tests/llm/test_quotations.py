"""Tests for linking replies by quoted text. All messages and names are fictional."""

import random

import pytest

from cohortwise.llm import queries
from cohortwise.llm.quotations import format_chats, link_replies
from cohortwise.llm.quote_parsing import split_message
from cohortwise.llm.tables import CORPUS_TABLES
from cohortwise.sources.tables import create_local_df
from tests.llm.corpus import generate_text, read_rows, add_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

THREAD = [
    (1, 0, "ana", "Which oven setting suits bread? Mine comes out pale."),
    (
        1,
        1,
        "bo",
        "On Monday, Ana wrote:\n> Which oven setting\n> suits BREAD?\n\nTry more heat.",
    ),
    (1, 2, "cy", "> Mine comes out pale.\nAdd some malt.\n"),
    (
        1,
        3,
        "ana",
        "That helped.\n\nBo wrote:\n> Try more heat.\n>\n> > Mine comes out pale.",
    ),
    (1, 4, "di", "Steam matters too."),
    (1, 5, "bo", ">> Add some malt.\n> Steam matters too.\nAgreed."),
    (2, 0, "ed", "> Try more heat.\nA quotation from another thread."),
]


def run_link_replies(spark, rows, **options):
    messages_df = add_conflicting_columns(
        create_local_df(spark, rows, CORPUS_TABLES["conversations"])
    )
    return link_replies(messages_df, **options)


def test_example_thread_matches_hand_computed_result(spark):
    replies_df = run_link_replies(spark, THREAD)
    assert sorted(collect_rows(replies_df)) == [
        (1, 0, 0, "ana", THREAD[0][3], 0, None, None),
        (1, 1, 1, "bo", "Try more heat.", 1, 0, "quote"),
        (1, 2, 3, "ana", "That helped.", 2, 1, "quote"),
        (1, 3, 2, "cy", "Add some malt.", 1, 0, "quote"),
        (1, 4, 4, "di", "Steam matters too.", 2, 3, "nested_quote"),
        (1, 5, 5, "bo", "Agreed.", 3, 4, "quote"),
        (2, 0, 0, "ed", "A quotation from another thread.", 0, None, None),
    ]
    assert sorted(collect_rows(format_chats(replies_df, "%s: %s|", part_messages=4)))[
        1:
    ] == [
        (1, 1, 2, 2, [4, 5], "di: Steam matters too.|bo: Agreed.|"),
        (2, 0, 1, 0, [0], "ed: A quotation from another thread.|"),
    ]


@pytest.mark.parametrize(
    "text, own, levels",
    [
        ("a > b\n", "a > b\n", [0]),
        ("```\n>>> 1 + 1\n```", "```\n>>> 1 + 1\n```", [0]),
        ("The poet wrote:\nnothing quoted", "The poet wrote:\nnothing quoted", [0]),
        ("Yes.\r\n> Why?\r\n > > > Deep.\r\nNo.", "Yes.\n\nNo.", [0, 0, 1, 3]),
        ("Am Montag schrieb Kim:\n\n> Frage?", "", [1]),
        (">", "", []),
    ],
)
def test_split_message_separates_quoted_text(text, own, levels):
    unquoted_text, passages = split_message(text)
    assert (unquoted_text, [level for level, _, _ in passages]) == (own, levels)


@pytest.mark.parametrize(
    "quoted",
    [
        "> DIE STRASSE ist gesperrt!  Nimm den Zug",
        "> Die Straße ist ge-\n> sperrt. Nimm\u00a0den Zug.",
        "> „Die Straße“ – ist gesperrt… Ｎimm den *Zug*?",
    ],
)
def test_quote_matching_ignores_case_wrapping_and_punctuation(quoted):
    original_passages = split_message("Die Straße ist gesperrt. Nimm den Zug.")[1]
    assert len(original_passages) == 2
    assert split_message(quoted)[1] == [
        (1, *passage) for _, *passage in original_passages
    ]


def test_short_threads_link_consistently_within_and_across_blocks(spark):
    texts = ["First.", "Second.", "> First.\nThird."]
    conv_ids = [*range(11), None]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in conv_ids
        for turn, text in enumerate(texts)
    ]
    replies_df = run_link_replies(spark, rows * 2, block_size=10).filter("turn = 2")
    actual = collect_rows(replies_df.select("conv_id", "reply_to", "link"))
    assert_rows_equal(actual, [(conv_id, 0, "quote") for conv_id in conv_ids])


@pytest.mark.parametrize("block_size", [7, 1024])
def test_chain_star_and_random_trees_are_ordered_depth_first_across_blocks(
    spark, block_size
):
    rng = random.Random(0)
    parent_selectors = [lambda n: n - 1, lambda n: 0, rng.randrange]
    rows, expected = [], []
    for conv_id, select_parent in enumerate(parent_selectors):
        parents = {n: select_parent(n) for n in range(1, 150)}
        texts = [f"Thanks. {generate_text(n, 8)}." for n in range(150)]
        rows += [(conv_id, 0, "user", texts[0])]
        rows += [
            (conv_id, n, "user", f"{texts[n]}\n> {texts[parent]}")
            for n, parent in parents.items()
        ]
        positions, stack = {}, [(0, 0)]
        while stack:
            turn, depth = stack.pop()
            positions[turn] = len(positions)
            reply_to = positions.get(parents.get(turn))
            expected.append((conv_id, positions[turn], turn, depth, reply_to))
            stack += [(n, depth + 1) for n in reversed(parents) if parents[n] == turn]
    replies_df = run_link_replies(spark, rows, block_size=block_size)
    positions_df = replies_df.select("conv_id", "position", "turn", "depth", "reply_to")
    assert_rows_equal(collect_rows(positions_df), expected)


def test_quote_links_to_latest_preceding_match(spark):
    texts = [
        "Yes.",
        "Yes.",
        *[f"Filler {n}." for n in range(9)],
        "> Yes.\nGood.",
        "Yes.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    (reply,) = (
        run_link_replies(spark, rows, block_size=2).filter("text = 'Good.'").collect()
    )
    assert (reply.reply_to, reply.link) == (1, "quote")


def test_handles_edge_case_messages(spark):
    long_text = generate_text("long", 50_000)
    rows = [
        *[(1, 0, None, long_text)] * 2,
        (1, 1, "user", None),
        (1, 1, "assistant", f"> {long_text}"),
        (1, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, -5, "user", "a"),
    ]
    assert_rows_equal(
        collect_rows(format_chats(run_link_replies(spark, rows), "%s: %s|")),
        [
            (1, 0, 4, 1, [0, 1, 1, None], f"unknown: {long_text}|user: last|"),
            (None, 0, 2, 0, [-5, 5], "user: a|user: b|"),
        ],
    )


def test_empty_table(spark):
    assert collect_rows(format_chats(run_link_replies(spark, []))) == []


def test_chats_without_quotes_preserve_turn_order(spark, small_dir):
    chats = {}
    for conv_id, _, role, text in sorted(read_rows(small_dir, "conversations")):
        chats[conv_id] = (
            chats.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    result_df = queries.reply_ordered_chats(spark, small_dir).select("conv_id", "text")
    assert_rows_equal(collect_rows(result_df), chats.items())
