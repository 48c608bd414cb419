"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from funnelhouse.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("<", ">", "|")


def test_formats_pair_with_shared_prompt_and_loss_masks(spark):
    prompt = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [*prompt, (1, 3, "assistant", "4 😀"), (1, 4, "user", "Ok")]
    rejected = [
        *prompt,
        (1, 3, "assistant", "5"),
        (1, 4, "user", "Ok"),
        (1, 5, "assistant", ""),
    ]
    pair_df = format_preferences(
        make_df(spark, TURNS_SCHEMA, chosen),
        make_df(spark, TURNS_SCHEMA, rejected),
        TEMPLATE,
    )
    assert pair_df.collect() == [
        (
            1,
            0,
            3,
            "<user>Hi|<assistant>Hello|<user>2+2?|",
            "<assistant>4 😀|<user>Ok|",
            "<assistant>5|<user>Ok|<assistant>|",
            [(11, 15)],
            [(11, 13), (33, 34)],
        )
    ]


@pytest.mark.parametrize("turns_per_part", [1_024, 3])
def test_edge_case_conversations_reassemble_regardless_of_part_size(
    spark, turns_per_part
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "é😀", "", None, "x" * 20_000]
    chosen = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(40)]
        for turn in [*range(rng.choice([0, 1, 5, 12])), *[None] * rng.randint(0, 1)]
    ]
    rejected = [row if rng.random() < 0.9 else (*row[:3], "b") for row in chosen]
    rejected = [row for row in rejected if rng.random() < 0.95] + [
        (99, 0, "assistant", "alone")
    ]
    chosen += [*chosen[::7], (5, 0, "user", "tied")]

    def get_turns(rows, conv_id):
        turns = {
            (99 if t is None else t, role or "", x or "")
            for c, t, role, x in rows
            if c == conv_id
        }
        return sorted(turns)

    def render_turns(turns):
        return "".join(f"<{role}>{text}|" for _, role, text in turns)

    def render_assistant_text(turns):
        return "".join(f"{text}|" for _, role, text in turns if role == "assistant")

    expected = {}
    for conv_id in {row[0] for row in chosen + rejected} - {None}:
        conversations = [get_turns(rows, conv_id) for rows in (chosen, rejected)]
        prompt = commonprefix(conversations)
        completions = [turns[len(prompt) :] for turns in conversations]
        expected[conv_id] = [
            render_turns(prompt),
            *map(render_turns, completions),
            *map(render_assistant_text, completions),
        ]

    input_dfs = (
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
        for rows in (chosen, rejected)
    )
    actual = defaultdict(lambda: [""] * 5)
    for row in sorted(
        format_preferences(*input_dfs, TEMPLATE, turns_per_part).collect()
    ):
        loss_mask_texts = (
            "".join(row[side][start:stop] for start, stop in row[f"{side}_mask"])
            for side in ("chosen", "rejected")
        )
        parts = [row.prompt, row.chosen, row.rejected, *loss_mask_texts]
        actual[row.conv_id] = [
            a + b for a, b in zip(actual[row.conv_id], parts, strict=True)
        ]
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            format_preferences(
                make_df(spark, TURNS_SCHEMA, []), make_df(spark, TURNS_SCHEMA, [])
            )
        )
        == []
    )
