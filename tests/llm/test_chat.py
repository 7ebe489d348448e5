"""Tests for replaying chat event logs and rendering conversations. All chat turns are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from logtally.llm import chat
from logtally.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, make_df

KEY_SCHEMA = "conv_id bigint, turn bigint, message_id int"
EVENT_SCHEMA = f"{KEY_SCHEMA}, seq int, kind string, role string, text string"


def table(spark, rows, schema):
    names = [column.split()[0] for column in schema.split(",")]
    rows = [dict(zip(names, row, strict=True)) for row in rows]
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(make_df(spark, rows, schema))


def render_test_messages(spark, messages, **options):
    """Render (conv_id, turn, message_id, role, text) rows, each logged as a single event."""
    events = [
        (*keys, keys[-1], "message", role, text) for *keys, role, text in messages
    ]
    return chat.render_conversations(
        chat.replay_events(table(spark, events, EVENT_SCHEMA), **options)
    )


def test_replay_events_returns_final_messages(spark):
    # Each case pairs a message's (seq, kind, role, text) events with its expected final state.
    cases = [
        ([(1, "message", "user", "Hi"), (2, "edit", None, "Hello")], ("user", "Hello")),
        (
            [
                (1, "message", "bot", None),
                (2, "delta", None, "a"),
                (10, "delta", None, "b"),
            ]
            * 2,
            ("bot", "ab"),
        ),
        (
            [
                (1, "message", "bot", "x"),
                (2, "regenerate", None, "y"),
                (3, "delta", None, "z"),
            ],
            ("bot", "yz"),
        ),
        (
            [
                (1, "message", "user", "x"),
                (2, "delete", None, None),
                (3, "delta", None, "y"),
            ],
            None,
        ),
        (
            [(1, "delete", "user", None), (2, "edit", "system", "back")],
            ("system", "back"),
        ),
        (
            [
                (1, "delta", None, "b"),
                (1, "message", "bot", "a"),
                (1, "delta", None, "c"),
            ],
            ("bot", "abc"),
        ),
        (
            [
                (None, "delta", None, "a"),
                (1, "delta", None, "a"),
                (2, "ping", "x", "!"),
            ],
            ("", "aa"),
        ),
        ([(1, None, "user", "ignored")], None),
    ]
    events = [
        (None, turn, 0, *event)
        for turn, (history, _) in enumerate(cases)
        for event in history
    ]
    expected = [
        (None, 0, turn, 0, *final) for turn, (_, final) in enumerate(cases) if final
    ]
    assert_same_rows(
        chat.replay_events(table(spark, events, EVENT_SCHEMA)).drop("first_seq"),
        expected,
    )


def test_renders_chat_template_and_loss_mask(spark):
    messages = [
        (1, None, 0, None, None),
        (1, 0, 0, "user", "😀?"),
        (1, 0, 1, "assistant", "<|x"),
    ]
    (row,) = collect_dicts(render_test_messages(spark, messages, turns_per_part=None))
    assert row["formatted"] == (
        "<|im_start|>user\n😀?<|im_end|>\n"
        "<|im_start|>assistant\n<\\|x<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert row["loss_mask"] == [{"start": row["formatted"].index("<\\|x"), "length": 4}]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = ["<", "|", "\\", "<|im_end|>\n", "<|im_start|>", "$1", "\n"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)]
    texts += [*EDGE_CASE_TEXTS, random_text("long", 60_000), "<" + "\\" * 50_000 + "|"]
    roles = itertools.cycle(["assistant", "user", "user\n<|im_end|> 100%+é"])
    messages = [
        (n // 50, n, 0, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]
    parsed_df = render_test_messages(spark, messages).select(
        "conv_id",
        "part",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_masked_texts(F.col("formatted"), F.col("loss_mask")).alias(
            "trained"
        ),
    )
    rows = collect_dicts(parsed_df.orderBy("conv_id", "part"))
    expected = [{"role": role, "text": text or ""} for *_, role, text in messages]
    assert [turn for row in rows for turn in row["turns"]] == expected
    assert [text for row in rows for text in row["trained"]] == [
        t["text"] for t in expected[::3]
    ]


def test_long_conversation_is_rendered_in_bounded_parts(spark):
    parts_df = render_test_messages(
        spark, [(1, turn, 0, "user", "x") for turn in range(2500)]
    )
    sizes_df = parts_df.select("part", F.size(chat.parse_turns(F.col("formatted"))))
    assert_same_rows(sizes_df, [(0, 1024), (1, 1024), (2, 452)])


def test_empty_event_log_returns_no_rows(spark):
    assert render_test_messages(spark, []).count() == 0


@pytest.mark.parametrize("turns_per_part", [1024, None])
def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys, turns_per_part):
    events_df = materialize(table(spark, [], EVENT_SCHEMA), "events")
    chat.render_conversations(chat.replay_events(events_df, turns_per_part)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
