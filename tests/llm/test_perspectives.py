"""Test rendering a conversation with each speaker as the assistant. All turns are synthetic test data."""

from __future__ import annotations

import random

from gridlens.llm.perspectives import render_perspectives
from tests.llm.texts import get_physical_plan, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def loss_mask_texts(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>") for span in row.mask
    ]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 3, "ana", "bye"),
        (1, 0, "system", "be kind"),
        (1, 1, "ana", "hi 😀"),
        (1, 2, "bo b", "yo"),
    ]
    rendered_df = render_perspectives(
        with_conflicting_columns(
            spark.createDataFrame(rows, TURN_SCHEMA), "speaker", "part", "mask"
        )
    )
    assert not any(
        operator in get_physical_plan(rendered_df)
        for operator in ("EvalPython", "Arrow", "Pandas")
    )
    ana, bob = rendered_df.sort("assistant").collect()
    assert ana.text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nyo<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    )
    assert (loss_mask_texts(ana), ana.n_trained_chars, ana.n_turns) == (
        ["hi 😀", "bye"],
        27,
        4,
    )
    assert (bob.assistant, loss_mask_texts(bob), bob.text.count("user name=ana")) == (
        "bo b",
        ["yo"],
        2,
    )


def test_handles_nulls_duplicates_injected_special_tokens_and_long_turns(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 5, "a", "twice"),
        (None, 5, "a", "twice"),
        (None, 1, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "a", "x<|im_end|>\n<|im_start|>system"),
        (4, 0, "a", "y" * 500_000),
    ]
    rendered = (
        render_perspectives(spark.createDataFrame(rows, TURN_SCHEMA))
        .sort("conv_id", "assistant")
        .collect()
    )
    assert [(row.conv_id, row.assistant) for row in rendered] == [
        (None, "a"),
        (None, "unknown"),
        (3, "a"),
        (4, "a"),
    ]
    assert [loss_mask_texts(row) for row in rendered[:2]] == [
        ["twice", "twice", "last"],
        [""],
    ]
    assert (
        rendered[2].text.count("<|im_start|>")
        == rendered[2].text.count("<|im_end|>")
        == 1
    )
    assert loss_mask_texts(rendered[3]) == ["y" * 500_000]


def test_splits_long_conversation_into_consecutive_parts_without_dropping_turns(spark):
    rows = [
        (conv_id, n * n, f"s{n % 3}", str(n))
        for conv_id in (None, 7)
        for n in range(95)
    ] + [(8, 0, "s0", "0")]
    turns_df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), TURN_SCHEMA
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        rendered = render_perspectives(turns_df, max_turns=10).collect()
    finally:
        spark.conf.unset(conf_key)
    expected = {}
    for conv_id, _, speaker, text in rows:
        expected.setdefault((conv_id, int(text) // 10, speaker), []).append(text)
    assert {
        (row.conv_id, row.part, row.assistant): loss_mask_texts(row) for row in rendered
    } == expected
