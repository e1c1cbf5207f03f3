"""Convert a dialogue with any number of speakers into one training example per speaker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridlens.llm.expressions import let, prefix_scan, text_or_empty, with_struct_fields
from gridlens.llm.tables import persist_with_row_ids, persist_to_scratch
from gridlens.operators.layout import broadcast_if_small

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("unnumbered", "turn", "speaker", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `begin`, role, newline, text, `end`, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    system: str = "system"
    named_user: str = "user name=%s"

    def defused(self, text: Column) -> Column:
        """Escape turn markers in `text` with a zero-width space to prevent turn injection."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]}\u200b{marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 256,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`. Returns `conv_id`, `part`,
    `assistant`, `n_turns`, the rendered `text`, `mask` and `n_trained_chars`. The loss mask lists half-open code
    point spans covering the assistant's messages and their end markers. Turns from the `template.system` speaker
    keep the system role and produce no example of their own.

    Conversations longer than `max_turns` are split into consecutive parts of that size to bound row and task
    size. Each part is rendered only for its own speakers. Null turn numbers sort last, ties are broken by speaker
    and text hash, and duplicate rows are preserved. A null speaker becomes `unknown`, null text is treated as
    empty, and rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "text"))).alias("turns")
    parts = (
        _split_long_conversations(normalized, max_turns)
        .repartition("conversation", "part")
        .groupBy("conversation", "part")
        .agg(sorted_turns)
    )
    participants = array_except(col("turns.speaker"), array(lit(template.system)))
    perspectives = parts.select(
        "conversation.conv_id",
        "part",
        explode(participants).alias("assistant"),
        size("turns").alias("n_turns"),
        "turns",
    )
    rendered = with_struct_fields(
        perspectives, _render_conversation(col("turns"), col("assistant"), template)
    ).drop("turns")
    n_trained_chars = aggregate(
        "mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered.withColumn("n_trained_chars", n_trained_chars)


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a `part` index. Only conversations over `max_turns` are ranked, since ranking needs a distributed sort."""
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = persist_to_scratch(
        turn_counts.filter(col("count") > max_turns).drop("count"), "overlong"
    )
    n_long = long_conversations.count()
    if not n_long:
        return turns.withColumn("part", lit(0).cast("long"))
    long_conversations = broadcast_if_small(long_conversations, n_long)
    unsplit_turns = turns.join(long_conversations, "conversation", "anti").withColumn(
        "part", lit(0).cast("long")
    )

    sort_cols = ("conversation", *_TURN_ORDER, "origin")
    turns_to_split = turns.withColumn("origin", spark_partition_id()).join(
        long_conversations, "conversation", "semi"
    )
    sorted_turns = turns_to_split.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    ranked = persist_with_row_ids(
        sorted_turns.withColumn("task", spark_partition_id()), "number", "long-turns"
    )
    partition_stats = ranked.groupBy("conversation", "task").agg(
        count("*").alias("size"), F.min("number").alias("first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("task")
    ) - col("size")
    offsets = partition_stats.select(
        "conversation", "task", (n_preceding - col("first")).alias("shift")
    )
    part = floor((col("number") + col("shift")) / max_turns).alias("part")
    return unsplit_turns.unionByName(
        ranked.join(offsets, ["conversation", "task"]).select(*turns.columns, part)
    )


def _render_conversation(
    turns: Column, assistant: Column, template: ChatTemplate
) -> Column:
    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"] == assistant
        name = regexp_replace(template.defused(turn["speaker"]), r"(?U)\s", "_")
        role = (
            when(is_assistant, template.assistant)
            .when(turn["speaker"] == template.system, template.system)
            .otherwise(format_string(template.named_user, name))
        )
        header = concat(lit(template.begin), role, lit("\n"))
        body = concat(template.defused(turn["text"]), lit(template.end))
        return struct(
            is_assistant.alias("own"), header.alias("head"), body.alias("body")
        )

    def build_mask_span(block: Column, end: Column) -> Column:
        span = struct(
            (end - 1 - length(block["body"])).alias("start"), (end - 1).alias("end")
        )
        return when(block["own"], span)

    def build_text_and_mask(blocks: Column) -> Column:
        text = array_join(
            transform(
                blocks, lambda block: concat(block["head"], block["body"], lit("\n"))
            ),
            "",
        )
        end_offsets = prefix_scan(
            transform(
                blocks, lambda block: length(block["head"]) + length(block["body"]) + 1
            )
        )
        mask = F.filter(
            zip_with(blocks, end_offsets, build_mask_span),
            lambda span: span.isNotNull(),
        )
        return struct(text.alias("text"), mask.alias("mask"))

    return let(transform(turns, render_turn), build_text_and_mask)
