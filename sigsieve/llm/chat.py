"""Format conversations as training text with a loss mask, using only native Spark expressions.

The template is ChatML. Consecutive turns with the same role share a block and are delimited by a separator:

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Within a turn's text, a sequence of `<`, zero or more backslashes and `|` is escaped with one more backslash. This
prevents marker injection, leaves ordinary text unchanged, and lets turns round-trip exactly. Roles are URL-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    left,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from sigsieve.config import require
from sigsieve.llm.expressions import let, null_to_empty, integer_divide
from sigsieve.llm.tables import broadcast_if_small, assign_range_sections
from sigsieve.operators.ordering import running_sum, with_running_aggregates
from sigsieve.runtime import checkpoint_dataframe

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MAX_TURN = 2**63 - 1
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _format_header(block: Column) -> Column:
    return concat(lit(START), url_encode(block["role"]), lit("\n"))


def _format_block(block: Column) -> Column:
    return concat(
        _format_header(block), array_join(block["texts"], SEPARATOR), lit(END)
    )


def _group_turns_into_blocks(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        same_role = last_block["role"].eqNullSafe(turn["role"])
        texts = array_append(
            when(same_role, last_block["texts"]).otherwise(array()),
            escape(turn["text"]),
        )
        completed_blocks = F.slice(blocks, 1, size(blocks) - same_role.cast("int"))
        return concat(
            completed_blocks,
            array(struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), append_turn)


def _compute_loss_spans(
    blocks: Column, start: Column, loss_roles: Sequence[str]
) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_block(acc: Column, block: Column) -> Column:
        def accumulate_text(state: Column, text: Column) -> Column:
            span = array(
                struct(state["at"].alias("start"), length(text).alias("length"))
            )
            spans = when(
                block["role"].isin(*loss_roles), concat(state["spans"], span)
            ).otherwise(state["spans"])
            return make_state(state["at"] + length(text) + len(SEPARATOR), spans)

        def finish_block(state: Column) -> Column:
            return make_state(state["at"] - len(SEPARATOR) + len(END), state["spans"])

        initial_state = make_state(
            acc["at"] + length(_format_header(block)), acc["spans"]
        )
        return aggregate(block["texts"], initial_state, accumulate_text, finish_block)

    return aggregate(
        blocks, make_state(start, array().cast(_SPANS_TYPE)), accumulate_block
    )["spans"]


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, formatted, loss_spans).

    `loss_spans` holds the zero-based start and the length, in code points, of each text whose role is in `loss_roles`.
    Conversations are split into parts of `turns_per_part` turns, which bounds how many turns must fit in a task.
    Concatenating the parts in order gives the same text wherever the splits fall: a block may span several parts.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null conv_id form one conversation. Other columns are ignored, and empty input
    gives an empty result.
    """
    require(turns_per_part > 0, "turns_per_part must be positive")
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    turn = struct(
        turn_number.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    long_keys = checkpoint_dataframe(
        rows.groupBy("key").count().filter(col("count") > turns_per_part).select("key")
    )
    if n_long := long_keys.count():
        long_keys = broadcast_if_small(long_keys, 64 * n_long)
        parts = _aggregate_whole_conversations(rows.join(long_keys, "key", "left_anti"))
        parts = parts.unionByName(
            _aggregate_conversation_parts(
                rows.join(long_keys, "key", "left_semi"), turns_per_part
            )
        )
    else:
        parts = _aggregate_whole_conversations(rows)

    # A block continued from the previous part starts with a separator instead of a header; one that continues into the
    # next part has no end marker.
    text = array_join(transform("blocks", _format_block), "")
    header_len = length(_format_header(col("blocks")[0]))
    text = when(
        col("continues"), overlay(text, lit(SEPARATOR), 1, header_len)
    ).otherwise(text)
    text = when(
        col("is_continued"), let(text, lambda x: left(x, length(x) - len(END)))
    ).otherwise(text)
    spans = _compute_loss_spans(
        col("blocks"),
        when(col("continues"), len(SEPARATOR) - header_len).otherwise(0),
        loss_roles,
    )
    return parts.select(
        "key.conv_id", "part", text.alias("formatted"), spans.alias("loss_spans")
    )


def _collect_blocks() -> Column:
    return _group_turns_into_blocks(sort_array(collect_list("turn"))).alias("blocks")


def _aggregate_whole_conversations(rows: DataFrame) -> DataFrame:
    single_part_cols = {
        "part": lit(0).cast("long"),
        "continues": lit(False),
        "is_continued": lit(False),
    }
    return rows.groupBy("key").agg(_collect_blocks()).withColumns(single_part_cols)


def _aggregate_conversation_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into parts by rank, flagging blocks that span parts with `continues` and `is_continued`."""
    # The unique `copy` id is a tiebreaker that lets duplicate rows be spread across several range sections.
    order_by = ["turn", "copy"]
    aggregates = {"turns": running_sum(lit(1))}
    rows = assign_range_sections(
        checkpoint_dataframe(rows.withColumn("copy", monotonically_increasing_id())),
        "key",
        *order_by,
    )
    ranked = with_running_aggregates(
        rows, ["key"], order_by, col("section"), aggregates
    )
    parts = ranked.groupBy(
        "key", integer_divide(col("turns_before"), turns_per_part).alias("part")
    )
    parts = checkpoint_dataframe(parts.agg(_collect_blocks()))
    first_role = "blocks[0].role"
    last_role = "element_at(blocks, -1).role"
    prev_roles = parts.selectExpr("key", "part + 1 AS part", f"{last_role} AS before")
    next_roles = parts.selectExpr("key", "part - 1 AS part", f"{first_role} AS after")
    return (
        parts.join(prev_roles, ["key", "part"], "left")
        .join(next_roles, ["key", "part"], "left")
        .selectExpr(
            "key",
            "part",
            "blocks",
            f"before <=> {first_role} AS continues",
            f"after <=> {last_role} AS is_continued",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""

    def parse_block(block: Column) -> Column:
        def build_turns(header_and_body: Column) -> Column:
            role = url_decode(substr(header_and_body[0], lit(len(START) + 1))).alias(
                "role"
            )
            texts = split(header_and_body[1], re.escape(SEPARATOR))
            return transform(
                texts, lambda text: struct(role, unescape(text).alias("text"))
            )

        return let(split(block, "\n", 2), build_turns)

    return flatten(
        transform(array_remove(split(formatted, re.escape(END)), ""), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text of each loss span and concatenate the results without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")
