"""Convert chat event logs into training text with a loss mask, using only the DataFrame API.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The
first three form the message key, and ``seq`` orders the message's events. The event types are:

==============  ==========================================================
``message``     creates the message with a role and optional initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the current response; its text starts the new one
``delete``      deletes the message until it is recreated or replaced
==============  ==========================================================

Turns are rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
_BLOCK_CHARS = 4096
_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


def replay_events(events: DataFrame, turns_per_part: int | None = 1024) -> DataFrame:
    """Replay events into final messages: the keys, ``part``, ``first_seq``, ``role``, ``text``.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are broken by kind and
    text, with deltas last, and a null ``seq`` sorts first. Unknown event types and extra columns
    are ignored. The latest non-null role is used. A null text or role becomes an empty string, and
    null keys are grouped like any other value.

    The log is shuffled once, by conversation and ``part``, and rendering needs no further shuffle.
    Each part covers ``turns_per_part`` turn numbers, so a very large conversation is distributed
    across partitions and never collected into one row; null turns get a null ``part``. Pass None
    to keep each conversation in a single part.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    is_reset = F.col("kind").isin(*_RESET_EVENT_TYPES)
    log_df = events.withColumn("part", part).select(
        *_MESSAGE_KEYS, "seq", "kind", "role", text
    )
    # Spark would not reuse a partitioning whose keys include a constant.
    partition_keys = _PART_KEYS if turns_per_part else ["conv_id"]
    log_df = (
        log_df.filter(is_reset | (F.col("kind") == "delta"))
        .repartition(*partition_keys)
        .distinct()
    )

    window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        "seq", ~is_reset, "kind", "text", "role"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = log_df.withColumn("step", F.row_number().over(window)).withColumns(
        {
            "first_seq": F.min("seq").over(full_window),
            "last_restart": F.max(F.when(is_reset, F.col("step")).otherwise(0)).over(
                full_window
            ),
            "role": F.coalesce(
                F.last("role", ignorenulls=True).over(full_window), F.lit("")
            ),
        }
    )
    fragments = F.sort_array(F.collect_list(F.struct("step", "text")))
    return (
        ranked_df.filter(F.col("step") >= F.col("last_restart"))
        .groupBy(*_MESSAGE_KEYS, "first_seq", "role")
        .agg(
            F.array_join(fragments["text"], "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render messages from ``replay_events``, ordered by ``turn`` (nulls last) and ``first_seq``.

    Remaining ties are broken by role and text.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_mask``: the zero-based
    ``start`` and ``length``, in code points, of each message body with a role in ``trained_roles``.
    """
    turns_df = messages.select(
        *_MESSAGE_KEYS,
        "first_seq",
        "role",
        "text",
        F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        F.col("role").isin(*trained_roles).alias("trained"),
    )
    window = Window.partitionBy(*_PART_KEYS).orderBy(
        F.asc_nulls_last("turn"), "first_seq", "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail_len = F.length("body") + len(TURN_END)
    turns_df = turns_df.withColumn(
        "start", F.sum(F.length("head") + tail_len).over(running_window) - tail_len
    )
    rendered = F.struct(
        "start", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    mask_span = F.when(
        F.col("trained"), F.struct("start", F.length("body").alias("length"))
    )
    return turns_df.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(F.collect_list(rendered))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(mask_span)).alias("loss_mask"),
    )


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = F.instr(turn, "\n")
        body = F.substring(
            turn, newline_pos + 1, F.length(turn) - newline_pos - len(TURN_END)
        )
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the original text of each loss mask span, in order.

    Seeking to a code point requires scanning from the start of the string, so the conversation is
    split into blocks once and each span scans only the blocks it overlaps.
    """

    def extract_span(span: Column, blocks: Column) -> Column:
        first_block = F.floor(span["start"] / _BLOCK_CHARS)
        offset = span["start"] % _BLOCK_CHARS
        span_blocks = F.slice(
            blocks, first_block + 1, F.ceil((offset + span["length"]) / _BLOCK_CHARS)
        )
        return unescape(
            F.substring(F.array_join(span_blocks, ""), offset + 1, span["length"])
        )

    text_blocks = F.regexp_extract_all(
        formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
    )
    return F.transform(
        F.array(text_blocks),
        lambda blocks: F.transform(loss_mask, lambda span: extract_span(span, blocks)),
    )[0]
