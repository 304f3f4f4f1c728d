"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example's context is every turn before the reply, and only the reply contributes to the loss.
Each conversation is rendered once and its examples are prefixes of that text. Output size is
quadratic in conversation length, so long conversations are split across multiple tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from oddsledger.llm.frames import bind_once, or_empty
from oddsledger.session import repartition_by_keys

_CHARS_PER_TASK = 8_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start`` role ``role_end`` text ``turn_end``.

    ``reserved`` lists additional strings that a tokenizer may treat as control tokens. Roles and
    texts are escaped by doubling backslashes and inserting a backslash after the first character
    of each control token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(f"{token!r} cannot be escaped reversibly")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(segment: Column) -> Column:
            body = substring_index(segment, self.turn_start, -1)
            role, text = (
                substring_index(body, self.role_end, count) for count in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def _render_conversations(
    turns_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation's full ``text``, with its examples' end positions in ``cuts``."""
    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    normalized_df = turns_df.select("conv_id", "turn", role, text)
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = normalized_df.withColumns(
        {
            "place": row_number().over(window),
            "is_last": lead("role").over(window).isNull(),
        }
    )
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    formatted_df = numbered_df.withColumn(
        "body", template.escape(col("text"))
    ).withColumn("marked", concat(header, "body", lit(template.turn_end)))
    end_offset = F.sum(length("marked")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_reply = col("role") == "assistant"
    reply_chars = when(is_reply, length("body")).alias("reply_chars")
    boundary = struct("place", "end", "is_last", reply_chars)
    is_boundary = is_reply | (col("is_last") & lit(keep_unanswered))
    ordered_turns = sort_array(collect_list(struct("place", "marked")))["marked"]
    return (
        formatted_df.withColumn("end", end_offset.cast("int"))
        .groupBy("conv_id")
        .agg(
            concat_ws("", ordered_turns).alias("text"),
            sort_array(collect_list(when(is_boundary, boundary))).alias("cuts"),
        )
    )


def _explode_examples(conversations_df: DataFrame, template: ChatTemplate) -> DataFrame:
    loss_end = when(col("reply_chars").isNotNull(), col("end") - len(template.turn_end))
    return conversations_df.select("conv_id", "text", inline("cuts")).select(
        "conv_id",
        col("place").cast("long").alias("n_turns"),
        left("text", "end").alias("text"),
        (loss_end - col("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        col("is_last").alias("is_whole"),
    )


def expand_by_length(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    chars_per_task: int = _CHARS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_examples`` output as two DataFrames: regular and long conversations.

    The first stays partitioned by conversation, so grouping it by ``conv_id`` needs no shuffle.
    Conversations in the second expand beyond ``chars_per_task`` and are split across tasks.
    """
    conversations_df = _render_conversations(turns_df, template, keep_unanswered)
    chunk_size = greatest(floor(chars_per_task / length("text")), lit(1)).cast("int")
    is_long = size("cuts") > chunk_size
    chunk_starts = explode(sequence(lit(1), size("cuts"), chunk_size)).alias("first")
    chunks_df = conversations_df.filter(is_long).select("*", chunk_starts)
    chunks_df = repartition_by_keys(
        chunks_df.withColumn("cuts", F.slice("cuts", "first", chunk_size)),
        "conv_id",
        "first",
    )
    return _explode_examples(
        conversations_df.filter(~is_long), template
    ), _explode_examples(chunks_df, template)


def expand_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    chars_per_task: int = _CHARS_PER_TASK,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given by
    ``loss_start`` and ``loss_end`` (zero-based code point offsets, end exclusive). ``is_whole`` is
    true if it contains all turns. With ``keep_unanswered``, a conversation that does not end in a
    reply also produces an example with its full text and a null mask.

    Null roles and texts are treated as empty, and null ids form one conversation. Turns are ordered
    by ``turn`` (nulls last), then role and text; duplicate rows are kept as separate turns. Other
    columns are ignored, and empty input produces no examples. Each example is a single value, so it
    must fit in memory.
    """
    regular_df, long_df = expand_by_length(
        turns_df, template, keep_unanswered, chars_per_task
    )
    return regular_df.union(long_df)


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the examples to reconcile against the source.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, each followed by a line feed) are
    parsed from the ``is_whole`` example, and are null if there is none. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of all loss masks in order. ``formatted_chars`` and
    ``n_examples`` report the output size.
    """

    def summarize_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
        )
        digest = sha2(concat_ws("", lines), 256).alias("digest")
        return struct(size(turns).cast("long").alias("turns"), digest)

    start = col("loss_start")
    end = col("loss_end")
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        when(
            col("is_whole"), bind_once(template.parse(col("text")), summarize_turns)
        ).alias("whole"),
        template.unescape(substring("text", start + 1, end - start)).alias("reply"),
        length("text").alias("chars"),
    )
    loss_text = concat_ws(
        "", sort_array(collect_list(struct("n_turns", "reply")))["reply"]
    )
    return parsed_df.groupBy("conv_id").agg(
        F.max("whole.turns").alias("n_turns"),
        F.max("whole.digest").alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("reply").alias("n_examples"),
    )
