"""Render each conversation once per participant perspective, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    format_string,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linewatch.llm.steps import staged
from linewatch.operators.keyed import join_lookup

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
PERSPECTIVE_KEYS = ["conversation", "perspective"]
ORDER = ["is_unnumbered", "turn", "speaker", "opening", "text"]
# Range-partition on a text prefix of this length, so that sampling partition bounds never transfers full texts.
OPENING_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Format strings for chat turns, defaulting to ChatML. The `%s` in `user` is replaced by the speaker's name.

    `markup` lists the control tokens that a message could use to inject fake turns.
    """

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    markup: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def render_perspectives(
    turns: DataFrame, speaker_col: str = "role", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each (conv_id, turn, `speaker_col`, text) row once for every participant in its conversation.

    That participant, the `perspective`, gets the assistant `role`, and all other participants are named users. The
    dialogue is the concatenation of the rendered `text` values ordered by zero-based `position`, and `offset` is a
    turn's start within it. The loss mask covers the participant's own messages and their end markers, as the range
    [`loss_start`, `loss_end`) of the dialogue; both are null for other turns. Offsets are in code points. `has_markup`
    flags a message or speaker name that contains template control tokens; texts are never truncated or escaped.

    Turns are range-partitioned evenly and global offsets come from per-partition totals, so no task has to hold a
    very large conversation in full.

    Turns are ordered by turn number, nulls last, then by speaker and text. Duplicate rows are dropped. Null text is
    treated as empty. Neither `system` nor a null speaker (rendered as `unknown`) is a participant; a conversation with
    no participants is rendered once, with a null perspective. Rows with a null id form one conversation. Empty input
    returns no rows, and extra columns are ignored.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    messages = turns.select(
        # Wrap the id in a struct to make joins on it null-safe.
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        left(text, lit(OPENING_CHARS)).alias("opening"),
        text.alias("text"),
    )
    partitioned = messages.distinct().repartitionByRange("conversation", *ORDER[:-1])
    ranged_turns = staged(
        partitioned.withColumn("range", spark_partition_id()), dictionaries=True
    )

    is_own_turn = col("speaker") == col("perspective")
    raw_content = concat_ws("\n", "speaker", "text")
    rendered = concat(
        _turn_header(is_own_turn, template),
        "text",
        lit(template.end + template.separator),
    )
    range_window = (
        Window.partitionBy(*PERSPECTIVE_KEYS, "range")
        .orderBy(*ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = ranged_turns.join(
        _compute_range_offsets(ranged_turns, template), ["conversation", "range"]
    ).withColumns(
        {
            "position": col("turns_before") + row_number().over(range_window) - 1,
            "after": col("chars_before") + F.sum(length(rendered)).over(range_window),
            "has_markup": exists(
                lit(list(template.markup)), lambda token: raw_content.contains(token)
            ),
        }
    )
    offset = col("after") - length(rendered)
    return positioned.select(
        "conversation.conv_id",
        "perspective",
        "position",
        "speaker",
        when(is_own_turn, "assistant")
        .when(col("speaker") == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .otherwise("user")
        .alias("role"),
        rendered.alias("text"),
        offset.alias("offset"),
        when(is_own_turn, offset + len(template.assistant)).alias("loss_start"),
        when(is_own_turn, col("after") - len(template.separator)).alias("loss_end"),
        "has_markup",
    )


def assemble_dialogues(rendered_turns: DataFrame) -> DataFrame:
    """Aggregate rendered turns into (conv_id, perspective, n_turns, text, loss_spans, has_markup).

    Each dialogue is collected into a single value and must fit in one task. Filter on `offset` first to cap its size.
    """
    loss_span = when(
        isnotnull("loss_start"), expr("struct(loss_start as start, loss_end as end)")
    )
    return rendered_turns.groupBy("conv_id", "perspective").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("position", "text")))["text"], ""
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
        F.max("has_markup").alias("has_markup"),
    )


def _turn_header(is_own_turn: Column, template: ChatTemplate) -> Column:
    user_header = format_string(
        template.user, coalesce("speaker", lit(UNKNOWN_SPEAKER))
    )
    return (
        when(is_own_turn, template.assistant)
        .when(col("speaker") == SYSTEM_SPEAKER, template.system)
        .otherwise(user_header)
    )


def _compute_range_offsets(
    ranged_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute `turns_before` and `chars_before` for each conversation, perspective and range partition.

    A range's length is its length with no assistant turns, adjusted for the participant's own assistant headers.
    """
    base_header_length = length(_turn_header(lit(False), template))
    speaker_totals = ranged_turns.groupBy(
        "conversation", "range", col("speaker").alias("perspective")
    ).agg(
        count("*").alias("turns"),
        F.sum(
            base_header_length + length("text") + len(template.end + template.separator)
        ).alias("chars"),
        F.sum(len(template.assistant) - base_header_length).alias("own_chars"),
    )
    speaker_totals = staged(speaker_totals, dictionaries=True)
    range_totals = speaker_totals.groupBy("conversation", "range").agg(
        *(F.sum(name).alias(name) for name in ("turns", "chars"))
    )
    participants = (
        speaker_totals.where(col("perspective") != SYSTEM_SPEAKER)
        .select(*PERSPECTIVE_KEYS)
        .distinct()
    )
    perspectives = join_lookup(range_totals, participants, ["conversation"], "left")
    perspectives = perspectives.join(
        speaker_totals.drop("turns", "chars"), [*PERSPECTIVE_KEYS, "range"], "left"
    ).fillna(0, ["own_chars"])

    def exclusive_prefix_sum(value: Column) -> Column:
        return (
            F.sum(value).over(Window.partitionBy(*PERSPECTIVE_KEYS).orderBy("range"))
            - value
        )

    turns_before = exclusive_prefix_sum(col("turns"))
    chars_before = exclusive_prefix_sum(col("chars") + col("own_chars"))
    return perspectives.select(
        *PERSPECTIVE_KEYS,
        "range",
        turns_before.alias("turns_before"),
        chars_before.alias("chars_before")
    )
