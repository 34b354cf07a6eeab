"""Convert conversations into training examples, one per assistant reply.

Each example contains all turns up to and including a reply, and the loss mask covers only that reply. A turn is
formatted as ``<turn>role<text>text</turn>`` followed by a newline. The three delimiters never occur in an escaped
role or text, so message content cannot inject another turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    lead,
    least,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from cardscreen.llm.corpus import block_bytes, get_shuffle_partitions
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_ESCAPES = {"\\": "\\b", TURN: "\\o", TEXT: "\\t", END: "\\c"}
_TURN_SUFFIX = f"{END}\n"
# Tasks stream examples one at a time, so a task's output can be much larger than what fits in its memory.
_BLOCKS_PER_PART = 8


def build_prefix_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the example's ``n_turns`` and ``text``, the loss mask as the code point range
    ``[loss_start, loss_end)``, and ``is_whole``, which flags examples that cover the entire conversation. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty mask, so that
    no turn is dropped.

    Output size is quadratic in conversation length, so the examples of a long conversation are split across several
    ``parts``. Each ``part`` is built by one task, and grouping by ``conv_id`` and ``part`` needs no further shuffle.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows count as separate turns. Nothing is truncated,
    so a whole conversation must fit in one row, as it does in its last example.
    """
    fields = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    replicated = _replicate_turns_to_parts(
        turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *fields),
        target_role,
    )
    examples = _build_transcripts(replicated, target_role, keep_unanswered).select(
        "*", inline("targets")
    )
    text = substring("transcript", 1, col("end").cast("int")).alias("text")
    return examples.select(
        "conv_id",
        "n_turns",
        text,
        "loss_start",
        "loss_end",
        "is_whole",
        "part",
        "parts",
    )


def parse_turns(example: Column | str) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substring(turn, len(TURN) + 1, length(turn)), TEXT)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(example, _TURN_SUFFIX), ""), parse_turn)


def masked_text() -> Column:
    """Return the unescaped text covered by the loss mask of a row from ``build_prefix_examples``."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def escape(text: Column) -> Column:
    """Escape backslashes and template delimiters, replacing each with a backslash and a letter."""
    for literal, escaped in _ESCAPES.items():
        text = replace(text, lit(literal), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore backslashes and template delimiters. The inverse of ``escape``."""
    for literal, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(literal))
    return text


def _replicate_turns_to_parts(turns: DataFrame, target_role: str) -> DataFrame:
    """Replicate each turn to every part of its conversation, and repartition by ``conv_id`` and ``part``."""
    spark = turns.sparkSession
    reply_count = count_if(col("role") == target_role)
    conv_bytes = F.sum(
        octet_length("role") + octet_length("text") + len(TURN + TEXT + _TURN_SUFFIX)
    )
    num_parts = least(
        ceil(conv_bytes / (_BLOCKS_PER_PART * block_bytes(spark)) * reply_count),
        reply_count,
    )
    long_convs = materialize(
        turns.groupBy("conv_id")
        .agg(num_parts.cast("int").alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = lookup_join(turns, long_convs, "conv_id").fillna({"parts": 1})
    replicated = with_part_counts.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return replicated.repartition(get_shuffle_partitions(spark), "conv_id", "part")


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once per part, with ``targets`` marking where that part's examples end."""
    is_reply = col("role") == target_role
    loss_end = col("end") - len(_TURN_SUFFIX)
    formatted = turns.withColumn("body", escape(col("text"))).withColumn(
        "written",
        concat(lit(TURN), escape(col("role")), lit(TEXT), "body", lit(_TURN_SUFFIX)),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    with_positions = formatted.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("long"),
            "n_replies": count_if(is_reply).over(cumulative_window),
            "end": F.sum(length("written")).over(cumulative_window),
            "is_whole": lead("role").over(turn_window).isNull(),
        }
    )
    loss_start = loss_end - when(is_reply, length("body")).otherwise(0)
    target = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    is_target = is_reply | (col("is_whole") & keep_unanswered)
    belongs_to_part = col("n_replies") % col("parts") == col("part")
    return with_positions.groupBy("conv_id", "part", "parts").agg(
        concat_ws(
            "", sort_array(collect_list(struct("n_turns", "written")))["written"]
        ).alias("transcript"),
        sort_array(collect_list(when(is_target & belongs_to_part, target))).alias(
            "targets"
        ),
    )
