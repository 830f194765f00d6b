"""Format chosen and rejected conversations for preference training, without leaving the JVM.

The common prefix of a pair's two conversations is rendered once as the prompt. The remaining turns on each side
form its completion, with a character-level loss mask covering the assistant's text and end-of-turn markers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import merge_join

DEFAULT_TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``before_role``, the role, ``after_role``, the text, ``end_of_turn`` and ``separator``.

    Defaults to the ChatML format.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = DEFAULT_TURNS_PER_ROW,
) -> DataFrame:
    """Return a row per ``pair_id`` with its ``prompt``, both completions, their loss masks and turn counts.

    ``turns`` has one row per ``pair_id``, ``side`` ("chosen" or "rejected") and ``turn``, with its ``role`` and
    ``text``. Two turns match if their role and text are equal. A mask lists zero-based, half-open spans (``start``,
    ``end``) in code points of its completion. Identical conversations have empty completions, and a pair with a
    missing side has an empty prompt.

    To bound task memory, each side is split into chunks of ``turns_per_row`` turns. Longer pairs span multiple
    rows, which should be concatenated in ``part`` order. Turn numbers only define the order within a side, so they
    may start anywhere and have gaps.

    A null text is treated as empty and a null role as "unknown". A null turn number sorts last in its side.
    Identical rows are deduplicated, and distinct rows with the same turn number are ordered by role and text.
    Rows with a null ``pair_id`` or an invalid side are dropped.
    """
    parts = _chunk_turns(turns, turns_per_row)
    # Find each pair's first differing part from part numbers only, so the window does not shuffle the text.
    part_numbers = parts.selectExpr(
        "pair_id", "part", "if(chosen != rejected, part, null) as fork"
    )
    divergence_points = part_numbers.withColumn(
        "fork", F.min("fork").over(Window.partitionBy("pair_id"))
    )

    turn_matches = F.zip_with(
        "chosen", "rejected", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = F.array_position(F.array_append(turn_matches, False), False) - 1
    with_prompt_turns = parts.join(divergence_points, ["pair_id", "part"]).withColumn(
        "prompt_turns",
        F.when(F.col("part") > F.col("fork"), 0).otherwise(prefix_length).cast("int"),
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in _SIDES
    }
    return with_prompt_turns.select(
        "pair_id",
        "part",
        _render(F.slice("chosen", 1, F.col("prompt_turns")), template).alias("prompt"),
        *[_render(completions[side], template).alias(side) for side in _SIDES],
        *[_mask(completions[side], template).alias(f"{side}_mask") for side in _SIDES],
        "prompt_turns",
        *[F.size(completions[side]).alias(f"{side}_turns") for side in _SIDES],
    )


def _chunk_turns(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Split each side's ordered turns into chunks of ``chunk_size``, with one row per ``pair_id`` and ``part``."""
    turn_number = F.coalesce("turn", F.lit(_LAST_TURN)).alias("number")
    message = F.struct(
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn = F.struct(turn_number, message.alias("said"))
    buckets = (
        turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin(*_SIDES))
        .groupBy(
            "pair_id",
            F.expr(f"coalesce(turn div {chunk_size:d}, {_LAST_TURN}) as stretch"),
        )
        .agg(
            *[
                F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))[
                    "said"
                ].alias(side)
                for side in _SIDES
            ]
        )
    )
    # Each bucket of turn numbers (``stretch``) is sorted independently; the window needs only sizes to compute offsets.
    preceding = (
        Window.partitionBy("pair_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = buckets.select(
        "pair_id", "stretch", *[F.size(side).alias(side) for side in _SIDES]
    )
    offsets = sizes.select(
        "pair_id",
        "stretch",
        *[
            F.zeroifnull(F.sum(side).over(preceding)).alias(f"before_{side}")
            for side in _SIDES
        ],
    )

    def get_part_numbers(side: str) -> Column:
        return F.expr(
            f"transform({side}, (said, place) -> coalesce((before_{side} + place) div {chunk_size:d}, 0))"
        )

    def filter_to_part(side: str) -> Column:
        return F.expr(
            f"filter({side}, (said, place) -> (before_{side} + place) div {chunk_size:d} = part) as {side}"
        )

    return (
        merge_join(buckets, offsets, ["pair_id", "stretch"])
        .withColumn("part", F.explode(F.array_union(*map(get_part_numbers, _SIDES))))
        .groupBy("pair_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("stretch", *map(filter_to_part, _SIDES)))
            ).alias("pieces")
        )
        .select(
            "pair_id",
            "part",
            *[F.flatten(f"pieces.{side}").alias(side) for side in _SIDES],
        )
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.separator)
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(_render_header(turn, template), turn["text"], suffix),
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from lengths alone, so template markers inside a text cannot shift them."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.end_of_turn)
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, add_turn)["spans"]
