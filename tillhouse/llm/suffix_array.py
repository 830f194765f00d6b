"""A distributed suffix array and its longest-common-prefix (LCP) intervals, using only DataFrame operations.

The input is a set of symbol sequences in one global position space, separated by gaps. A symbol that occurs
only once cannot be part of a repeat, so it terminates a suffix just like the end of its sequence.

Suffixes are sorted by prefix doubling (Manber and Myers): pass k orders the remaining ties by their next
2**k symbols, and a suffix is excluded from later passes once its rank is final. The intervals are then refined
from the same tables in reverse order (Apostolico, Iliopoulos, Landau, Schieber and Vishkin). Both phases take
O(log L) passes, where L is the length of the longest repeat.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_all
from tillhouse.operators.joins import merge_join
from tillhouse.workspace import materialize

_END = -1
_HASH_CELL_BITS = 48
_MAX_SINGLE_TASK_TIES = 50_000
_BRANCH_KEYS = ("first", "lcp", "name")
# The root interval covers all suffixes and has an LCP of 0.
_ROOT = {"left": 0, "right": 2**62, "first": -1}


@dataclass(frozen=True)
class Level:
    """The ``suffixes`` sorted by pass k, and the number of remaining ``ties``.

    ``rank`` counts the suffixes with a smaller prefix of 2**k symbols, and ``size`` those with an equal prefix.
    A suffix is ``tied`` if it has at least that many symbols and shares the prefix with another suffix.
    """

    suffixes: DataFrame
    ties: int

    @classmethod
    def store(cls, ranked_df: DataFrame, tied: Column) -> "Level":
        """Materialize a pass in the shared directory, counting ties during the write."""
        observation = Observation()
        suffixes = ranked_df.select(
            "position", "offset", "rank", "size", tied.alias("tied")
        )
        materialized_df = materialize(
            suffixes.observe(observation, F.count_if("tied").alias("ties")), "suffixes"
        )
        return cls(materialized_df, observation.get["ties"])

    @property
    def has_few_ties(self) -> bool:
        """Whether the tied suffixes fit in a single task. True for most passes, since long repeats are rare."""
        return self.ties <= _MAX_SINGLE_TASK_TIES

    def tied(self) -> DataFrame:
        """Return the suffixes to sort in the next pass."""
        return self.suffixes.filter("tied")

    def settled(self) -> DataFrame:
        """Return the suffixes whose rank is final."""
        return self.suffixes.filter("not tied")


@dataclass(frozen=True)
class SuffixArray:
    """The materialized passes of a suffix sort. Each re-ranks the previous pass's ties, and the last has no ties."""

    levels: list[Level]

    @classmethod
    def build(cls, symbols: DataFrame) -> "SuffixArray":
        """Sort the suffixes of ``symbols``.

        Each row has a ``position``, an ``offset`` within its sequence, and a ``symbol`` struct whose first field is
        a uniformly distributed 64-bit ``hash``.
        """
        unsorted_df = symbols.select(
            "position", "offset", F.lit(0).alias("rank"), F.col("symbol").alias("next")
        )
        ranked_df = _sort_buckets(
            unsorted_df, F.shiftright("next.hash", _HASH_CELL_BITS), least_size=2
        )
        levels = [Level.store(ranked_df, tied=F.lit(True))]
        range_key = F.shiftright("next", levels[0].ties.bit_length() // 2)
        while levels[-1].ties or len(levels) == 1:
            paired_df = _with_next_rank(levels)
            ranked_df = (
                _sort_in_one_task(paired_df)
                if levels[-1].has_few_ties
                else _sort_buckets(paired_df, range_key)
            )
            levels.append(
                Level.store(ranked_df, tied=(F.col("size") > 1) & F.col("next_tied"))
            )
        return cls(levels)

    def ranks(self) -> DataFrame:
        """Return the ``position`` and ``rank`` of every suffix. Equal suffixes share their minimum rank."""
        return union_all(level.settled() for level in self.levels).select(
            "position", "rank"
        )

    def intervals(self) -> DataFrame:
        """Return the LCP intervals, with one row per child.

        The suffixes ranked ``left`` to ``right`` share ``lcp`` symbols, and the earliest starts at ``first``. A child
        is a single suffix or a nested interval, identified by the ``position`` and ``offset`` of its earliest suffix.
        """
        children = None
        for level in reversed(range(len(self.levels) - 1)):
            # These suffixes share fewer than 2**(level + 1) symbols with any other, so higher levels skipped them.
            new_suffixes = (
                self.levels[level + 1]
                .settled()
                .selectExpr(
                    "position",
                    "offset",
                    "rank as low",
                    "rank + size - 1 as high",
                    "0 as lcp",
                )
            )
            root_children = new_suffixes.withColumns(
                {name: F.lit(value).cast("bigint") for name, value in _ROOT.items()}
            )
            children = (
                root_children
                if children is None
                else children.unionByName(root_children)
            )
            children = materialize(
                _refine_intervals(children, self.levels[level], 2**level), "intervals"
            )
        return children.filter("lcp > 0").drop("low", "high")


def _with_next_rank(levels: list[Level]) -> DataFrame:
    """Join each tied suffix to the rank of the suffix that follows the prefix compared so far."""
    last_level = levels[-1]
    step = 2 ** (len(levels) - 1)
    current_ranks = union_all(
        [*(level.settled() for level in levels[1:-1]), last_level.suffixes]
    )
    next_ranks = current_ranks.filter(f"offset >= {step}").selectExpr(
        f"position - {step} as position", "rank as next", "tied as next_tied"
    )
    return merge_join(last_level.tied(), next_ranks, "position", "left").fillna(
        {"next": _END, "next_tied": False}
    )


def _sort_in_one_task(suffixes: DataFrame) -> DataFrame:
    """Re-rank suffixes like ``_sort_buckets``, using a single partition for small inputs."""
    window = Window.partitionBy("rank").orderBy("next")
    tie_count = F.count("*").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return suffixes.repartition(1).withColumns(
        {"rank": F.col("rank") + F.rank().over(window) - 1, "size": tie_count}
    )


def _sort_buckets(
    suffixes: DataFrame, range_key: Column, least_size: int = 1
) -> DataFrame:
    """Increase each ``rank`` by the number of same-rank suffixes with a smaller ``next``, and count the ties.

    Only aggregated counts are sorted. A rank can still have many distinct ``next`` values, so ``range_key`` splits
    them into ranges of about sqrt(n) for n suffixes. A window partition holds one range, or one total per range.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    pair_counts = (
        suffixes.groupBy("rank", "next")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= least_size)
    )
    pair_counts = pair_counts.withColumn("cell", range_key)
    range_counts = pair_counts.groupBy("rank", "cell").agg(F.sum("size").alias("size"))
    range_starts = range_counts.select(
        "rank",
        "cell",
        sum_preceding(Window.partitionBy("rank").orderBy("cell")).alias("start"),
    )
    delta = F.col("start") + sum_preceding(
        Window.partitionBy("rank", "cell").orderBy("next")
    )
    rank_deltas = merge_join(pair_counts, range_starts, ["rank", "cell"]).select(
        "rank", "next", "size", delta.alias("move")
    )
    return merge_join(suffixes.drop("size"), rank_deltas, ["rank", "next"]).withColumn(
        "rank", F.expr("rank + move")
    )


def _refine_intervals(children: DataFrame, level: Level, step: int) -> DataFrame:
    """Group an interval's children that share their next ``step`` symbols into a new nested interval.

    The number of children is less than ``2 * level.ties``.
    """
    prefix_ranks = level.tied().selectExpr("position as beyond", "rank as name")
    if level.has_few_ties:
        children = children.coalesce(1)
        prefix_ranks = prefix_ranks.coalesce(1)
    joined_df = merge_join(
        children.selectExpr("*", "position + lcp as beyond"),
        prefix_ranks,
        "beyond",
        "left",
    )
    joined_df = joined_df.withColumn(
        "name", F.expr(f"coalesce(name, {_END} - position)")
    )
    nested_df = (
        _with_nested_in_one_task(joined_df)
        if level.has_few_ties
        else _with_nested(joined_df)
    )

    # If the parent has other children, the earliest member also stays in it to represent the nested interval.
    is_representative = F.expr(
        "position = nested.first and nested.right - nested.left < `right` - `left`"
    )
    move_flags = F.when(is_representative, F.lit([False, True])).otherwise(
        F.array(F.col("nested").isNotNull())
    )
    return nested_df.select("*", F.explode(move_flags).alias("moves")).selectExpr(
        "position",
        "offset",
        "if(moves, low, coalesce(nested.left, low)) as low",
        "if(moves, high, coalesce(nested.right, high)) as high",
        f"if(moves, lcp + {step}, lcp) as lcp",
        *[
            f"if(moves, nested.{bound}, `{bound}`) as `{bound}`"
            for bound in ("left", "right", "first")
        ],
    )


def _with_nested(children: DataFrame) -> DataFrame:
    """Add the ``nested`` interval bounds to each child that shares its prefix rank (``name``) with a sibling."""
    bounds_df = (
        children.filter("name >= 0")
        .groupBy(*_BRANCH_KEYS)
        .agg(_nested_bounds(lambda agg: agg))
        .dropna()
    )
    # A struct join key forces a new shuffle on both sides, which lets Spark split a skewed interval.
    join_key = F.struct(*_BRANCH_KEYS).alias("branch")
    return merge_join(
        children.select("*", join_key),
        bounds_df.select(join_key, "nested"),
        "branch",
        "left",
    )


def _with_nested_in_one_task(children: DataFrame) -> DataFrame:
    return children.select(
        "*", _nested_bounds(lambda agg: agg.over(Window.partitionBy(*_BRANCH_KEYS)))
    )


def _nested_bounds(per_branch: Callable[[Column], Column]) -> Column:
    bounds = {"left": F.min("low"), "right": F.max("high"), "first": F.min("position")}
    nested = F.struct(
        *[per_branch(bound).alias(name) for name, bound in bounds.items()]
    )
    return F.when(per_branch(F.count("*")) > 1, nested).alias("nested")
