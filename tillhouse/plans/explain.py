"""Inspect a query's physical plan for common performance problems."""

import contextlib
import io
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanWarning:
    """A plan pattern that may indicate a performance problem, with advice on fixing it."""

    name: str
    pattern: str
    advice: str


PLAN_WARNINGS = (
    PlanWarning(
        "python_udf",
        r"(Batch|Arrow)EvalPython",
        "Rows travel to a Python worker and back. Use built-in functions where they can do the job.",
    ),
    PlanWarning(
        "shuffle_join",
        r"SortMergeJoin|ShuffledHashJoin",
        "Both sides meet by key. Fine if they are summed up or salted first; else a hot key is a straggler.",
    ),
    PlanWarning(
        "all_pairs",
        r"CartesianProduct|BroadcastNestedLoopJoin",
        "Every row meets every other. Give the join an equality condition.",
    ),
    PlanWarning(
        "single_task",
        r"Coalesce 1\b",
        "The whole stage runs in one task. Size the output by volume, or use write_single_file.",
    ),
    PlanWarning(
        "collected_list",
        r"collect_(list|set)\(",
        "A whole group is held in memory. Bound it first, as collect_smallest does.",
    ),
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text without running the query."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_plan_warnings(df: DataFrame) -> list[PlanWarning]:
    """Return the ``PLAN_WARNINGS`` that match the physical plan of ``df``."""
    plan = get_physical_plan(df)
    return [warning for warning in PLAN_WARNINGS if re.search(warning.pattern, plan)]
