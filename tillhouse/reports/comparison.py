"""Compare the results and runtimes of the baseline and tuned reports."""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_all
from tillhouse.reports.baseline import run_baseline_report
from tillhouse.reports.gold import (
    DAILY_SUMMARY,
    TOP_CUSTOMERS,
    GoldOutputs,
    run_gold_report,
)
from tillhouse.reports.summary import SUMMARY_KEYS

DEFAULT_REPEATS = 3

# One cent, plus a margin for floating-point error when the difference is exactly one cent.
_REVENUE_TOLERANCE = 0.010001


def compare_outputs(baseline: GoldOutputs, tuned: GoldOutputs) -> DataFrame:
    """Return the baseline and tuned row counts and the number of mismatched groups for each report.

    A group is mismatched if it is missing or duplicated on either side, if a count differs, or if revenue
    differs by more than a cent. Order id lists, row order and column order are ignored.
    """
    differences = {
        DAILY_SUMMARY: _compare(
            baseline.daily_summary,
            tuned.daily_summary,
            keys=SUMMARY_KEYS,
            revenue="total_revenue",
            counts=["order_count", "distinct_customers"],
        ),
        TOP_CUSTOMERS: _compare(
            baseline.top_customers,
            tuned.top_customers,
            keys=["customer_id", "segment"],
            revenue="customer_revenue",
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("report_name"), "*")
        for name, df in differences.items()
    )


def compare_runtimes(
    spark: SparkSession, base_path: str, repeats: int = DEFAULT_REPEATS
) -> DataFrame:
    """Benchmark both versions on ``<base_path>/raw`` and return one row with runtimes, speedup and mismatch count.

    Each version runs once to warm up the session, then ``repeats`` more times to measure its median runtime.
    """
    if repeats < 1:
        raise ValueError(f"repeats must be at least 1, not {repeats}")
    _, *trials = (
        (run_gold_report(spark, base_path), run_baseline_report(spark, base_path))
        for _ in range(repeats + 1)
    )
    tuned_seconds, baseline_seconds = (
        median(run.elapsed_seconds for run in runs) for runs in zip(*trials)
    )
    tuned, baseline = trials[-1]
    return compare_outputs(baseline.outputs, tuned.outputs).agg(
        F.lit(baseline_seconds).alias("baseline_seconds"),
        F.lit(tuned_seconds).alias("tuned_seconds"),
        F.lit(baseline_seconds / tuned_seconds).alias("speedup"),
        F.lit(100 * (1 - tuned_seconds / baseline_seconds)).alias("gain_percent"),
        F.sum("differing_rows").alias("differing_rows"),
    )


def _compare(
    baseline: DataFrame,
    tuned: DataFrame,
    keys: Sequence[str],
    revenue: str,
    counts: Sequence[str] = (),
) -> DataFrame:
    measures = [revenue, *counts]
    combined = union_all(
        df.select(*keys, *measures, F.lit(is_tuned).alias("is_tuned"))
        for df, is_tuned in ((baseline, False), (tuned, True))
    )
    baseline_count = F.count_if(~F.col("is_tuned"))
    tuned_count = F.count_if("is_tuned")
    is_mismatch = (baseline_count != 1) | (tuned_count != 1)
    for name in measures:
        tolerance = _REVENUE_TOLERANCE if name == revenue else 0
        is_mismatch |= (F.count(name) == 1) | (F.max(name) - F.min(name) > tolerance)
    groups = combined.groupBy(*keys).agg(
        baseline_count.alias("baseline_rows"),
        tuned_count.alias("tuned_rows"),
        is_mismatch.alias("differs"),
    )
    return groups.agg(
        F.zeroifnull(F.sum("baseline_rows")).alias("baseline_rows"),
        F.zeroifnull(F.sum("tuned_rows")).alias("tuned_rows"),
        F.count_if("differs").alias("differing_rows"),
    )
