"""Benchmark skewed join strategies to find the best fit for the data and the cluster."""

import time
from collections import defaultdict
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import joins
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.plans.sizes import BROADCAST_LIMIT_BYTES, fits_broadcast, measure_bytes
from tillhouse.session import scoped_settings
from tillhouse.sources.tables import create_dataframe

TIMED = "timed"
TOO_LARGE = "too large to broadcast"

_BENCHMARK_SCHEMA = "strategy string, status string, joined_rows bigint, checksum bigint, seconds double, speedup double"


def compare_join_strategies(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    spread_by: str,
    repeats: int = 3,
) -> DataFrame:
    """Return the row count, checksum, runtime and speedup over the plain join for each inner join strategy.

    Row counts and checksums must match across strategies. The strategies run round-robin, once as a warm-up and
    then ``repeats`` times, and the median runtime is reported. Strategies that exceed the broadcast limit are
    skipped and flagged in ``status``. Hot keys are sampled up front, so sampling is excluded from the timings.
    """
    if repeats < 1:
        raise ValueError(f"repeats must be at least 1, not {repeats}")
    hot_keys = HotKeys.sample(fact_df, join_key)
    strategies = {
        "plain": joins.merge_join(fact_df, dim_df, join_key),
        "adaptive_merge": joins.merge_join(fact_df, dim_df, join_key),
        "salted": joins.salted_join(fact_df, dim_df, join_key, spread_by=spread_by),
        "hot_keys_salted": joins.hot_salted_join(
            fact_df, dim_df, hot_keys, spread_by=spread_by
        ),
        "hot_keys_broadcast": joins.hot_broadcast_join(fact_df, dim_df, hot_keys),
        "broadcast": fact_df.join(F.broadcast(dim_df), join_key),
    }
    can_broadcast = {
        "hot_keys_broadcast": measure_bytes(hot_keys.hot_rows(dim_df))
        <= BROADCAST_LIMIT_BYTES,
        "broadcast": fits_broadcast(dim_df),
    }
    results, timings = {}, defaultdict(list)
    for name in [name for name in strategies if can_broadcast.get(name, True)] * (
        repeats + 1
    ):
        # Enable AQE skew join handling for one strategy only, so each timing measures a single mitigation.
        aqe_config = {"spark.sql.adaptive.skewJoin.enabled": name == "adaptive_merge"}
        with joins.skew_join_settings(fact_df), scoped_settings(
            fact_df.sparkSession, aqe_config
        ):
            start_time = time.perf_counter()
            results[name] = _compute_count_and_checksum(strategies[name])
            timings[name].append(time.perf_counter() - start_time)

    def build_result_row(name: str) -> tuple:
        if name not in results:
            return name, TOO_LARGE, None, None, None, None
        seconds = median(timings[name][1:])
        return (
            name,
            TIMED,
            *results[name],
            seconds,
            median(timings["plain"][1:]) / seconds,
        )

    return create_dataframe(
        fact_df.sparkSession, map(build_result_row, strategies), _BENCHMARK_SCHEMA
    )


def _compute_count_and_checksum(joined_df: DataFrame) -> tuple[int, int]:
    # Sum the hashes as decimals to avoid overflow. Unlike with XOR, duplicate rows do not cancel out.
    hash_sum_expr = F.sum(F.hash(*joined_df.columns).cast("decimal(10, 0)"))
    row_count, hash_total = joined_df.agg(
        F.count("*"), F.zeroifnull(hash_sum_expr)
    ).first()
    return row_count, int(hash_total) % 2**63
