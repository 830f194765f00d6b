"""Joins of a large, skewed fact table to its dimensions.

Jobs use ``star_join`` and ``lookup_join``, which choose a strategy from measured table sizes. The
strategies can also be called directly. All of them return the same rows as a plain equi-join.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import SALT_COUNT, HotKeys, join_salt
from tillhouse.plans.sizes import (
    BROADCAST_LIMIT_BYTES,
    KEY_LIST_LIMIT_BYTES,
    fits_broadcast,
    get_bytes_per_task,
)
from tillhouse.session import run_concurrently, scoped_settings
from tillhouse.sources.files import MIB

JoinType = Literal["inner", "left"]

DEFAULT_SALTS = 8

_SALT = "_salt"


def star_join(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    spread_by: str,
    how: JoinType = "inner",
    history: DataFrame | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``fact`` to ``dimensions``, keyed by join column, with one scan of ``fact`` and no stragglers.

    Dimensions of at most ``limit_bytes`` are broadcast. The others are shuffled, with their hot keys salted by
    the ``spread_by`` column. One sampling pass detects the hot keys for all of them. If ``fact`` is expensive to
    compute, pass a table with a similar key distribution as ``history`` to sample that instead.
    """
    checks = [
        partial(fits_broadcast, dimension, limit_bytes)
        for dimension in dimensions.values()
    ]
    shuffle_keys = [
        key
        for key, fits in zip(dimensions, run_concurrently(fact.sparkSession, *checks))
        if not fits
    ]
    hot_keys = dict(
        zip(
            shuffle_keys,
            HotKeys.sample_each(fact if history is None else history, shuffle_keys),
        )
    )
    joined = fact
    for key, dimension in dimensions.items():
        if key in hot_keys:
            joined = hot_salted_join(
                joined, dimension, hot_keys[key], spread_by=spread_by, how=how
            )
        else:
            joined = joined.join(F.broadcast(dimension), key, how)
    return joined


def lookup_join(
    fact: DataFrame, dimension: DataFrame, key: str, *, spread_by: str, **options
) -> DataFrame:
    """Run ``star_join`` with a single dimension."""
    return star_join(fact, {key: dimension}, spread_by=spread_by, **options)


def broadcast_if_small(
    dimension: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Mark ``dimension`` for broadcast if it passes the size check; otherwise force a sort-merge join.

    Sufficient for joins without hot keys. ``size_proxy`` is a table at least as large that is cheaper to measure.
    """
    fits = fits_broadcast(dimension if size_proxy is None else size_proxy)
    return F.broadcast(dimension) if fits else dimension.hint("merge")


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, with a lower limit for ``keys`` that grow with the table they are joined to."""
    return (
        F.broadcast(keys)
        if fits_broadcast(keys, KEY_LIST_LIMIT_BYTES)
        else keys.hint("merge")
    )


def label_join(
    fact: DataFrame, labels: Mapping[str, DataFrame], *, spread_by: str, **options
) -> DataFrame:
    """Run ``star_join`` with a lower broadcast limit, for ``labels`` derived from ``fact`` that grow with it."""
    return star_join(
        fact, labels, spread_by=spread_by, limit_bytes=KEY_LIST_LIMIT_BYTES, **options
    )


def merge_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, so that neither side has to fit in memory.

    With adaptive query execution enabled, Spark splits skewed partitions of this join at runtime.
    """
    return left.join(right.hint("merge"), key, how)


def skew_join_settings(
    fact: DataFrame, most_bytes: int = 64 * MIB
) -> AbstractContextManager[None]:
    """Return a context manager that enables adaptive skew joins, with partition sizes tuned to ``fact``.

    By default Spark does not split partitions under 256 MiB, however far they exceed the median.
    """
    partition_bytes = get_bytes_per_task(fact, most_bytes)
    settings = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.skewJoin.enabled": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
    }
    return scoped_settings(fact.sparkSession, settings)


def hot_broadcast_join(
    fact: DataFrame, dimension: DataFrame, hot_keys: HotKeys, how: JoinType = "inner"
) -> DataFrame:
    """Use a broadcast join for hot keys and a sort-merge join for the rest, at the cost of scanning ``fact`` twice.

    The dimension rows for the hot keys are broadcast, so check their size first.
    """
    _validate_join_type(how)
    hot_df = hot_keys.hot_rows(fact).join(
        F.broadcast(hot_keys.hot_rows(dimension)), hot_keys.key, how
    )
    return hot_df.unionByName(
        merge_join(
            hot_keys.other_rows(fact), hot_keys.other_rows(dimension), hot_keys.key, how
        )
    )


def hot_salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    *,
    spread_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Run a shuffle join that salts hot keys in proportion to their frequency and replicates only those keys."""
    salted = (
        hot_keys.with_slices(fact)
        .withColumn(_SALT, join_salt(spread_by, F.col(SALT_COUNT)))
        .drop(SALT_COUNT)
    )
    return _join_on_salt(salted, hot_keys.with_slices(dimension), hot_keys.key, how)


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    salts: int = DEFAULT_SALTS,
    how: JoinType = "inner",
) -> DataFrame:
    """Run a shuffle join that splits every key into ``salts`` salt buckets.

    This needs no key statistics, but replicates the whole dimension ``salts`` times.
    """
    salted = fact.withColumn(_SALT, join_salt(spread_by, salts))
    return _join_on_salt(
        salted, dimension.withColumn(SALT_COUNT, F.lit(salts)), key, how
    )


def _join_on_salt(
    salted: DataFrame, dimension: DataFrame, key: str, how: JoinType
) -> DataFrame:
    """Replicate each dimension row for every salt of its key, then join on key and salt."""
    _validate_join_type(how)
    replicated = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1))
    ).drop(SALT_COUNT)
    # The optimizer's size estimate ignores the replication, so without the hint it might broadcast this side.
    return salted.join(replicated.hint("merge"), [key, _SALT], how).drop(_SALT)


def _validate_join_type(how: str) -> None:
    if how not in get_args(JoinType):
        raise ValueError(f"a join that splits keys is 'inner' or 'left', not {how!r}")
