"""Detect hot keys, which have too many rows for one task, and isolate or salt their rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillhouse.session import shuffle_partitions
from tillhouse.sources.tables import create_dataframe

# A key is hot once it exceeds an eighth of an average shuffle partition, so that several smaller keys or
# salt buckets can land in one partition without making it a straggler.
_SALTS_PER_PARTITION = 8
_SAMPLE_FRACTION = 0.02

SALT_COUNT = "_slices"
_HOT_KEY = "_hot_key"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the column ``key``, including null, and the number of salts that each needs.

    Each has more rows than one salt bucket holds, so there are fewer than eight per shuffle
    partition, regardless of the data. That bound makes the list safe to broadcast.
    """

    key: str
    listing: DataFrame

    @classmethod
    def sample(
        cls, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from a sample. Sampling error affects a join's balance but never its result.

        The keys are collected once, so that both sides of a join, and every retry, see the same list.
        """
        return cls.sample_each(df, [key], num_partitions)[0]

    @classmethod
    def sample_each(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> list["HotKeys"]:
        """Detect the hot keys of several columns in one pass over ``df``."""
        if not keys:
            return []
        total_salts = _SALTS_PER_PARTITION * (
            num_partitions or shuffle_partitions(df.sparkSession)
        )
        sampled = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        key_name = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys])
        counts = sampled.groupingSets([[key] for key in keys], *keys).agg(
            key_name.alias("_column"), F.count("*").alias("_rows")
        )
        fraction = F.col("_rows") * len(keys) / counts.agg(F.sum("_rows")).scalar()
        hot_keys = (
            counts.withColumn(SALT_COUNT, F.ceil(fraction * total_salts))
            .filter(F.col(SALT_COUNT) > 1)
            .collect()
        )

        def build_hot_key_df(key: str) -> DataFrame:
            schema = (
                StructType()
                .add(_HOT_KEY, df.schema[key].dataType)
                .add(SALT_COUNT, IntegerType())
            )
            salt_counts = [
                (row[key], row[SALT_COUNT]) for row in hot_keys if row["_column"] == key
            ]
            return create_dataframe(df.sparkSession, salt_counts, schema)

        return [cls(key, build_hot_key_df(key)) for key in keys]

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a hot key."""
        return self._match(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that do not have a hot key."""
        return self._match(df, "left_anti")

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the ``SALT_COUNT`` column, which is 1 for keys that are not hot."""
        return self._match(df, "left").drop(_HOT_KEY).fillna({SALT_COUNT: 1})

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.listing), F.col(self.key).eqNullSafe(F.col(_HOT_KEY)), how
        )


def hash_salt(spread_by: str, salt_count: Column | int) -> Column:
    """Return a salt in ``[0, salt_count)`` that depends only on the ``spread_by`` value."""
    if isinstance(salt_count, int) and salt_count < 1:
        raise ValueError(f"there must be at least 1 salt, not {salt_count}")
    return F.pmod(F.xxhash64(spread_by), F.lit(salt_count)).cast("int")


def join_salt(spread_by: str, salt_count: Column | int) -> Column:
    """Return ``hash_salt`` offset by the input partition id, so that even exact duplicates are spread out.

    Unlike a random number or a row's position, the partition id is stable across task retries.
    """
    return (hash_salt(spread_by, salt_count) + F.spark_partition_id()) % salt_count
