"""Deterministic pseudorandom column expressions.

Values are derived from a hash of the row id, so unlike ``rand`` they do not change with partitioning
or task retries.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns keyed on ``id_column``. Streams with different names are independent."""

    id_column: str
    seed: int = 0

    def fraction(self, stream: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return F.shiftrightunsigned(self._bits(stream), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def chance(self, stream: str, probability: float) -> Column:
        """Return a boolean that is true with the given probability."""
        return self.fraction(stream) < probability

    def between(self, stream: str, low: float, high: float) -> Column:
        """Return a uniformly distributed double between ``low`` and ``high``."""
        return low + self.fraction(stream) * (high - low)

    def integer(self, stream: str, low: int, high: int | Column) -> Column:
        """Return a random bigint between ``low`` and ``high``, inclusive."""
        return low + F.pmod(self._bits(stream), F.lit(high - low + 1))

    def choice(self, stream: str, options: Sequence[str]) -> Column:
        """Return a value sampled uniformly from ``options``."""
        return F.element_at(
            F.lit(list(options)), self.integer(stream, 1, len(options)).cast("int")
        )

    def day(self, stream: str, start_date: date, num_days: int) -> Column:
        """Return a random date from the ``num_days`` days starting at ``start_date``."""
        return F.date_add(
            F.lit(start_date), self.integer(stream, 0, num_days - 1).cast("int")
        )

    def _bits(self, stream: str) -> Column:
        stream_seed = zlib.crc32(f"{self.seed}:{stream}".encode())
        return F.xxhash64(
            F.col(self.id_column).cast("bigint"), F.lit(stream_seed).cast("bigint")
        )
