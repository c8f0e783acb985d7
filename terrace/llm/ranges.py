"""Range-partition a table using deterministic boundaries that depend only on its keys.

Spark's built-in range partitioning resamples in every job. These boundaries are stable across runs and are
actual keys from the data, so each range can look up the key that immediately precedes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_SAMPLED_KEYS_PER_RANGE = 20


@dataclass(frozen=True)
class KeyRanges:
    """``count`` consecutive key ranges. Every range except the last has an inclusive upper bound."""

    count: int
    _boundaries: Column

    @classmethod
    def of(cls, df: DataFrame, key: Column, max_ranges: int) -> KeyRanges:
        """Split the keys into at most ``max_ranges`` ranges with similar row counts, sampling 20 keys per range."""
        keys = df.select(key.alias("key"))
        sample = keys.orderBy(F.xxhash64("key"), "key").limit(
            max_ranges * _SAMPLED_KEYS_PER_RANGE
        )
        sorted_keys_expr = F.transform(
            F.sort_array(F.collect_list(F.struct("key"))), lambda row: F.to_json(row)
        )
        json_keys = sample.agg(sorted_keys_expr).first()[0]
        bounds = dict.fromkeys(
            json_keys[len(json_keys) * n // max_ranges]
            for n in range(1, max_ranges)
            if json_keys
        )
        # One JSON literal, which Spark folds into a constant, is much cheaper to build than one literal per key.
        return cls(
            len(bounds) + 1,
            F.from_json(
                F.lit(f"[{','.join(bounds)}]"), ArrayType(StructType([*keys.schema]))
            ),
        )

    def boundary(self, index: Column) -> Column:
        """Return the inclusive upper bound of a range, or null for the last range."""
        return F.get(self._boundaries, index)["key"]

    def index(self, key: Column) -> Column:
        """Find the index of the range containing ``key`` by binary search. Nulls sort first."""

        def advance(offset: Column, step: Column) -> Column:
            is_below_key = F.get(self._boundaries, offset + step - 1) < F.struct(
                key.alias("key")
            )
            return F.when(is_below_key, offset + step).otherwise(offset)

        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)
