"""Mitigate data skew by splitting hot keys into slices that each fit in one task.

A window or shuffle join sends all rows of a key to one task, and a single IP address can account
for a third of a click log. `Slices.plan` detects such keys in a sample and picks split points along
their sort order. These are embedded in the query as literals, so slice assignment is deterministic
across task retries. Sampling only affects load balancing; results are exact for any split points.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickmill.functions.arrays import constant_array
from clickmill.sources.dataset import create_local_dataframe

_LOGGER = logging.getLogger(__name__)

SLICE = "_slice"

# Keys with fewer rows than this setting are never split, as one task processes them quickly.
HOT_KEY_ROWS_SETTING = "spark.clickmill.minHotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Click data compresses 10x in shuffle files, so partitions are sized by rows rather than by bytes.
_ROWS_PER_TASK = 400_000

# Beyond this many tasks, each task gets more rows instead, up to the configured row limit.
# A key that exceeds the limit is always split.
_PREFERRED_MAX_TASKS = 16_384
TASK_ROWS_SETTING = "spark.clickmill.maxTaskRows"
_DEFAULT_TASK_ROWS = 20_000_000

# Up to _PREFERRED_MAX_TASKS tasks, use several slices per task and a denser sample.
_SLICES_PER_TASK = 4
_SAMPLE_PER_SLICE = 32

# Split points are collected to the driver and sent to every executor. Exceeding this is an error.
_MAX_SPLIT_POINTS = 500_000


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of shuffle tasks: one per core, or full task waves for larger tables."""
    cores = spark.sparkContext.defaultParallelism
    wave = max(min(_shuffle_partitions(spark), n_rows // _hot_key_rows(spark)), cores)
    preferred = min(
        wave * math.ceil(n_rows / _ROWS_PER_TASK / wave), _PREFERRED_MAX_TASKS
    )
    return max(preferred, wave, math.ceil(n_rows / _max_task_rows(spark)))


def is_small(spark: SparkSession, n_rows: int) -> bool:
    """Return whether `n_rows` is small enough for a single task to process quickly."""
    return n_rows <= _hot_key_rows(spark)


@dataclass(frozen=True)
class Slices:
    """The split points for a table's hot keys. Without keys, the whole table is one hot key.

    `cuts` maps each hot key's hash to its split points as JSON; both are in ascending order.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    key_types: tuple[DataType, ...]
    point_type: DataType
    cuts: dict[int, list[str]]
    n_tasks: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        task_rows: float | None = None,
    ) -> "Slices":
        """Detect keys in `df` that exceed the target rows per task and choose their split points.

        This counts the rows, unless `n_rows` is given, and samples the key and order columns, so
        `df` should be cheap to scan. Pass `task_rows` to lower the target for wide rows.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        n_tasks = task_count(spark, n_rows)
        min_hot_rows = _hot_key_rows(spark)
        if task_rows is None:
            task_rows = max(
                n_rows / n_tasks,
                min_hot_rows if keys else min(min_hot_rows, n_rows / 2),
            )
        slice_rows = task_rows / (
            _SLICES_PER_TASK if n_tasks <= _PREFERRED_MAX_TASKS else 1
        )
        points_df = df.select(_point(keys, order).alias("point"))
        hot_key_splits = (
            _sample_split_points(points_df, n_rows, task_rows, slice_rows)
            if n_rows > task_rows
            else []
        )
        _LOGGER.debug(
            "%d hot values of %s in %d rows", len(hot_key_splits), list(keys), n_rows
        )
        return cls(
            keys=tuple(keys),
            order=tuple(order),
            key_types=tuple(df.schema[key].dataType for key in keys),
            point_type=points_df.schema[0].dataType.toNullable(),
            cuts=dict(sorted(hot_key_splits)),
            n_tasks=n_tasks,
        )

    @property
    def any_hot(self) -> bool:
        """Whether any key is split. If not, a regular window or join is safe."""
        return bool(self.cuts) or not self.keys

    @property
    def is_hot(self) -> Column:
        """Whether the row belongs to a hot key."""
        return _key_hash(self.keys).isin(*self.cuts) if self.keys else F.lit(True)

    @property
    def is_on_cut(self) -> Column:
        """Whether the row's key and order values equal the lower bound of its assigned slice."""
        lower_bound = F.get(self._array(self._all_cuts), F.col(SLICE) - 1)
        return lower_bound.eqNullSafe(_point(self.keys, self.order))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice column: the number of split points up to the row, or null for non-hot keys.

        The binary search is unrolled into one projection per comparison, because Spark compiles
        projections but interprets loops over arrays.
        """
        split_points = self._all_cuts
        slice_id = F.col(SLICE)
        sort_key = _point(self.keys, self.order).cast(self.point_type)
        df = df.withColumns({SLICE: F.when(self.is_hot, 0), "_point": sort_key})
        for bit in reversed(range(len(split_points).bit_length())):
            pivot = F.get(
                self._array(split_points[2**bit - 1 :: 2 ** (bit + 1)]), slice_id
            )
            in_upper_half = F.when(pivot <= F.col("_point"), 1).otherwise(0)
            df = df.withColumn(SLICE, 2 * slice_id + in_upper_half)
        return df.drop("_point")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add the slice column to a table with one row per key, replicating hot keys per slice."""
        slices, offset = [], 0
        for key_hash, split_points in self.cuts.items():
            slices += [(key_hash, offset + i) for i in range(len(split_points) + 1)]
            offset += len(split_points)
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        slices_df = F.broadcast(
            create_local_dataframe(df.sparkSession, slices, f"_hash long, {SLICE} int")
        )
        cast_keys = [
            F.col(key).try_cast(dtype) for key, dtype in zip(self.keys, self.key_types)
        ]
        return df.join(slices_df, _key_hash(cast_keys) == F.col("_hash"), "left").drop(
            "_hash"
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition so that each non-hot key and each assigned slice is in a single partition.

        Slices are distributed round-robin, since hash collisions would put several in one task.
        Non-hot keys get negative slice IDs to share that shuffle. Without keys, partition i holds
        slice i.
        """
        if not self.keys:
            return df.repartitionById(len(self._all_cuts) + 1, SLICE)
        if self.any_hot:
            hash_bucket = F.pmod(F.hash(*self.keys), F.lit(self.n_tasks)) - self.n_tasks
            assigned_df = df.withColumn(SLICE, F.coalesce(SLICE, hash_bucket))
            return assigned_df.repartitionById(self.n_tasks, SLICE)
        # Without an explicit count, AQE coalesces partitions by compressed size, oversizing tasks.
        spark = df.sparkSession
        if self.n_tasks > min(
            _shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return df.repartition(self.n_tasks, *self.keys)
        return df.repartition(*self.keys)

    @property
    def _all_cuts(self) -> list[str]:
        return [point for split_points in self.cuts.values() for point in split_points]

    def _array(self, split_points: Sequence[str]) -> Column:
        return constant_array(f"[{','.join(split_points)}]", self.point_type)


def _hot_key_rows(spark: SparkSession) -> int:
    min_hot_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    return max(min(min_hot_rows, _max_task_rows(spark)), 1)


def _max_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a global sort key, key hash first, so one array can hold all keys' split points."""
    return F.struct(_key_hash(keys).alias("_hash"), *order)


def _sample_split_points(
    points_df: DataFrame, n_rows: int, task_rows: float, slice_rows: float
) -> list[tuple[int, list[str]]]:
    """Sample evenly spaced split points, as JSON, for each key estimated to exceed `task_rows`."""
    fraction = min(1.0, _SAMPLE_PER_SLICE / slice_rows)
    stride = max(1, round(slice_rows * fraction))
    boundaries = F.filter("points", lambda _, index: (index + 1) % stride == 0)
    splits_df = (
        points_df.sample(fraction=fraction, seed=0)
        .groupBy(F.col("point._hash").alias("key_hash"))
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .filter(F.size("points") > task_rows * fraction)
        .select(
            "key_hash",
            F.array_distinct(
                F.transform(boundaries, lambda point: F.to_json(point))
            ).alias("cuts"),
        )
    )
    may_exceed_limit = n_rows / slice_rows > _MAX_SPLIT_POINTS
    if (
        may_exceed_limit
        and (splits_df.agg(F.sum(F.size("cuts"))).first()[0] or 0) > _MAX_SPLIT_POINTS
    ):
        raise ValueError(
            f"the hot keys need over {_MAX_SPLIT_POINTS} slices; raise {TASK_ROWS_SETTING}"
        )
    return splits_df.collect()
