"""Compute `lead` over a global ordering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.slices import SLICE, Slices

# Ranges may exceed the requested row count to keep the planned task count within this limit.
_MAX_TASKS = 100_000


def with_next(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], task_rows: int
) -> DataFrame:
    """Add `next`, a struct of the given columns from the following row; null for the last row.

    Rows are range-partitioned into slices of fewer than `task_rows` rows. Each slice's first row is
    replicated to the previous slice, so only one shuffle is needed. Rows that tie on `order_by`
    should have equal values in `columns`. The sort columns are scanned two more times, for counting
    and sampling.
    """
    n_rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_slice = max(min(task_rows, 2 * n_rows / cores), n_rows / _MAX_TASKS, 1)
    slices = Slices.plan(df.select(*order_by), [], order_by, n_rows, rows_per_slice)
    replica_flags = F.when(slices.is_on_cut, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    replicated = slices.assign(df).withColumn("_is_lent", F.explode(replica_flags))
    assigned = replicated.withColumn(
        SLICE, F.col(SLICE) - F.col("_is_lent").cast("int")
    )
    next_row = F.lead(F.struct(*columns)).over(
        Window.partitionBy(SLICE).orderBy(*order_by)
    )
    paired = slices.spread(assigned).withColumn("next", next_row)
    return paired.filter(~F.col("_is_lent")).drop(SLICE, "_is_lent")
