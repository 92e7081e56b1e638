"""Pass wide numeric DataFrames to Python as Arrow batches."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow`, packing numeric columns of the same type into one array for transfer.

    `func` receives the original columns. When Spark builds a batch, the overhead per column of a
    row is far higher than the overhead per array element.
    """
    names = df.columns
    indices_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        indices_by_type[field.dataType if is_numeric else index].append(index)
    column_groups = list(indices_by_type.values())

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {}
        for group, column in zip(column_groups, batch.columns):
            if len(group) == 1:
                columns[group[0]] = column
            else:
                values, row_offsets = column.flatten(), np.arange(len(column)) * len(
                    group
                )
                columns |= {
                    index: values.take(row_offsets + i) for i, index in enumerate(group)
                }
        return pa.record_batch([columns[index] for index in range(len(names))], names)

    packed_cols = [
        F.array(*[df[i] for i in group]) if len(group) > 1 else df[group[0]]
        for group in column_groups
    ]
    packed_df = df.select(
        *[column.alias(f"_{index}") for index, column in enumerate(packed_cols)]
    )
    return packed_df.mapInArrow(
        lambda batches: func(map(unpack_batch, batches)), schema
    )
