"""Process one column in Python while passing the remaining columns through unchanged."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm.ragged import from_binary, run_start_mask
from clickmill.sources.dataset import require_columns

# The target column as non-null binary. If a result includes this column, it replaces the original.
BODY = "body"

# Result key for each output row's input row index. Present when rows do not map one-to-one.
ORIGIN = "origin"

Columns = Mapping[str, Any]

_PASSTHROUGH = "carried"
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PackedTable:
    """A DataFrame and the name of the column to process.

    The other columns are packed by position into a passthrough struct to avoid name collisions.
    """

    source: DataFrame
    column: str

    def pack(self, id_column: str | None = None) -> DataFrame:
        """Select the body, the passthrough struct and, optionally, an id column cast to long."""
        names = self.source.columns
        require_columns(names, filter(None, [self.column, id_column]), "the input")
        fields = [F.col(f"c{i}") for i in range(len(names))]
        body_index = names.index(self.column)
        body = F.coalesce(fields[body_index].cast("binary"), F.lit(b""))
        fields[body_index] = fields[body_index].isNotNull().alias(f"c{body_index}")
        ids = (
            [fields[names.index(id_column)].cast("long").alias(id_column)]
            if id_column
            else []
        )
        positional_df = self.source.toDF(*(f"c{i}" for i in range(len(names))))
        return positional_df.select(
            *ids, body.alias(BODY), F.struct(*fields).alias(_PASSTHROUGH)
        )

    def schema(self, ddl: str) -> StructType:
        """Return the result schema: the passthrough struct plus the columns defined in `ddl`."""
        return StructType(
            [self.pack().schema[_PASSTHROUGH], *StructType.fromDDL(ddl)]
        ).toNullable()

    def unpack(self, result_df: DataFrame) -> DataFrame:
        """Restore the source columns and append the computed ones. Null bodies stay null."""
        added_names = [
            name for name in result_df.columns if name not in (_PASSTHROUGH, BODY)
        ]
        reserved_names = {name.lower() for name in added_names}
        restored: list[Column] = []
        for i, field in enumerate(self.source.schema):
            passthrough = F.col(_PASSTHROUGH)[f"c{i}"]
            if field.name.lower() in reserved_names:
                continue
            if field.name != self.column:
                restored.append(passthrough.alias(field.name))
            elif BODY in result_df.columns:
                dtype = "binary" if field.dataType.typeName() == "binary" else "string"
                restored.append(
                    F.when(passthrough, F.col(BODY).cast(dtype)).alias(field.name)
                )
        return result_df.select(*restored, *added_names)

    def builder(self, ddl: str) -> Callable[[pa.Table, Columns], pa.Table]:
        """Return an executor-side function that combines computed and passthrough columns."""
        schema = to_arrow_schema(self.schema(ddl))

        def build_result(packed: pa.Table, computed: Columns) -> pa.Table:
            passthrough = packed[_PASSTHROUGH].cast(schema.field(_PASSTHROUGH).type)
            if ORIGIN in computed:
                passthrough = passthrough.take(pa.array(computed[ORIGIN], pa.int64()))
            return pa.table({**computed, _PASSTHROUGH: passthrough}, schema)

        return build_result


def passthrough_struct(df: DataFrame, *excluded: str) -> Column:
    """Build a struct of all columns except `excluded`, whose names must be lowercase."""
    names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return F.struct(*[f"`{name}`" for name in names])


def map_column(
    df: DataFrame,
    column: str,
    make_mapper: Callable[[], Callable[[pa.Array], Columns]],
    ddl: str,
) -> DataFrame:
    """Compute the columns defined in `ddl` from the bytes of `column`, a few megabytes at a time.

    Each task calls `make_mapper` once to create its mapping function.
    """
    packed = PackedTable(df, column)
    build_result = packed.builder(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        for batch in split_batches(batches):
            yield from build_result(pa.table(batch), mapper(batch[BODY])).to_batches()

    return packed.unpack(packed.pack().mapInArrow(map_batches, packed.schema(ddl)))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split packed batches by body size to limit the memory used by intermediate arrays."""
    for batch in batches:
        _, offsets = from_binary(batch[BODY])
        starts = np.flatnonzero(run_start_mask(offsets[:-1] // _BATCH_BYTES))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
