"""Read and write Feather (Arrow IPC) files on executors.

Spark has no Feather data source or unsigned types, so tasks open the files with pyarrow and
upcast the columns to a declared schema. Work is split by record batch, so even a single large
file is read in parallel. Feather V1 files have no record batches: on a mounted file system they
are memory-mapped and split by row range; elsewhere, each file is read by a single task.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.operators.ordering import RunningTotal
from clickmill.operators.windows import add_features
from clickmill.sources import files
from clickmill.sources.dataset import require_columns
from clickmill.sources.scratch import materialize

# Click log columns stored as unsigned integers in Feather, and their candidate types.
UNSIGNED_COLUMNS = ("ip", "app", "device", "os", "channel", "is_attributed")
_UNSIGNED_TYPES = (pa.uint8(), pa.uint16(), pa.uint32(), pa.uint64())

_MAX_ROWS_PER_FILE = 2**22
_BYTES_PER_TASK = 64 * 2**20
_ROW_BITS = 31

_VERSION_ONE_MAGIC = b"FEA1"
_VERSION_ONE_BATCH_ROWS = 2**16


def read_feather(
    spark: SparkSession, path: str, schema: StructType, number_rows: bool = False
) -> DataFrame:
    """Read the declared columns from a Feather file or a folder of Feather files.

    Each file is read with its own schema, so column order and type widths may vary between files.
    A missing column raises ValueError. With `number_rows`, `row_id` is generated instead of read:
    it increases monotonically, with gaps, across the files in name order.
    """
    required_columns = [
        name for name in schema.names if not (number_rows and name == "row_id")
    ]
    metadata_df = materialize(
        _read_file_metadata(spark, path, required_columns), "feather-files"
    )
    n_bytes, error = metadata_df.agg(
        F.coalesce(F.sum("length"), F.lit(0)), F.min("fault")
    ).first()
    if error:
        raise ValueError(error)
    if number_rows:
        batch_offset = RunningTotal(
            name="offset", keys=(), order=("path",), target="n_batches"
        )
        metadata_df = add_features(metadata_df, [batch_offset])

    n_tasks = max(
        math.ceil(n_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    fraction_per_task = F.when(
        F.col("is_divisible"), n_bytes / n_tasks / F.col("length")
    ).otherwise(1)
    batches_per_split = F.ceil(F.col("n_batches") * fraction_per_task)
    file_splits_df = (
        metadata_df.where(F.col("n_batches") > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1, batches_per_split)),
        )
        .withColumn("stop", F.least(F.col("start") + batches_per_split, "n_batches"))
    )
    arrow_schema = to_arrow_schema(schema)

    def read_file_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_split in (row for batch in batches for row in batch.to_pylist()):
            with _open(file_split["path"], required_columns) as reader:
                for batch_index in range(file_split["start"], file_split["stop"]):
                    batch = reader.get_batch(batch_index)
                    if number_rows:
                        row_ids = (
                            (file_split["offset"] + batch_index) << _ROW_BITS
                        ) + np.arange(len(batch))
                        batch = batch.append_column("row_id", pa.array(row_ids))
                    yield batch.select(arrow_schema.names).cast(arrow_schema)

    return file_splits_df.repartitionByRange(n_tasks, "path", "start").mapInArrow(
        read_file_splits, schema
    )


def write_feather(
    df: DataFrame,
    folder: str,
    unsigned_columns: Sequence[str] = UNSIGNED_COLUMNS,
    min_files: int = 1,
) -> None:
    """Write a new folder of Feather files, at least `min_files` if there are enough rows.

    Each of `unsigned_columns` is downcast to the narrowest unsigned type that fits its values; a
    negative value is an error. Tasks write each file to a staging path and rename it when
    complete. Final file names are deterministic, so task retries reuse them.
    """
    spark = df.sparkSession
    downcast_columns = [name for name in df.columns if name in unsigned_columns]
    n_rows, *max_values = df.agg(F.count("*"), *map(F.max, downcast_columns)).first()
    downcast_types = {
        name: next(
            dtype for dtype in _UNSIGNED_TYPES if (max_value or 0) < 2**dtype.bit_width
        )
        for name, max_value in zip(downcast_columns, max_values)
    }
    file_schema = pa.schema(
        [
            (f.name, downcast_types.get(f.name, f.type))
            for f in to_arrow_schema(df.schema)
        ]
    )
    rows_per_file = min(max(n_rows // min_files, 1), _MAX_ROWS_PER_FILE)
    files.make_folder(spark, folder)
    output_uri = files.resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_system, root = FileSystem.from_uri(output_uri)
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        for file_index, slices in groupby(
            _split_batches(batches, rows_per_file), key=lambda pair: pair[0]
        ):
            file_name = f"part-{task.partitionId():07d}-{file_index:05d}.feather"
            staging_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
            with (
                file_system.open_output_stream(staging_path) as sink,
                pa.ipc.new_file(sink, file_schema, options=options) as writer,
            ):
                for _, batch in slices:
                    writer.write_batch(batch.cast(file_schema))
            file_system.move(staging_path, f"{root}/{file_name}")
            yield pa.record_batch({"name": [file_name]})

    df.mapInArrow(write_partition, "name string").count()


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a stream of batches every `chunk_size` rows, yielding (chunk index, slice) pairs."""
    row_offset = 0
    for batch in batches:
        while len(batch):
            chunk_index, chunk_offset = divmod(row_offset, chunk_size)
            batch_slice = batch[: chunk_size - chunk_offset]
            batch = batch[chunk_size - chunk_offset :]
            row_offset += len(batch_slice)
            yield chunk_index, batch_slice


class _VersionOneReader:
    """Record batch reader for a Feather V1 file, which stores a single uncompressed table."""

    def __init__(self, source: pa.NativeFile):
        self._table = feather.read_table(source)
        self.schema = self._table.schema
        self.num_record_batches = math.ceil(len(self._table) / _VERSION_ONE_BATCH_ROWS)

    def get_batch(self, index: int) -> pa.RecordBatch:
        table_slice = self._table.slice(
            index * _VERSION_ONE_BATCH_ROWS, _VERSION_ONE_BATCH_ROWS
        )
        return table_slice.combine_chunks().to_batches()[0]


@contextmanager
def _open(
    uri: str, columns: list[str] | None = None
) -> Iterator[pa.ipc.RecordBatchFileReader | _VersionOneReader]:
    """Open a Feather reader that decodes only `columns`. V1 files expose all their columns."""
    file_system, path = FileSystem.from_uri(uri)
    open_file = pa.memory_map if _is_memory_mapped(uri) else file_system.open_input_file
    with open_file(path) as source:
        if source.read(len(_VERSION_ONE_MAGIC)) == _VERSION_ONE_MAGIC:
            yield _VersionOneReader(source)
        else:
            names = pa.ipc.open_file(source).schema.names
            indices = [names.index(name) for name in columns or names]
            yield pa.ipc.open_file(
                source, options=pa.ipc.IpcReadOptions(included_fields=indices)
            )


def _is_memory_mapped(uri: str) -> bool:
    return uri.startswith("file:")


def _read_file_metadata(
    spark: SparkSession, path: str, required_columns: list[str]
) -> DataFrame:
    """Return one row per file with its footer metadata, or a validation error in `fault`."""
    schema = StructType.fromDDL(
        "path string, length long, n_batches long, is_divisible boolean, fault string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_footer(entry: dict) -> dict:
        with _open(entry["path"]) as reader:
            try:
                require_columns(reader.schema.names, required_columns, entry["path"])
            except ValueError as error:
                return {**entry, "fault": str(error)}
            is_splittable = _is_memory_mapped(entry["path"]) or not isinstance(
                reader, _VersionOneReader
            )
            return {
                **entry,
                "n_batches": reader.num_record_batches,
                "is_divisible": is_splittable,
            }

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(read_footer, batch.to_pylist())), arrow_schema
            )

    files_df = spark.read.format("binaryFile").load(path)
    entries_df = files_df.select(F.col("_metadata.file_path").alias("path"), "length")
    return entries_df.mapInArrow(read_footers, schema)
