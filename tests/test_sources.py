"""Tests for reading and writing CSV files, Feather files and persisted tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.plans.ingest import (
    CsvClickTable,
    export_in_time_order,
    ingest_feather_logs,
)
from clickmill.schema import TIME_ORDER
from clickmill.session import map_concurrently
from clickmill.sources import csv, dataset, files
from clickmill.sources.dataset import (
    collect_file_names,
    read_input,
    create_local_dataframe,
)
from clickmill.sources.feather import read_feather, write_feather
from clickmill.sources.feature_files import attach_by_position, read_feature_files
from clickmill.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from clickmill.sources.tables import AppendTable, SnapshotTable, UpsertTable
from tests.compare import (
    assert_close,
    assert_same_rows,
    executed_plans,
    to_sorted_pandas,
)
from tests.odd_tables import CSV_FILES


@pytest.fixture
def folder(tmp_path) -> Path:
    """Create a folder whose name needs escaping in a URI."""
    path = tmp_path / "raw files"
    path.mkdir()
    return path


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


def test_csv_columns_are_resolved_by_name(spark, folder):
    (folder / "a.csv").write_text("note,is_attributed,click_id\nx,0.25,7\ny,,8\n")
    assert csv.read_scores(spark, str(folder)).collect() == [(7, 0.25), (8, None)]
    assert dict(csv.read_csv(spark, str(folder)).dtypes)["is_attributed"] == "double"
    with pytest.raises(ValueError, match="lacks the column.* ip"):
        csv.read_csv(spark, str(folder), StructType.fromDDL("ip long"))


def test_csv_rows_are_numbered_across_blocks_and_files(small_blocks, folder):
    for name, ips in {"b.csv": range(900, 3000), "a.csv": range(900)}.items():
        pd.DataFrame({"ip": ips}).to_csv(folder / name, index=False)
    schema = StructType.fromDDL("row_id long, ip long")
    rows_pdf = to_sorted_pandas(
        csv.read_csv(small_blocks, str(folder), schema, number_rows=True), "row_id"
    )
    assert list(rows_pdf.row_id) == list(rows_pdf.ip) == list(range(3000))
    lines_pdf = to_sorted_pandas(
        csv.read_lines(small_blocks, str(folder)), "file_name", "line_no"
    )
    assert list(lines_pdf.line_no) == [*range(901), *range(2101)]
    assert list(lines_pdf.line[902:]) == [str(ip) for ip in range(900, 3000)]


def test_csv_preserves_fractional_seconds_without_padding(spark, folder):
    timestamps = [
        "2017-11-09 15:30:00",
        "2017-11-09 15:30:00.25",
        "2017-11-09 15:30:00.000001",
    ]
    df = spark.createDataFrame(zip(timestamps), "at string").selectExpr(
        "cast(at AS timestamp_ntz)"
    )
    csv.write_csv(df.coalesce(1), str(folder / "times"))
    assert next(folder.glob("times/part-*")).read_text().splitlines() == [
        "at",
        *timestamps,
    ]
    assert_same_rows(csv.read_csv(spark, str(folder / "times"), df.schema), df)


def test_score_files_are_lossless_sorted_and_never_overwritten(spark, folder):
    path = str(folder / "run.csv")
    values = [5e-324, 0.1 + 0.2, None, 1 - 2**-53, 0.0]
    scores_df = spark.createDataFrame(zip(range(5, 0, -1), values), csv.SCORE_FILE)
    csv.write_scores(scores_df, path)
    assert sorted(csv.read_scores(spark, path).collect()) == sorted(scores_df.collect())
    written_pdf = pd.concat(map(pd.read_csv, sorted(Path(path).glob("part-*"))))
    assert list(written_pdf.click_id) == [1, 2, 3, 4, 5]
    with pytest.raises(FileExistsError):
        csv.write_scores(scores_df, path)


def test_csv_ingest_is_idempotent_and_quarantines_invalid_rows(spark, folder, tmp_path):
    for name, lines in CSV_FILES.items():
        (folder / name).write_text("\r\n".join(lines), encoding="utf-8")
    table = CsvClickTable(spark, str(tmp_path / "clicks"))
    table.load_folder(str(folder))
    (folder / "later.csv").write_text("\n".join(CSV_FILES["mixed.csv"][:2]))
    for _ in range(2):
        table.load_folder(str(folder))

    rows_per_file = to_sorted_pandas(table.clicks()).file_name.value_counts().to_dict()
    assert rows_per_file == {"mixed.csv": 4, "reordered + extra.csv": 1, "later.csv": 1}
    rejected_pdf = to_sorted_pandas(table.quarantine(), "file_name", "line_no")
    assert all(
        row.line == CSV_FILES[row.file_name][row.line_no]
        for row in rejected_pdf.itertuples()
    )
    assert list(rejected_pdf.reason) == [
        *["header", "ip", "field_count", "field_count", "ip", "ip", "ip", "ip"],
        *[
            "app",
            "device",
            "os",
            "channel",
            *["click_time"] * 4,
            "is_attributed",
            "header",
        ],
    ]


def test_feature_files_without_join_key_are_joined_by_position(spark, folder):
    (folder / "test_bid.csv").write_text('bid\n1.5\n""\n\n4\n')
    (folder / "train_bid.csv").write_text("bid\n9\n")
    clicks_df = spark.range(50, 0, -10).toDF("row_id")
    features_df = attach_by_position(
        clicks_df, read_feature_files(spark, str(folder)), "test"
    )
    assert_close(
        to_sorted_pandas(features_df, "row_id").bid, [1.5, None, None, 4, None]
    )


def test_feather_uses_unsigned_types_and_round_trips(spark, folder):
    df = spark.createDataFrame(
        [(2**31, 65535), (0, None), (2**32 - 1, 3)], "ip long, app int"
    )
    write_feather(df.coalesce(1), str(folder / "log"), min_files=3)
    arrow_tables = [feather.read_table(path) for path in (folder / "log").iterdir()]
    assert [table.schema.types for table in arrow_tables] == [
        [pa.uint32(), pa.uint16()]
    ] * 3
    assert_same_rows(read_feather(spark, str(folder / "log"), df.schema), df)


def test_feather_rows_are_numbered_in_file_order_across_partitions(spark, folder):
    table_a = pa.table({"extra": ["x"] * 200, "ip": pa.array(range(200), pa.uint8())})
    table_b = pa.table({"ip": pa.array(range(200, 1000), pa.uint32())})
    for name, table in {"b.ftr": table_b, "a.ftr": table_a}.items():
        feather.write_feather(table, folder / name, chunksize=50)
    df = read_feather(
        spark, str(folder), StructType.fromDDL("row_id long, ip long"), True
    )
    result_pdf = to_sorted_pandas(
        df.withColumn("task", F.spark_partition_id()), "row_id"
    )
    assert list(result_pdf.ip) == list(range(1000))
    assert result_pdf.task.nunique() > 1
    with pytest.raises(ValueError, match="b.ftr lacks the column.* extra"):
        read_feather(spark, str(folder), StructType.fromDDL("ip long, extra string"))


def test_feather_v1_is_read_into_multiple_partitions(spark, folder):
    ips = pa.array(range(150_000), pa.uint32())
    feather.write_feather(
        pa.table({"ip": ips, "extra": ips}), folder / "old.ftr", version=1
    )
    df = read_feather(
        spark, str(folder), StructType.fromDDL("row_id long, ip long"), True
    )
    result_pdf = to_sorted_pandas(
        df.withColumn("task", F.spark_partition_id()), "row_id"
    )
    assert list(result_pdf.ip) == ips.to_pylist() and result_pdf.task.nunique() > 1


def test_exported_files_sorted_by_name_are_in_time_order(odd_log, odd_frame, tmp_path):
    export_in_time_order(odd_log, str(tmp_path / "export"))
    parts = [
        pq.read_table(path) for path in sorted((tmp_path / "export").glob("part-*"))
    ]
    exported_pdf = pa.concat_tables(parts).to_pandas()
    assert len(parts) > 1
    assert list(exported_pdf.row_id) == list(
        odd_frame.sort_values(list(TIME_ORDER)).row_id
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(2)))
    assert table.read().count() == 5
    assert len(table.superseded()) == 1


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 4


def test_upserts_survive_compaction_and_ignore_replays(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    batches = [{1: 1, 2: 1, None: 1}, {2: 2}, {3: 3, 1: None}, {None: 4}, {2: 5}]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            spark.createDataFrame(changes.items(), "key int, value int"), batch_id
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    table.upsert(spark.createDataFrame([(9, 9)], "key int, value int"), 4)
    assert dict(table.read().collect()) == expected
    input_files = table.read().inputFiles() + table.versions(as_of=3).inputFiles()
    data_dirs = {str(path.parent) for path in tmp_path.glob("**/*.parquet")}
    unread_dirs = {
        folder
        for folder in data_dirs
        if not any(f"{folder}/" in path for path in input_files)
    }
    assert unread_dirs and set(table.superseded()) == unread_dirs


def test_small_batches_read_and_compact_only_affected_buckets(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    for batch_id, n_keys in enumerate([500, 1, 1, 1, 0]):
        table.upsert(spark.range(n_keys), batch_id)
    bucket_counts = [
        len([*folder.glob("key_bucket=*")]) for folder in sorted(tmp_path.glob("*/*/"))
    ]
    assert bucket_counts == [8, 1, 1, 1, 1]
    pruned_df = table.versions(near=spark.range(1).select(F.col("id").cast("int")))
    assert len(pruned_df.inputFiles()) == 1 and pruned_df.where("id = 0").collect() == [
        (0, 3)
    ]
    assert table.versions(near=spark.range(0)).isEmpty()
    assert table.read().count() == 500


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def exists(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    def materialize_step(_=None):
        intermediate_dfs.append(materialize(spark.range(3), "step"))
        return intermediate_dfs[-1]

    intermediate_dfs = []
    with scratch_scope(spark):
        result_df = materialize_and_clean_up(
            spark,
            "result",
            lambda: map_concurrently(spark, materialize_step, [1, 2])[0],
        )
        assert result_df.count() == 3 and not any(map(exists, intermediate_dfs))
    assert not exists(result_df)


def test_remove_temporary_ignores_folders_not_owned_by_current_run(spark, tmp_path):
    files.remove_temporary(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir(
    spark, tmp_path
):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert create_scratch_folder(session, "test").startswith(f"{tmp_path}/")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert create_scratch_folder(spark, "test").startswith(checkpoint_dir)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_collect_file_names_raises_above_limit_instead_of_truncating(spark):
    df = create_local_dataframe(
        spark, [("b",), (None,), ("a",), ("b",)], "file_name string"
    )
    assert collect_file_names(df, max_files=2) == ["a", "b"]
    with pytest.raises(ValueError, match="over 1 files"):
        collect_file_names(df, max_files=1)


def test_feather_logs_are_ingested_without_sorting(spark, odd_dir, tmp_path):
    table_names = "train_log", "supplement_log"
    logs = {
        f"{tmp_path}/{name}": read_input(spark, odd_dir, name) for name in table_names
    }
    for path, df in logs.items():
        write_feather(df, path)
    plans = executed_plans(
        spark, lambda: ingest_feather_logs(spark, *logs, f"{tmp_path}/clicks")
    )
    write_plans = [plan for plan in plans if f"{tmp_path}/clicks" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    clicks_df = SnapshotTable(spark, f"{tmp_path}/clicks").read()
    split_counts = dict(clicks_df.groupBy("split").count().collect())
    assert [split_counts["train"], split_counts["test"]] == [
        df.count() for df in logs.values()
    ]


def test_large_table_is_read_into_more_partitions_without_changing_session_conf(
    spark, tmp_path
):
    scores_df = spark.range(0, 4000, 1, 1).toDF("row_id").withColumn("score", F.rand(0))
    scores_df.write.option("maxRecordsPerFile", 100).parquet(
        f"{tmp_path}/supplement_scores.parquet"
    )
    original_conf = spark.conf.getAll
    with patch.object(dataset, "_SCAN_BYTES", 10_000):
        df = read_input(spark, str(tmp_path), "supplement_scores")
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    assert [size for _, size in partition_sizes] == [100] * 40
    assert df.sparkSession is spark and spark.conf.getAll == original_conf
