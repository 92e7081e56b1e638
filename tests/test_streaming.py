"""Streaming jobs recover from mid-batch failures without losing or duplicating rows."""

from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickmill.models.scoring import SuppliedNetwork
from clickmill.operators.gaps import add_next_click
from clickmill.operators.log import combine_logs
from clickmill.queries import streams
from clickmill.queries.common import lowercase_columns
from clickmill.sources.dataset import read_input
from clickmill.sources.tables import UpsertTable
from clickmill.streaming.appends import DatePartitionedClickTable, StreamingScorer
from clickmill.streaming.firsts import ClickDeduplicator
from clickmill.streaming.job import read_parquet_stream
from clickmill.streaming.sequences import StreamingNextClick, StreamingPrevClick
from clickmill.streaming.totals import DistinctCounts, StreamingTargetEncoder
from tests.compare import assert_same_rows, run_sql
from tests.faults import stop_before_commit

JOBS = {
    "first clicks": (ClickDeduplicator, [], streams.STREAM_KEEP_FIRST_SQL),
    "encoder": (
        StreamingTargetEncoder,
        [("app", "channel")],
        streams.STREAM_TARGET_ENCODER_SQL,
    ),
    "distinct counts": (
        DistinctCounts,
        ["ip", ("app", "channel", "device", "day")],
        streams.STREAM_GROUP_NUNIQUE_SQL,
    ),
    "next click": (
        StreamingNextClick,
        [("ip", "app", "channel")],
        streams.STREAM_NEXT_CLICK_SQL,
    ),
    "prev click": (
        StreamingPrevClick,
        [("ip", "device", "os"), "app"],
        streams.STREAM_PREV_CLICK_SQL,
    ),
}


@pytest.fixture
def halves(spark, odd_dir):
    clicks_df = read_input(spark, odd_dir, "train_log")
    is_early = F.col("row_id") < 4000**3
    return clicks_df.where(is_early), clicks_df.where(~is_early)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source folder and reads it as a stream."""

    def append_to_source(df):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        return read_parquet_stream(spark, f"{tmp_path}/inbox", df.schema)

    return append_to_source


@pytest.mark.parametrize(
    ("name", "table"),
    [*[(name, "output") for name in JOBS], ("next click", "last_clicks")],
)
def test_failed_batch_is_applied_exactly_once(
    spark, odd_dir, tmp_path, halves, deliver, name, table
):
    job_class, job_args, sql = JOBS[name]

    def create_job():
        return job_class(spark, f"{tmp_path}/job", *job_args)

    create_job().catch_up(deliver(halves[0]))
    stream_df = deliver(halves[1])
    with stop_before_commit(f"/job/{table}"), pytest.raises(StreamingQueryException):
        create_job().catch_up(stream_df)
    create_job().catch_up(stream_df)
    assert_same_rows(lowercase_columns(create_job().result()), run_sql(sql, odd_dir))


@pytest.mark.parametrize("table", ["train_log", "supplement_log"])
def test_file_sink_results_exclude_uncommitted_files_from_failed_batch(
    spark, odd_dir, tmp_path, deliver, table
):
    clicks_df = read_input(spark, odd_dir, table)
    job_dir = f"{tmp_path}/job"
    if table == "train_log":
        job = DatePartitionedClickTable(spark, job_dir)
        sql = streams.STREAM_LOG_APPEND_SQL
    else:
        network = SuppliedNetwork.from_table(read_input(spark, odd_dir, "net_weights"))
        job = StreamingScorer(spark, job_dir, network.transform)
        sql = streams.STREAM_PREDICT_SQL
    first_df = clicks_df.where("row_id % 2 = 0")
    second_df = clicks_df.where("row_id % 2 != 0")
    job.catch_up(deliver(first_df))
    stream_df = deliver(second_df.repartition(6))
    max_row_id = second_df.agg(F.max("row_id")).first()[0]
    with pytest.raises(StreamingQueryException):
        job.catch_up(
            stream_df.where(F.assert_true(F.col("row_id") != max_row_id).isNull())
        )
    assert job.result().count() == first_df.count()
    job.catch_up(stream_df)
    assert_same_rows(job.result(), run_sql(sql, odd_dir))


def test_appended_clicks_are_partitioned_by_date(spark, odd_dir, tmp_path):
    clicks_df = read_input(spark, odd_dir, "train_log")
    DatePartitionedClickTable(spark, str(tmp_path)).backfill(clicks_df, deliveries=2)
    pdfs_by_path = {
        path: pd.read_parquet(path) for path in tmp_path.glob("output/*/*.parquet")
    }
    assert sum(map(len, pdfs_by_path.values())) == clicks_df.count()
    for path, pdf in pdfs_by_path.items():
        assert {f"click_date={day}" for day in pdf.click_time.dt.date} == {
            path.parent.name
        }
    first_ids, second_ids = (
        pd.read_parquet(tmp_path / f"inbox/backfill-{n}").row_id for n in (0, 1)
    )
    assert second_ids.min() < first_ids.median() < second_ids.max()


def test_small_batch_reads_only_its_key_bucket(spark, tmp_path, halves, deliver):
    job = StreamingPrevClick(spark, f"{tmp_path}/job", "ip", "app")
    job.catch_up(deliver(halves[0]))
    original_versions = UpsertTable.versions
    input_files = []

    def record_input_files(*args, **kwargs):
        df = original_versions(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    with patch.object(UpsertTable, "versions", record_input_files):
        job.catch_up(deliver(halves[1].orderBy("row_id").limit(1)))
    assert (
        len(input_files)
        == 1
        < len([*tmp_path.glob("job/last_clicks/**/*.parquet")]) - 1
    )


def test_distinct_counts_reject_target_with_unbounded_range(spark, tmp_path):
    with pytest.raises(ValueError, match="ip: choose from"):
        DistinctCounts(spark, str(tmp_path), "app", ["os", "ip"])


def test_next_click_is_complete_after_each_batch_and_rejects_out_of_order_rows(
    spark, tmp_path, halves, deliver
):
    job = StreamingNextClick(spark, f"{tmp_path}/job", "ip")
    job.catch_up(deliver(halves[1]))
    expected_df = add_next_click(combine_logs(halves[1]), "ip").select(
        "row_id", "ip_nextClick"
    )
    with pytest.raises(StreamingQueryException, match="row_id below"):
        job.catch_up(deliver(halves[0]))
    assert_same_rows(job.result(), expected_df)


def test_state_store_uses_rocksdb_without_changing_session_conf(
    spark, tmp_path, halves, deliver
):
    original_conf = spark.conf.getAll
    query = ClickDeduplicator(spark, f"{tmp_path}/job").start(
        deliver(halves[0]), 3, availableNow=True
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
