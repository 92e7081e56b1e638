"""The combined click log used for feature computation, with row-level projections and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.clock import epoch_seconds, hour_and_day, moment
from clickmill.functions.keys import Keys, crossed, key_name
from clickmill.operators.ordering import add_position
from clickmill.schema import LOG_ORDER, TEST, TRAIN


def combine_logs(
    train: DataFrame | None = None, test: DataFrame | None = None
) -> DataFrame:
    """Union the train and test logs so features are computed over both. One may be omitted.

    Columns are matched by name, and missing columns are filled with nulls. Adds `split`, `log_no`
    (which defines log order together with `row_id`) and the columns from `add_time_fields`.
    """
    logs = [
        log.select(F.lit(split).alias("split"), F.lit(log_no).alias("log_no"), "*")
        for log_no, (split, log) in enumerate([(TRAIN, train), (TEST, test)])
        if log is not None
    ]
    if not logs:
        raise ValueError("at least one log is needed")
    log = (
        logs[0]
        if len(logs) == 1
        else logs[0].unionByName(logs[1], allowMissingColumns=True)
    )
    return add_time_fields(log)


def add_time_fields(clicks: DataFrame) -> DataFrame:
    """Add `hour`, `day` (of the month), `t` (epoch seconds) and `epoch_hour` from `click_time`."""
    t = epoch_seconds("click_time")
    return clicks.withColumns(
        {**hour_and_day(), "t": t, "epoch_hour": F.floor(t / 3600)}
    )


def add_click_hour(clicks: DataFrame) -> DataFrame:
    """Build the base model input: add `click_hour`, drop the label-leaking `attributed_time`."""
    return clicks.withColumn("click_hour", F.hour("click_time")).drop("attributed_time")


def split_rows(log: DataFrame, split: str) -> DataFrame:
    """Filter the combined log to the train or test split."""
    return log.filter(F.col("split") == split)


def add_ordinals(log: DataFrame) -> DataFrame:
    """Add consecutive zero-based row numbers: `ordinal` overall and `split_ordinal` per split."""
    n_train = split_rows(log, TRAIN).agg(F.count("*")).scalar()
    split_offset = F.when(F.col("split") == TEST, n_train).otherwise(0)
    numbered = add_position(log, "ordinal", LOG_ORDER)
    return numbered.withColumn("split_ordinal", F.col("ordinal") - split_offset)


def add_crosses(df: DataFrame, key_sets: Sequence[Keys]) -> DataFrame:
    """Add a string feature cross per key set, named after its columns, e.g. `app_os` = '3_7_'."""
    return df.withColumns({key_name(keys): crossed(keys) for keys in key_sets})


def filter_clicks(
    clicks: DataFrame,
    max_ip: int | None = None,
    since: str | None = None,
    hours: Sequence[int] | None = None,
) -> DataFrame:
    """Filter clicks by maximum IP, start time and hour of day, if given. Bounds are inclusive."""
    if max_ip is not None:
        clicks = clicks.filter(F.col("ip") <= max_ip)
    if since is not None:
        clicks = clicks.filter(F.col("click_time") >= moment(since))
    if hours is not None:
        clicks = clicks.filter(F.hour("click_time").isin(*hours))
    return clicks


def head_rows(clicks: DataFrame, n_rows: int | None) -> DataFrame:
    """Return the first `n_rows` rows in input order for a trial run, or all rows if None."""
    return clicks if n_rows is None else clicks.orderBy("row_id").limit(n_rows)


def value_counts(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts per split for each integer column, in a single pass over the log."""
    codes = log.select("split", *[F.col(name).cast("long") for name in columns])
    return (
        codes.unpivot("split", list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in (TRAIN, TEST)])
    )
