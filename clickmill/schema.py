"""Input table schemas and shared column names."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "is_attributed"

# Natural key of a click: rows that match on these columns describe the same click.
CLICK_KEY = ("ip", "app", "device", "os", "channel", "click_time")

# Values of the `split` column (which log a row came from) and of a fold's `role` column.
TRAIN = "train"
TEST = "test"
VALID = "valid"

# Sort keys that each define a total order on a combined log. `t` is click_time in epoch seconds.
LOG_ORDER = ("log_no", "row_id")
TIME_ORDER = ("t", *LOG_ORDER)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_CLICK_TYPES = {
    "ip": LongType(),
    "app": IntegerType(),
    "device": IntegerType(),
    "os": IntegerType(),
    "channel": IntegerType(),
    "click_time": TimestampNTZType(),
}

TRAIN_LOG = _schema(
    row_id=LongType(),
    **_CLICK_TYPES,
    attributed_time=TimestampNTZType(),
    is_attributed=IntegerType(),
)
SUPPLEMENT_LOG = _schema(row_id=LongType(), click_id=LongType(), **_CLICK_TYPES)
SCORE_REQUESTS = _schema(click_id=LongType(), **_CLICK_TYPES)

# Score files store the score under the label's column name.
SCORE_FILE = _schema(click_id=LongType(), is_attributed=DoubleType())

TABLE_SCHEMAS = {
    "train_log": TRAIN_LOG,
    "supplement_log": SUPPLEMENT_LOG,
    "score_requests": SCORE_REQUESTS,
    "csv_lines": _schema(file_name=StringType(), line_no=LongType(), line=StringType()),
    "feature_lines": _schema(
        file_name=StringType(), line_pos=LongType(), value=DoubleType()
    ),
    "supplement_scores": _schema(row_id=LongType(), score=DoubleType()),
    "run_scores": _schema(
        click_id=LongType(), file_name=StringType(), is_attributed=DoubleType()
    ),
    "holdout_scores": _schema(
        row_id=LongType(), model=StringType(), score=DoubleType()
    ),
    "epoch_scores": _schema(
        row_id=LongType(),
        run_name=StringType(),
        epoch=IntegerType(),
        score=DoubleType(),
    ),
    "net_weights": _schema(
        input_name=StringType(), code=IntegerType(), weights=ArrayType(DoubleType())
    ),
}
