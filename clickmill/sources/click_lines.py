"""Strict validation of raw CSV click exports.

Spark's CSV reader binds columns by position and accepts padding, signs and partial timestamps.
Raw exports vary in column order between files and must be validated line by line, so they are
parsed and validated with column expressions instead. Fields are never trimmed or unquoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.clock import hour_and_day
from clickmill.operators.lookup import Lookup, attach
from clickmill.schema import CLICK_KEY, LABEL

# Columns to validate, in order of precedence for error reporting.
VALIDATED_COLUMNS = (*CLICK_KEY, LABEL)
_NULLABLE_COLUMNS = ("device", "os", "channel")

_MAX_IP = 2**32 - 1
_MAX_CODE = 2**16 - 1
_DIGITS_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
)


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return the line number, validity, field count and column indices of each file's header.

    `lines_df` has `file_name`, `line_no` and `line`. A file's first line is its header, which is
    valid if it contains each validated column exactly once.
    """
    names = F.col("_names")
    indices = {
        f"_at_{n}": (F.array_position(names, n) - 1).cast("int")
        for n in VALIDATED_COLUMNS
    }
    is_valid_header = F.forall(
        F.lit(list(VALIDATED_COLUMNS)),
        lambda name: F.size(names) - F.size(F.array_remove(names, name)) == 1,
    )
    # Find the header's line number first, so the pass over all lines is a fixed-width hash aggregate.
    header_positions_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("_header_no")
    )
    return (
        attach(lines_df, Lookup.computed(header_positions_df, ["file_name"]))
        .filter(F.col("line_no") == F.col("_header_no"))
        .dropDuplicates(["file_name"])
        .withColumn("_names", F.split(F.coalesce("line", F.lit("")), ","))
        .withColumns(
            {"_header_ok": is_valid_header, "_n_fields": F.size(names), **indices}
        )
        .select("file_name", "_header_no", "_header_ok", "_n_fields", *indices)
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-empty data lines already joined with the output of `read_headers`.

    The result has the validated columns, `hour`, `day` and `reason`: null for a valid line,
    otherwise 'header', 'field_count' or the name of the first invalid column. Raw text is kept
    only for invalid lines, and parsed values only for valid lines.
    """
    is_data_line = (F.col("line_no") > F.col("_header_no")) & (F.col("line") != "")
    fields_df = lines_df.filter(is_data_line).withColumn(
        "_fields", F.split("line", ",")
    )
    raw_fields = {
        name: F.get("_fields", F.col(f"_at_{name}")) for name in VALIDATED_COLUMNS
    }
    parsed_df = fields_df.withColumns(
        {name: _parse_field(name, text) for name, text in raw_fields.items()}
    )

    reason = F.when(~F.col("_header_ok"), "header")
    reason = reason.when(F.size("_fields") != F.col("_n_fields"), "field_count")
    for name, text in raw_fields.items():
        is_null = F.col(name).isNull()
        reason = reason.when(
            is_null & (text != "") if name in _NULLABLE_COLUMNS else is_null, name
        )
    is_valid = F.col("reason").isNull()
    validated_df = parsed_df.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in VALIDATED_COLUMNS],
    )
    return validated_df.withColumns(hour_and_day())


def select_valid_clicks(validated_df: DataFrame) -> DataFrame:
    """Return the valid, parsed clicks from the output of `validate_lines`."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "line")


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `validate_lines`, each with its first validation error."""
    return validated_df.dropna(subset="reason").select(
        "file_name", "line_no", "reason", "line"
    )


def _parse_field(name: str, text: Column) -> Column:
    """Parse a field to its column's type, returning null if it is malformed or out of range."""
    if name == "click_time":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if name == LABEL:
        return F.when(text == "0", 0).when(text == "1", 1)
    data_type, max_value = ("long", _MAX_IP) if name == "ip" else ("int", _MAX_CODE)
    value = text.try_cast(data_type)
    return F.when(text.rlike(_DIGITS_PATTERN) & (value <= max_value), value)
