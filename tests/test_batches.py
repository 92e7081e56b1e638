"""Test passing wide numeric tables to Python as Arrow batches."""

import re

import pytest
from clickmill.operators.batches import map_batches
from clickmill.sources.dataset import create_local_dataframe


@pytest.fixture(scope="module")
def wide(spark):
    return spark.range(50).selectExpr(*[f"id % {n + 2} AS size{n}" for n in range(12)])


def test_packed_columns_preserve_names_types_and_nulls(spark):
    schema = "a long, b float, c string, d long, e int, f float, g string"
    rows = [(2**63 - 1, 0.5, "x", None, 3, float("inf"), None), (None,) * 7]
    df = create_local_dataframe(
        spark, [*rows, (-1, None, "", 2**53 + 1, None, -2.0, "y")], schema
    )

    def check_column_names(batches):
        for batch in batches:
            assert batch.schema.names == list("abcdefg")
            yield batch

    assert (
        map_batches(df.coalesce(1), check_column_names, schema).collect()
        == df.collect()
    )
