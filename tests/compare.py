"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickmill.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.read_parquet(str(file_pattern)).create_view(table)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        if field.type == pa.float64():
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=0, err_msg=field.name
            )
        else:
            assert left.equals(right), field.name


def rank_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the AUC from the rank sum of the positive examples."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def sql_to_sorted_pandas(sql: str, data_dir: str, *sort_cols: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame sorted by the given columns."""
    return (
        run_sql(sql, data_dir)
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def assert_close(
    actual: pd.Series, expected: pd.Series, tolerance: float = 1e-9
) -> None:
    """Assert that values are equal within `tolerance`, with nulls in the same positions."""
    left, right = (np.asarray(values, dtype=float) for values in (actual, expected))
    np.testing.assert_allclose(
        left, right, tolerance, tolerance, err_msg=str(actual.name)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def executed_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run `action` and return its queries' physical plans, limited to those Spark retains."""

    def get_plans_by_id() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions_seq = (
            spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        executions = map(executions_seq.apply, range(executions_seq.size()))
        return {e.executionId(): e.physicalPlanDescription() for e in executions}

    previous_plans = get_plans_by_id()
    action()
    return [
        plan
        for exec_id, plan in get_plans_by_id().items()
        if exec_id not in previous_plans
    ]
