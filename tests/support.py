"""Test helpers for running SQL in DuckDB over a directory of Parquet tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyfit.sources.tables import create_local_dataframe

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}
SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return create_local_dataframe(spark, rows, schema)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its ``(column name, Spark type name)`` pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return (
            list(zip(result.columns, map(_to_spark_type, map(str, result.types)))),
            result.fetchall(),
        )


def _to_spark_type(name: str) -> str:
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return SPARK_TYPE_NAMES.get(name, name.lower())


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    columns, expected = run_sql(sql, data_dir)
    assert frame.dtypes == columns
    assert_rows(frame, expected)


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows in any order, comparing doubles to about 9 significant digits."""
    actual_rows = sorted(collect_rows(frame), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(found: Any, wanted: Any) -> bool:
    if found == wanted:
        return True
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return False


def physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_executed_operators(spark) -> set[str]:
    """Return the physical operator names from the application's recently executed plans, including writes."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() or ""
        for i in range(executions.size())
    )
    return {
        name
        for plan in plans
        for name in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    }


@contextmanager
def stages_run(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    context = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages.extend(
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )


def read_rows_in_file_order(directory: Path) -> list[tuple]:
    """Read the rows of a directory's Parquet part files in filename order."""
    part_files = sorted(directory.glob("part-*.parquet"))
    return [
        tuple(row.values())
        for path in part_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def read_lines_in_file_order(directory: Path) -> list[str]:
    """Read the lines of a directory's text part files in filename order."""
    return [
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def reference_gradient_descent(
    x: np.ndarray, y: np.ndarray, n_steps: int, rate: float
) -> np.ndarray:
    """Run full-batch gradient descent and return the weights, intercept first."""
    design_matrix = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(n_steps):
        weights -= rate * design_matrix.T @ (design_matrix @ weights - y) / len(y)
    return weights
