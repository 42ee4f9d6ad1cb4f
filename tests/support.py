"""Helpers for building test data and comparing results with expected rows or SQL output."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.schemas import CAREGIVERS, CARELOGS, CSV_RECORDS, MODEL_SCHEMAS

TABLE_SCHEMAS = {
    "stage_caregivers": CAREGIVERS.stage_schema,
    "stage_carelogs": CARELOGS.stage_schema,
    "caregiver_feed": CAREGIVERS.raw_schema,
    "carelog_feed": CARELOGS.raw_schema,
    "caregiver_csv": CSV_RECORDS,
    "carelog_csv": CSV_RECORDS,
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{scale}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter[str]]:
    """Collect input, output and shuffle write metrics for the tasks run in the block.

    The counter is populated from a temporary event log only when the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    with TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            sc.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            sc.getConf().set("spark.eventLog.compress", "false"),
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for log_file in Path(log_dir).glob("*/events_*"):
            for line in log_file.read_text().split("\n"):
                if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                    task_metrics = json.loads(line).get("Task Metrics", {})
                    for group in (
                        "Input Metrics",
                        "Output Metrics",
                        "Shuffle Write Metrics",
                    ):
                        metrics.update(task_metrics.get(group))
    assert metrics, "no task was logged"


def utc_timestamp(text: str, minutes: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add an optional offset in minutes."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC) + timedelta(minutes=minutes)


def create_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    names = schema.fieldNames()
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using ``create_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def evaluate_expression(
    spark: SparkSession, expr: Column, values: Iterable, data_type: str = "STRING"
) -> list:
    """Evaluate an expression for each value of column ``x``, preserving input order."""
    df = create_df(spark, enumerate(values), f"n INT, x {data_type}").repartition(1)
    return [value for _, value in sorted(collect_rows(df.select("n", expr)))]


def visit(begins: str, minutes: float, **columns) -> dict:
    """Build a ``model_carevisit`` row with the given clock-in time and duration."""
    return {
        "in_at": utc_timestamp(begins),
        "out_at": utc_timestamp(begins, minutes),
        **columns,
    }


def create_visits_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a ``model_carevisit`` DataFrame, defaulting to sequential IDs and one caregiver."""
    records = [
        {"carelog_id": f"v{n}", "caregiver_id": "c1", **row}
        for n, row in enumerate(rows)
    ]
    return create_df(spark, records, MODEL_SCHEMAS["model_carevisit"])


def make_raw_carelog(arrival_no: int, carelog_id: str | None, **columns) -> dict:
    """Build a raw carelog record. ``begins`` and ``minutes`` set its clock-in and clock-out."""
    record = {
        "export_id": 1,
        "received_at": utc_timestamp("2025-03-04"),
        "caregiver_id": "c1",
    }
    if begins := columns.pop("begins", None):
        record["clock_in_actual_datetime"] = begins
    if minutes := columns.pop("minutes", None):
        record["clock_out_actual_datetime"] = utc_timestamp(begins, minutes).isoformat()
    return {**record, "arrival_no": arrival_no, "carelog_id": carelog_id, **columns}


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each text verbatim to its relative path under ``folder`` and return the folder."""
    for relative_path, text in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails on the executors when a row is read."""
    return rows.where("assert_true(rand() < 0, 'made to fail') IS NULL")


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[_to_python_values(column) for column in table.columns]))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return sorted(collect_rows(result), key=_sort_key)


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that a DataFrame has the expected rows, within floating-point tolerance."""
    actual_rows = collect_rows(actual) if ordered else collect_sorted_rows(actual)
    expected_rows = list(expected) if ordered else sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the expected column names, column types and rows."""
    assert _column_names_and_types(
        to_arrow_schema(actual.schema)
    ) == _column_names_and_types(expected.schema)
    assert_rows(actual, collect_rows(expected), ordered)


def _column_names_and_types(schema: pa.Schema) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(", tz")[0]) for field in schema]


def _to_python_values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    epoch = utc_timestamp("1970-01-01")
    micros = column.cast(pa.int64()).to_pylist()
    return [None if m is None else epoch + timedelta(microseconds=m) for m in micros]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-11)
    return got == want
