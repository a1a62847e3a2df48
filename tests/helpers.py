"""Helpers for building small test tables and comparing results."""

import datetime
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelab import schema
from quotelab.sources.filesystem import Folder
from quotelab.sources.tables import TABLE_SCHEMAS


def make_arrow_table(rows: Sequence[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession,
    rows: Sequence[dict],
    table_schema: StructType = schema.QUOTE_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema))


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: list
) -> dict:
    df = spark.createDataFrame(pa.table({"value": values}))
    return dict(to_tuples(df.select("value", expression(df["value"]).alias("result"))))


def make_quote(
    seance: str | None = "2022-01-03", code: str | None = "A", **overrides
) -> dict:
    session_date = seance and datetime.date.fromisoformat(seance)
    return {
        "seance": session_date,
        "code": code,
        "valeur": "ALPHA",
        "quantite_negociee": 0,
        "nb_transaction": 0,
    } | overrides


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_tree(root: Path, contents: dict[str, bytes | None]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content or b"")
    return str(root)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_publication(number: int):
    """Interrupt a job on publish call `number` (1-based), leaving that revision written but unpublished."""
    original_publish = Folder.publish_text
    call_counter = count(1)

    def publish_or_raise(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_raise):
        yield


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. The float tolerance only allows for summation order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (type(value).__name__, "" if isinstance(value, float) else str(value))
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
