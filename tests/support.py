"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendmill.schema import FACT_SCHEMA, FIELDS, TABLE_SCHEMAS
from spendmill.sources import stored_table

HEADER = ",".join(FIELDS)

# Force large-data code paths on small tables: no broadcast joins, no partition coalescing and a low hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.spendmill.broadcastBytes": "0",
    "spark.spendmill.hotKeyRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def fact(
    day: str | date | None,
    spend: float | None = 10.0,
    conversions: int | None = 1,
    **others,
) -> dict:
    """Build a fact row, using defaults for unspecified columns."""
    return {
        "date": date.fromisoformat(day) if isinstance(day, str) else day,
        "platform": "Search",
        "account": "Shop",
        "campaign": "Brand",
        "country": "US",
        "device": "mobile",
        "spend": spend,
        "clicks": 10,
        "impressions": 100,
        "conversions": conversions,
        "load_date": utc("2025-07-01"),
        "source_file_name": "old.csv",
    } | others


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples using a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_facts_df(spark, rows) -> DataFrame:
    return make_df(spark, FACT_SCHEMA, rows)


def make_landing_files_df(spark, contents: dict[str, str | None]) -> DataFrame:
    rows = [(name, utc("2025-08-20"), content) for name, content in contents.items()]
    return make_df(spark, TABLE_SCHEMAS["landing_files"], rows)


def make_csv_export(*spends) -> str:
    """Build valid CSV content with one record per spend amount."""
    return "\n".join(
        [
            HEADER,
            *(
                f"2025-06-01,Search,Shop,Brand,US,mobile,{spend},10,100,1"
                for spend in spends
            ),
        ]
    )


def evaluate(spark, column_fn, values, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values)).repartition(
        2
    )
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", column_fn(df.value))),
            key=lambda row: row[0],
        )
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(run_sql(data_dir, sql))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows and duplicate counts match, comparing floats within a tolerance and other values exactly."""

    def sort_key(row: tuple):
        non_floats = [value for value in row if type(value) is not float]
        non_floats = [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
        return repr(non_floats), [
            (index, round(value, 6))
            for index, value in enumerate(row)
            if type(value) is float
        ]

    def values_match(left, right) -> bool:
        if type(left) is float and type(right) is float:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit(write_number: int):
    """Crash on the given stored-table write (1-based), after its files are written but before they are committed."""
    original_commit = stored_table._record
    write_counter = count(1)

    def commit_or_crash(folder, state):
        if state["version"] > 0 and next(write_counter) == write_number:
            raise SimulatedCrash
        original_commit(folder, state)

    return patch.object(stored_table, "_record", commit_or_crash)
