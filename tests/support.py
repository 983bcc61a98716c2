"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstop.jobs import sql
from curbstop.schemas import SOURCE_TABLES, Schema, to_ddl


def create_df(
    spark: SparkSession, schema: str | Schema, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples. Floats are rounded to ten significant digits and NaNs compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate the expression on each row and return the results in input order."""
    return (
        create_df(spark, schema, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def run_duckdb_query(
    data_dir: str, query: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run a DuckDB query over the source tables in `data_dir`, substituting any `table_overrides` by name."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES.keys() - table_overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_query(data_dir, sql.build_query(query_name))


def select_multiset(rows: Iterable[dict], columns: Iterable[str]) -> Counter:
    """Select the given columns from each row and return a multiset of tuples (see `to_multiset`)."""
    return to_multiset(tuple(row[name] for name in columns) for row in rows)


def read_csv_records(report_dir: Path) -> list[dict]:
    """Read a report's CSV files without Spark, as a downstream consumer would."""
    records = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
