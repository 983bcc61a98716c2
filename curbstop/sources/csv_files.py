"""Read and write CSV files with headers, using options that round-trip rows losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, transform

from curbstop.functions.parsing import SINGLE_BYTE_ENCODING, decode_utf8
from curbstop.operators.coercion import coerce_schema
from curbstop.operators.joins import estimate_source_bytes
from curbstop.schemas import Schema, to_ddl
from curbstop.sources.files import SUCCESS_MARKER_OPTIONS

# Values may contain newlines, so files are not splittable. Capping file size bounds the size of each read task.
ROWS_PER_FILE = 1_000_000

# Session config: the maximum size of a table's source data, in bytes, for which output is left uncompressed.
MAX_UNCOMPRESSED_BYTES_SETTING = "spark.curbstop.plainCsvBytes"
DEFAULT_MAX_UNCOMPRESSED_BYTES = 8 * 2**20

# Doubling a quote inside a quoted field is the only escape. By default, backslash and NUL are escape characters.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def choose_archive_codec(df: DataFrame) -> str | None:
    """Choose the codec for retained output: gzip for large tables, which are several times bigger uncompressed."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_UNCOMPRESSED_BYTES_SETTING, str(DEFAULT_MAX_UNCOMPRESSED_BYTES)
        )
    )
    return "gzip" if estimate_source_bytes(df) > max_bytes else None


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        **CSV_OPTIONS,
        **SUCCESS_MARKER_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def write_csv(df: DataFrame, path: str, codec: str | None = None) -> int:
    """Write CSV files to a new directory and return the row count. An empty DataFrame still produces a header."""
    observation = Observation()
    _build_writer(df.observe(observation, count(lit(1)).alias("n"))).csv(
        path, compression=codec
    )
    return observation.get["n"]


def write_partitioned_csv(
    df: DataFrame,
    path: str,
    partition_column: str,
    values: Sequence[str],
    codec: str | None = None,
) -> dict[str, int]:
    """Write CSV partitioned by `partition_column` in a single pass and return the row count for each of `values`.

    A value with no rows still gets a partition directory containing only the header.
    """
    observation = Observation()
    count_exprs = (
        count_if(col(partition_column) == value).alias(value) for value in values
    )
    _build_writer(df.observe(observation, *count_exprs)).partitionBy(
        partition_column
    ).csv(path, compression=codec)
    row_counts = observation.get
    for value in values:
        if not row_counts[value]:
            _build_writer(df.drop(partition_column).limit(0)).csv(
                f"{path}/{partition_column}={value}"
            )
    return row_counts


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files, requiring the header to match the schema's column names.

    Invalid UTF-8 bytes are dropped, and values that cannot be cast become null. Repeated header rows
    from concatenated files are skipped.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        encoding=SINGLE_BYTE_ENCODING,
    )
    raw_df = reader.schema(to_ddl(dict.fromkeys(schema, "string"))).csv(path)
    records = raw_df.filter(
        " or ".join(f"not `{name}` <=> '{name}'" for name in schema)
    )
    # Share one decoder expression: a copy per column would make the generated method too large for the JVM to compile.
    decoded_df = records.select(transform(array(*schema), decode_utf8).alias("cells"))
    return coerce_schema(
        decoded_df.selectExpr(
            *(f"cells[{index}] as `{name}`" for index, name in enumerate(schema))
        ),
        schema,
    )
