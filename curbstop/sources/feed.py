"""Device feed exported by the radio network: headerless CSV with 40 fields per record, read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, when

from curbstop.functions.parsing import PARSERS
from curbstop.operators.tables import with_pushdown_barrier
from curbstop.schemas import DEVICE, Schema, to_ddl
from curbstop.sources.csv_files import (
    QUOTE_OPTIONS,
    ROWS_PER_FILE,
    choose_archive_codec,
)
from curbstop.sources.files import SUCCESS_MARKER_OPTIONS
from curbstop.sources.records import count_fields, count_lines, read_records

FIELD_COUNT = 40
REGULAR = "ok"

# Zero-based positions of the fields in use. Field 19 is also labeled as the install date but is not maintained.
FIELD_POSITIONS = {
    4: "radio",
    5: "register",
    6: "message_time",
    10: "comment",
    27: "device_install_date",
    29: "latitude",
    31: "longitude",
}

RECORD: Schema = {
    FIELD_POSITIONS.get(index, f"field_{index}"): "string"
    for index in range(FIELD_COUNT)
}

MESSAGE: Schema = {**DEVICE, "message_time": "timestamp_ntz"}


def parse_lines(lines: DataFrame, schema: Schema = DEVICE) -> DataFrame:
    """Replace the `line` column with the typed columns in `schema`. Rows with a bad field count or type are kept."""
    passthrough_columns = [name for name in lines.columns if name != "line"]
    records = with_pushdown_barrier(
        lines, record=from_csv("line", to_ddl(RECORD), QUOTE_OPTIONS)
    )
    typed_columns = (
        PARSERS[data_type](col(f"record.{name}")).alias(name)
        for name, data_type in schema.items()
    )
    return records.select(*passthrough_columns, *typed_columns)


def write_feed(lines: DataFrame, path: str) -> None:
    """Write the raw lines unchanged as headerless CSV files. Large feeds are compressed."""
    writer = lines.select("line").write.options(
        **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.text(path, compression=choose_archive_codec(lines))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed files into one typed device row per record."""
    return parse_lines(read_records(spark, path))


def audit_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed like `read_feed`, adding `comment`, `n_fields`, `n_lines` and `layout` (short, long or ok)."""
    n_fields = col("n_fields")
    layout_status = (
        when(n_fields < FIELD_COUNT, "short")
        .when(n_fields > FIELD_COUNT, "long")
        .otherwise(REGULAR)
    )
    count_exprs = {
        "n_fields": count_fields(col("line")),
        "n_lines": count_lines(col("line")),
    }
    parsed_df = parse_lines(
        read_records(spark, path).withColumns(count_exprs),
        {**DEVICE, "comment": "string"},
    )
    return parsed_df.select(
        *DEVICE, "comment", *count_exprs, layout_status.alias("layout")
    )
