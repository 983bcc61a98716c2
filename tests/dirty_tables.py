"""Generate heavily corrupted copies of the source tables. All corrupt values are synthetic test data."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from curbstop.schemas import SOURCE_TABLES

PROTECTED_COLUMNS = ("line_no", "object_id", "global_id")
CELL_CORRUPTION_RATE = 0.04
ROW_DUPLICATION_RATE = 0.08

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    "0",
    'a"b',
    "a,b",
    "a\\",
    "a\nb",
    "a\r\nb",
    "#",
    " ",
    "é",
    "�",
    "😀",
]
EDGE_CASE_INTEGERS = [None, 0, -1, 1, 13, 31, 60, 75, 99, 101, 275, 240000, 2**31 - 1]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30, 0, 500),
]
EDGE_CASE_COORDINATES = [None, 0.0, -0.0, -5.5, 1e15, math.nan, math.inf]
EDGE_CASE_FEED_VALUES = {
    4: ["", " ", "0", 'a"b', "a,b"],
    5: ["", " ", "0", 'a"b', "a,b"],
    6: ["", "2024-1-5", "20241301000000"],
    27: [
        " ",
        "2024-1-5 1:2:3.9",
        "2023-03-12 02:30:00",
        "2023-02-30",
        "2024-01-05 24:00:00",
        "0000-01-01",
        "2024",
    ],
    29: [
        " ",
        "90",
        "-89.9",
        "-nan",
        "+Infinity",
        "1e400",
        "0x1p3",
        ".5",
        "35.",
        "35.63",
        "35.91",
    ],
    31: ["\t-78.8 ", "180", "-180.1", "-INF", "1f", "1_0", "-78.97", "-78.72"],
}


def write_dirty_copy(source_dir: str, target_dir: str, seed: int = 0) -> None:
    """Copy each table, corrupting random cells, copying values between rows and duplicating rows where allowed."""
    rng = random.Random(seed)
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if table.column_names[0] not in PROTECTED_COLUMNS:
            rows += [
                dict(row)
                for row in rng.sample(rows, int(len(rows) * ROW_DUPLICATION_RATE))
            ]
        for row in rows:
            for field in table.schema:
                if field.name == "line":
                    row["line"] = _corrupt_line(
                        row["line"], rng.choice(rows)["line"], rng
                    )
                elif (
                    field.name not in PROTECTED_COLUMNS
                    and rng.random() < CELL_CORRUPTION_RATE
                ):
                    sampled_value = rng.choice(rows)[field.name]
                    row[field.name] = rng.choice(
                        [
                            sampled_value,
                            _corrupt_value(row[field.name], field.type, rng),
                        ]
                    )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )


def write_empty_copy(source_dir: str, target_dir: str) -> None:
    for name in SOURCE_TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            f"{target_dir}/{name}.parquet",
        )


def _corrupt_value(value, data_type: pa.DataType, rng: random.Random):
    if pa.types.is_string(data_type):
        text = value or ""
        return rng.choice(
            rng.choice(
                [
                    EDGE_CASE_STRINGS,
                    [f" {text}", f"{text}  ", text.lower(), text.rstrip()],
                ]
            )
        )
    if pa.types.is_integer(data_type):
        return rng.choice(EDGE_CASE_INTEGERS)
    if pa.types.is_timestamp(data_type):
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return {
        "x": rng.choice(EDGE_CASE_COORDINATES),
        "y": rng.choice(EDGE_CASE_COORDINATES),
    }


def _corrupt_line(line: str, other_line: str, rng: random.Random) -> str:
    cells = next(csv.reader([line]))
    other_cells = next(csv.reader([other_line]))
    corrupt_indices = [
        index
        for index in EDGE_CASE_FEED_VALUES
        if index < min(len(cells), len(other_cells)) and rng.random() < 0.08
    ]
    if not corrupt_indices:
        return line
    for index in corrupt_indices:
        cells[index] = rng.choice(
            [other_cells[index], rng.choice(EDGE_CASE_FEED_VALUES[index])]
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()
