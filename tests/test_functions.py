import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from curbstop.functions import dates, geo, parsing, text
from curbstop.settings import LambertConformalConic, ServiceArea
from tests.support import to_multiset, configured, evaluate_expression


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks an expression against cases given as {input or tuple of inputs: expected value}."""

    def assert_expression_results(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        assert to_multiset(
            zip(inputs, evaluate_expression(spark, expression, schema, inputs))
        ) == to_multiset(zip(inputs, cases.values()))

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression_results


def test_only_the_empty_string_becomes_null(check):
    check(
        text.empty_to_null(col("t")),
        "t string",
        {"": None, " ": " ", "007": "007", None: None},
    )


def test_parse_integer_accepts_digits_with_optional_sign(check):
    valid = {" 12 ": 12, "+5": 5, "-5": -5, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        ["12.0", "1e3", "", "TB", "1_000", "7\n", "٣", str(2**63), None]
    )
    check(parsing.parse_integer(col("t")), "t string", valid | invalid)


def test_parse_number_accepts_decimal_scientific_and_non_finite_values(check):
    valid = {" 1.5 ": 1.5, "\t-.5": -0.5, "001": 1.0, "3.": 3.0, "1E2": 100.0}
    non_finite = {
        "nan": math.nan,
        "-NaN": math.nan,
        "inf": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = dict.fromkeys(
        ["1d", "1f", "35,7", "1,000", "0x1p3", ".", "e5", " ", "", None]
    )
    check(parsing.parse_number(col("t")), "t string", valid | non_finite | invalid)


def test_parse_time_accepts_four_formats_and_truncates_to_seconds(check):
    valid = {
        "2024-1-5": datetime(2024, 1, 5),
        "2024-01-05 1:2:3": datetime(2024, 1, 5, 1, 2, 3),
        "2024-01-05 01:02:03.999999": datetime(2024, 1, 5, 1, 2, 3),
        "20240105010203": datetime(2024, 1, 5, 1, 2, 3),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    malformed = [
        "2024-01-05T01:02:03",
        "20240105",
        "2024",
        "2024-01-05 01:02",
        "2024-01-05 01:02:03.1234567",
        "",
    ]
    invalid = [
        "2023-02-30",
        "0000-01-01",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "20241305010203",
        None,
    ]
    check(
        parsing.parse_time(col("t")),
        "t string",
        valid | dict.fromkeys(malformed + invalid),
    )


@settings(max_examples=10)
@given(
    st.lists(
        st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(
            b"".join
        ),
        min_size=20,
    )
)
def test_decode_utf8_drops_only_invalid_bytes(spark, cells):
    latin1_rows = [(cell.decode("latin-1"),) for cell in cells]
    decoded = evaluate_expression(
        spark, parsing.decode_utf8(col("t")), "t string", latin1_rows
    )
    assert decoded == [cell.decode(errors="ignore") for cell in cells]


def test_build_service_id_pads_and_keeps_rightmost_digits(check):
    cases = {
        (123, "WA ", 1): "000000123-WA-00001",
        (1234567890, " IR", 100001): "234567890-IR-00001",
        (0, "", 0): "000000000--00000",
        (123, None, 1): None,
        (None, "WA", 1): None,
    }
    check(
        text.service_id(col("l"), col("t"), col("s")),
        "l bigint, t string, s bigint",
        cases,
    )


def test_mask_shows_at_most_five_characters(check):
    cases = {"12345678 ": "XXXXX45678", " 12": "XXXXX12", "": "XXXXX", None: None}
    check(text.mask_identifier(col("t")), "t string", cases)


def test_address_skips_blank_parts_and_keeps_inner_spaces(check):
    cases = {
        (" 12 ", "", "OAK  PARK "): "12 OAK  PARK",
        (None, " ", "ELM"): "ELM",
        (None, None, None): "",
    }
    check(
        text.format_address_line("a", "b", "c"), "a string, b string, c string", cases
    )


def test_cycle_route_is_null_only_for_a_null_part(check):
    cases = {("04 ", "07 "): "04-07", ("", " "): "-", ("04", None): None}
    check(text.format_cycle_route("c", "r"), "c string, r string", cases)


def test_invalid_split_dates_return_null_instead_of_rolling_over(check):
    valid = {
        (1, 24, 2, 29): date(2024, 2, 29),
        (0, 99, 12, 31): date(1999, 12, 31),
        (0, 100, 1, 1): date(2000, 1, 1),
    }
    invalid = [
        (0, 0, 0, 0),
        (1, 23, 2, 29),
        (1, 24, 11, 31),
        (1, 24, 13, 1),
        (1, 24, 1, 0),
        (None, 24, 1, 1),
    ]
    out_of_range = [
        (81, 0, 1, 1),
        (-10, 0, 1, 1),
        (2**31 - 1, 0, 1, 1),
        (1, 24, 1, 2**31 - 1),
        (1, 24, 1, -(2**31)),
    ]
    cases = valid | dict.fromkeys(invalid + out_of_range)
    schema = "d_cc int, d_yy int, d_mm int, d_dd int"
    check(dates.parse_split_date("d"), schema, cases)
    check(dates.struct_to_date(dates.decode_split_date("d")), schema, cases)


def test_packed_dates_use_given_base_century(check):
    cases = {
        240315: date(2024, 3, 15),
        1240315: date(2024, 3, 15),
        990315: date(2099, 3, 15),
    }
    invalid = dict.fromkeys([0, -240315, 31524, 230229, None])
    check(
        dates.struct_to_date(dates.decode_packed_date(col("n"), 2000)),
        "n int",
        cases | invalid,
    )
    check(
        dates.struct_to_date(dates.decode_packed_date(col("n"), 1900)),
        "n int",
        {990315: date(1999, 3, 15)},
    )


def test_packed_times_from_60_to_99_are_treated_as_seconds(check):
    cases = {
        59: "00:00:59",
        60: "00:01:00",
        75: "00:01:15",
        100: "00:01:00",
        134501: "13:45:01",
        275: "00:02:75",
    }
    check(
        dates.format_packed_time(col("n")),
        "n int",
        cases | {1234567: "23:45:67", None: None},
    )


def test_truncate_to_seconds_handles_pre_epoch_and_dst_gap_timestamps(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 3, 12, 2, 30, 0, 5),
        datetime.min,
        datetime.max,
    ]
    check(
        dates.truncate_to_seconds(col("t")),
        "t timestamp_ntz",
        {ts: ts.replace(microsecond=0) for ts in timestamps},
    )


def test_service_area_bounds_are_inclusive(check):
    inside = dict.fromkeys([(35.63, -78.97), (35.91, -78.72)], False)
    suspect = dict.fromkeys(
        [
            (35.92, -78.8),
            (35.8, -78.71),
            (None, -78.8),
            (35.8, math.nan),
            (-78.8, 35.8),
        ],
        True,
    )
    check(
        geo.is_suspect_position(col("lat"), col("lon"), ServiceArea()),
        "lat double, lon double",
        inside | suspect,
    )


def test_projection_matches_known_coordinates(check):
    points = {
        (33.75, -79.0): (2000000.0, 0.0),
        (35.79, -78.78): (2065245.3, 742528.9),
        (35.63, -78.97): (2008914.7, 684220.2),
        (36.5, -78.8): (2058793.1, 1000989.2),
    }
    points |= dict.fromkeys(
        [(90.0, 0.0), (35.0, 180.1), (math.nan, 0.0), (0.0, math.inf), (None, 0.0)],
        (None, None),
    )
    for axis, expression in enumerate(
        geo.project_coordinates(col("lat"), col("lon"), LambertConformalConic())
    ):
        check(
            expression,
            "lat double, lon double",
            {position: point[axis] for position, point in points.items()},
        )


def test_projection_is_true_to_scale_on_its_standard_parallels(spark):
    projection = LambertConformalConic()
    lon_step = 0.1
    equator_radius_ft = 6378137 * 3937 / 1200
    point = array(*geo.project_coordinates(col("lat"), col("lon"), projection))
    for parallel in (34 + 20 / 60, 36 + 10 / 60):
        west, east = evaluate_expression(
            spark,
            point,
            "lat double, lon double",
            [(parallel, -79.0), (parallel, -79.0 + lon_step)],
        )
        phi = math.radians(parallel)
        radius = (
            equator_radius_ft
            * math.cos(phi)
            / math.sqrt(1 - (projection.eccentricity * math.sin(phi)) ** 2)
        )
        assert math.dist(west, east) == pytest.approx(
            radius * math.radians(lon_step), abs=0.1
        )


def test_point_predicates_handle_unset_and_non_finite_coordinates(check):
    unset = dict.fromkeys([(0.0, 9.0), (9.0, -0.0), (None, 9.0), (None, None)], False)
    non_finite = [(math.nan, 1.0), (1.0, -math.inf)]
    schema = "x double, y double"
    check(
        geo.is_point_set("x", "y"),
        schema,
        unset | dict.fromkeys([(1.0, -2.0), *non_finite], True),
    )
    check(
        geo.is_valid_point("x", "y"),
        schema,
        unset | {(1.0, -2.0): True} | dict.fromkeys(non_finite, False),
    )
