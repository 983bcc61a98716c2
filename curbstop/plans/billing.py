"""Transformations of individual billing tables, which are joined to build the two extracts.

Billing enforces no key constraints: any value may be null and any row may be duplicated. String keys and codes are
compared with trailing spaces removed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    rtrim,
    trim,
    try_element_at,
    when,
)

from curbstop.functions.dates import (
    start_of_day,
    decode_packed_date,
    struct_to_date,
    parse_split_date,
)
from curbstop.functions.parsing import parse_integer
from curbstop.functions.text import (
    format_address_line,
    format_cycle_route,
    matches_code,
    service_id,
    trim_column,
    unpadded,
)
from curbstop.operators.intervals import contains_day
from curbstop.operators.joins import anti_join, left_join_distinct
from curbstop.operators.tables import with_pushdown_barrier

PURGED_STATUS = "P"
NOT_INSTALLED = 0

# The attr_type code of each equipment attribute in meter_attribute.
ATTRIBUTE_TYPES = {"multiplier": "TC", "radio": "FX", "register": "ER"}

# The code lookup is shared with other applications. These select billing's rows and each coded column's code_type.
BILLING_APPLICATION = "UT"
CODE_TYPES = {"placement_code": "ML", "make_code": "MM", "style_code": "ST"}
MAX_CONSTANT_CODES = 500

ADDRESS_PARTS = (
    "house_number",
    "pre_direction",
    "street_name",
    "street_suffix",
    "post_direction",
    "unit",
)

SERVICE_KEY = ["location_id", "service_type"]
SERVICE_POINT_KEY = [*SERVICE_KEY, "sequence"]


def is_purged() -> Column:
    """Return whether a meter row is purged (written off), or null if its status is null."""
    return rtrim("status_code") == PURGED_STATUS


def is_installed() -> Column:
    """Return whether a meter row is installed at a location, or null if its location is null."""
    return col("location_id") != NOT_INSTALLED


def meter_service_id() -> Column:
    """Build the `service_id` column for meter rows."""
    return service_id(*map(col, SERVICE_POINT_KEY)).alias("service_id")


def filter_in_service_meters(meter: DataFrame) -> DataFrame:
    """Return the meter rows known to be installed and not purged."""
    return meter.filter(~is_purged() & is_installed())


def pivot_meter_attributes(
    meter_attribute: DataFrame, names: Sequence[str] = tuple(ATTRIBUTE_TYPES)
) -> DataFrame:
    """Pivot the named attributes to one row per meter, taking the maximum raw string value and then trimming it."""
    attr_type = rtrim("attr_type")
    max_values = (
        trim(F.max(when(attr_type == ATTRIBUTE_TYPES[name], col("attr_value")))).alias(
            name
        )
        for name in names
    )
    return (
        meter_attribute.filter(
            isnotnull("meter_number")
            & matches_code("attr_type", map(ATTRIBUTE_TYPES.get, names))
        )
        .groupBy(unpadded("meter_number"))
        .agg(*max_values)
    )


def get_recorded_identifiers(meter_attribute: DataFrame) -> DataFrame:
    """Return every radio and register ever recorded for a meter, as `meter_number`, `kind` and trimmed `identifier`."""
    attr_type = rtrim("attr_type")
    radio_code = ATTRIBUTE_TYPES["radio"]
    register_code = ATTRIBUTE_TYPES["register"]
    return meter_attribute.filter(
        matches_code("attr_type", [radio_code, register_code])
    ).select(
        unpadded("meter_number"),
        when(attr_type == radio_code, "radio").otherwise("register").alias("kind"),
        trim("attr_value").alias("identifier"),
    )


def parse_agreement_dates(agreement: DataFrame) -> DataFrame:
    """Parse each agreement's start and end dates. An invalid date is treated as unbounded."""
    parsed = with_pushdown_barrier(
        agreement,
        start_date=parse_split_date("start"),
        end_date=parse_split_date("end"),
    )
    code_columns = map(unpadded, ("service_type", "status_code"))
    return parsed.select(
        "customer_id", "location_id", *code_columns, "start_date", "end_date"
    )


def is_active_agreement(as_of: date, statuses: Sequence[str]) -> Column:
    """Return whether an agreement with parsed dates has one of `statuses` and covers `as_of`."""
    return col("status_code").isin(*statuses) & contains_day(
        col("start_date"), col("end_date"), as_of
    )


def filter_active_agreements(
    agreement: DataFrame, as_of: date, statuses: Sequence[str]
) -> DataFrame:
    """Return the agreements active on `as_of`. The start date is inclusive and the end date is exclusive."""
    parsed = parse_agreement_dates(
        agreement.filter(matches_code("status_code", statuses))
    )
    return parsed.filter(contains_day(col("start_date"), col("end_date"), as_of))


def format_addresses(location_address: DataFrame) -> DataFrame:
    return location_address.select(
        "location_id", format_address_line(*ADDRESS_PARTS).alias("address")
    )


def get_billing_accounts(location_account: DataFrame) -> DataFrame:
    """Return each location's billing account, leaving `cycle` as a string."""
    return location_account.select(
        "location_id",
        trim_column("cycle"),
        format_cycle_route("cycle", "route").alias("cycle_route"),
        trim_column("jurisdiction"),
        trim_column("rate_class"),
    )


def get_active_customers(
    agreement: DataFrame, as_of: date, statuses: Sequence[str]
) -> DataFrame:
    """Return the `customer_id` of each active agreement, by location and unpadded service type."""
    return filter_active_agreements(agreement, as_of, statuses).select(
        *SERVICE_KEY, "customer_id"
    )


def with_placement_code(
    meters: DataFrame, service_point: DataFrame, is_balanced: bool = False
) -> DataFrame:
    """Add `placement_code` by joining service points on location, unpadded service type and sequence."""
    placements = service_point.select(
        "location_id", unpadded("service_type"), "sequence", unpadded("placement_code")
    )
    return left_join_distinct(meters, placements, SERVICE_POINT_KEY, is_balanced)


def with_purchase_dates(
    meters: DataFrame,
    meter_purchase: DataFrame,
    century: int,
    is_balanced: bool = False,
) -> DataFrame:
    """Add each unvalidated `purchase_date` by joining purchases on the unpadded meter number."""
    purchase_date = decode_packed_date(col("purchase_packed"), century).alias(
        "purchase_date"
    )
    return left_join_distinct(
        meters,
        meter_purchase.select(unpadded("meter_number"), purchase_date),
        ["meter_number"],
        is_balanced,
    )


def decode(df: DataFrame, code_lookup: DataFrame, **column_mapping: str) -> DataFrame:
    """Replace unpadded code columns with their descriptions, as in `decode(df, codes, make_code="meter_make")`.

    A code with multiple descriptions produces one row for each. A small lookup table is inlined as a map literal;
    a large one is joined.
    """
    billing_codes = code_lookup.filter(
        rtrim("application") == BILLING_APPLICATION
    ).select(unpadded("code_type"), unpadded("code"), trim_column("description"))
    collected_codes = (
        billing_codes.dropna(subset="code").limit(MAX_CONSTANT_CODES + 1).collect()
    )
    for code_column, output_column in column_mapping.items():
        if len(collected_codes) > MAX_CONSTANT_CODES:
            column_lookup = billing_codes.filter(
                col("code_type") == CODE_TYPES[code_column]
            ).drop("code_type")
            df = left_join_distinct(
                df, column_lookup.toDF(code_column, output_column), [code_column]
            )
        else:
            descriptions_by_code = defaultdict(list)
            for code_type, code, description in dict.fromkeys(collected_codes):
                if code_type == CODE_TYPES[code_column]:
                    descriptions_by_code[code].append(description)
            lookup_map = from_json(
                lit(json.dumps(descriptions_by_code)), "map<string, array<string>>"
            )
            df = df.withColumn(
                output_column, explode_outer(try_element_at(lookup_map, code_column))
            )
    return df.drop(*column_mapping)


def get_location_details(
    location_address: DataFrame, location_account: DataFrame
) -> DataFrame:
    """Return the distinct address and account combinations for each location. Either may be missing."""
    has_location = col("location_id").isNotNull()
    addresses = format_addresses(location_address).filter(has_location)
    accounts = get_billing_accounts(location_account).filter(has_location)
    accounts_without_address = anti_join(
        accounts, addresses, ["location_id"]
    ).withColumn("address", lit(""))
    details = left_join_distinct(
        addresses.distinct(), accounts, ["location_id"]
    ).unionByName(accounts_without_address)
    return details.withColumn("cycle", parse_integer(col("cycle"))).distinct()


def get_meter_descriptions(
    meter: DataFrame, service_point: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Return the distinct combinations of each meter's placement, make and style descriptions."""
    column_mapping = {
        "placement_code": "location_on_property",
        "make_code": "meter_make",
        "style_code": "meter_style",
    }
    meters = meter.select(
        trim_column("meter_number"),
        "location_id",
        "sequence",
        *map(unpadded, ("service_type", "make_code", "style_code")),
    )
    decoded = decode(
        with_placement_code(meters, service_point), code_lookup, **column_mapping
    )
    return decoded.select("meter_number", *column_mapping.values()).distinct()


def get_meter_dates(
    meter: DataFrame, meter_purchase: DataFrame, century: int
) -> DataFrame:
    """Return each meter's distinct combinations of install, manufacture and purchase date. Invalid dates are null."""
    meters = meter.select(
        unpadded("meter_number"),
        start_of_day(parse_split_date("install")).alias("install_date"),
        start_of_day(parse_split_date("made")).alias("manufacture_date"),
    )
    output_columns = {
        "meter_number": trim("meter_number"),
        "purchase_date": start_of_day(struct_to_date(col("purchase_date"))),
    }
    return (
        with_purchase_dates(meters, meter_purchase, century)
        .withColumns(output_columns)
        .distinct()
    )
