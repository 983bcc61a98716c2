"""Service extract: installed, unpurged meters enriched with address, account, equipment and customer data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from curbstop.functions.dates import decode_split_date
from curbstop.functions.text import mask_identifier, trim_column, unpadded
from curbstop.operators.coercion import coerce_schema, deduplicate_and_coerce
from curbstop.operators.joins import (
    left_join_distinct,
    distinct_for_join,
    is_key_balanced,
    lookup_join,
    semi_join,
)
from curbstop.operators.tables import find_rows_unique_to_one_table
from curbstop.plans import billing
from curbstop.schemas import SERVICE
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.tables import Tables, open_tables

SOURCES = (
    "meter",
    "meter_attribute",
    "agreement",
    "account_holder",
    "service_point",
    "location_account",
    "location_address",
    "code_lookup",
)
LOCATION_KEYED_SOURCES = (
    "agreement",
    "service_point",
    "location_account",
    "location_address",
)


def build_service_extract(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the service extract as of `settings.as_of`.

    Multiple matches in any table fan out a meter's rows, so a service ID can be duplicated; cleaning then
    quarantines it. The joins that add the most text run last to keep earlier shuffles narrow. Only joins on
    a skewed key incur the extra shuffles needed to split it.
    """
    sources = open_tables(tables, SOURCES)
    meters = billing.filter_in_service_meters(sources["meter"]).select(
        unpadded("meter_number"),
        "location_id",
        unpadded("service_type"),
        "sequence",
        trim_column("meter_size"),
        unpadded("make_code"),
        decode_split_date("install").alias("install_date"),
    )
    identifiers = billing.pivot_meter_attributes(
        sources["meter_attribute"], ["radio", "register"]
    )
    holders = sources["account_holder"].select(
        "customer_id", trim_column("customer_name")
    )
    customers = billing.get_active_customers(
        sources["agreement"], settings.as_of, settings.service_statuses
    )

    # A customer with a large number of names would skew the location keys they are joined to.
    holders_balanced = is_key_balanced("customer_id", holders)
    customer_balanced = holders_balanced and is_key_balanced(
        "customer_id", sources["agreement"]
    )
    location_balanced = holders_balanced and is_key_balanced(
        "location_id", meters, *map(sources.get, LOCATION_KEYED_SOURCES)
    )
    # Skew on a location would in turn propagate to its meter numbers.
    meter_balanced = location_balanced and is_key_balanced("meter_number", meters)

    named_customers = left_join_distinct(
        distinct_for_join(customers, ["customer_id"], customer_balanced),
        holders,
        ["customer_id"],
        customer_balanced,
    )
    df = distinct_for_join(meters, billing.SERVICE_POINT_KEY, location_balanced)
    df = billing.with_placement_code(df, sources["service_point"], location_balanced)
    df = left_join_distinct(
        df, named_customers.drop("customer_id"), billing.SERVICE_KEY, location_balanced
    )
    df = lookup_join(df, identifiers, ["meter_number"], even=meter_balanced)
    df = left_join_distinct(
        df,
        billing.get_billing_accounts(sources["location_account"]),
        ["location_id"],
        location_balanced,
    )
    df = left_join_distinct(
        df,
        billing.format_addresses(sources["location_address"]),
        ["location_id"],
        location_balanced,
    )
    df = billing.decode(
        df,
        sources["code_lookup"],
        placement_code="location_on_property",
        make_code="meter_make",
    )

    output_columns = {
        **_output_key_columns(),
        "address": coalesce("address", lit("")),
        "masked_meter_number": mask_identifier(col("meter_number")),
    }
    return deduplicate_and_coerce(df.withColumns(output_columns), SERVICE)


def _output_key_columns() -> dict[str, Column]:
    trimmed_keys = {name: trim(name) for name in ("meter_number", "service_type")}
    return {"service_id": billing.meter_service_id(), **trimmed_keys}


def get_billed_service_ids(meter: DataFrame) -> DataFrame:
    """Return the extract's service IDs from the meter table alone, since its joins neither add nor drop IDs."""
    return billing.filter_in_service_meters(meter).select(billing.meter_service_id())


def get_billed_identifiers(meter: DataFrame, meter_attribute: DataFrame) -> DataFrame:
    """Return the service extract's identifier columns, skipping the joins that could only duplicate them."""
    meters = billing.filter_in_service_meters(meter).select(
        unpadded("meter_number"), *billing.SERVICE_POINT_KEY
    )
    df = lookup_join(
        meters,
        billing.pivot_meter_attributes(meter_attribute, ["radio", "register"]),
        ["meter_number"],
    )
    df = df.withColumns(_output_key_columns())
    return coerce_schema(df, {name: SERVICE[name] for name in df.columns})


def filter_sources_by_service(tables: Tables, service_ids: DataFrame) -> Tables:
    """Filter the sources to yield a much cheaper extract of only the rows whose `service_id` is in `service_ids`."""
    sources = open_tables(tables, SOURCES)
    keyed_meters = sources["meter"].select("*", billing.meter_service_id())
    return {**sources, "meter": semi_join(keyed_meters, service_ids, ["service_id"])}


def diff_service_extracts(
    tables: Tables, end_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows removed from or added to the extract between `settings.as_of` and `end_date`.

    Only agreements depend on the date, so both extracts are restricted to locations where an agreement starts or
    ends in that interval.
    """
    sources = open_tables(tables, SOURCES)
    as_of_dates = {"leaves": settings.as_of, "enters": end_date}
    active_before, active_after = (
        billing.is_active_agreement(as_of, settings.service_statuses)
        for as_of in as_of_dates.values()
    )
    changed_agreements = billing.parse_agreement_dates(sources["agreement"]).filter(
        active_before != active_after
    )
    affected_sources = {
        **sources,
        "meter": semi_join(sources["meter"], changed_agreements, ["location_id"]),
    }
    extracts = {
        direction: build_service_extract(
            affected_sources, replace(settings, as_of=as_of)
        )
        for direction, as_of in as_of_dates.items()
    }
    return find_rows_unique_to_one_table("direction", extracts)
