"""Data quality audits of the billing records, surfacing problems that the extracts would null out or skip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    month,
    rtrim,
    sequence,
    trim,
    when,
    year,
)

from curbstop.functions.dates import (
    decode_packed_date,
    struct_to_date,
    parse_split_date,
)
from curbstop.functions.parsing import PARSERS
from curbstop.functions.text import trim_column, unpadded
from curbstop.operators.intervals import find_overlaps
from curbstop.operators.joins import lookup_join
from curbstop.operators.sequences import threshold_crossing, running_totals
from curbstop.operators.tables import explode_records, union_all, union_labelled
from curbstop.plans import billing
from curbstop.plans.events import INSTALL, REMOVE, get_latest_event_per_meter
from curbstop.schemas import BILLING_TABLES, DEVICE
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.feed import parse_lines
from curbstop.sources.tables import Tables, open_tables

# Foreign keys between billing tables, as a mapping from key columns to (child, parent) table pairs.
FOREIGN_KEYS = {
    ("meter_number",): [
        ("meter_purchase", "meter"),
        ("meter_attribute", "meter"),
        ("meter_event", "meter"),
    ],
    ("location_id",): [
        ("meter", "location_address"),
        ("meter", "location_account"),
        ("agreement", "location_account"),
    ],
    ("location_id", "service_type", "sequence"): [("meter", "service_point")],
    ("customer_id",): [("agreement", "account_holder")],
}


def count_conversion_failures(
    tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the blank, converted and unparseable values of each source field. Scans each table once."""

    def convert_string(name: str, dtype: str) -> tuple[Column, Column]:
        return coalesce(trim(name), lit("")) == "", PARSERS[dtype](col(name))

    def convert_split_date(prefix: str) -> tuple[Column, Column]:
        is_populated = greatest(
            *(col(f"{prefix}_{part}") != 0 for part in ("cc", "yy", "mm", "dd"))
        )
        return ~is_populated.eqNullSafe(True), parse_split_date(prefix)

    packed_date = col("purchase_packed")
    purchase_exprs = coalesce(packed_date, lit(0)) == 0, struct_to_date(
        decode_packed_date(packed_date, settings.purchase_century)
    )
    fields = {
        "meter": {
            "install_date": convert_split_date("install"),
            "manufacture_date": convert_split_date("made"),
        },
        "meter_purchase": {"purchase_date": purchase_exprs},
        "agreement": {
            "start_date": convert_split_date("start"),
            "end_date": convert_split_date("end"),
        },
        "meter_event": {"event_date": convert_split_date("event")},
        "location_account": {"cycle": convert_string("cycle", "bigint")},
        "meter_attribute": {"multiplier": convert_string("attr_value", "double")},
        "device_feed": {
            name: convert_string(name, dtype)
            for name, dtype in DEVICE.items()
            if dtype != "string"
        },
    }
    source = open_tables(tables, list(fields))
    is_multiplier = rtrim("attr_type") == billing.ATTRIBUTE_TYPES["multiplier"]
    source["meter_attribute"] = source["meter_attribute"].filter(is_multiplier)
    source["device_feed"] = parse_lines(
        source["device_feed"], dict.fromkeys(fields["device_feed"], "string")
    )
    return union_all(
        _count_conversion_outcomes(source[table], fields[table]) for table in fields
    )


def _count_conversion_outcomes(
    df: DataFrame, fields: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    def build_metrics(
        field: str, is_blank: Column, converted: Column
    ) -> dict[str, Column | str]:
        n_blank = count_if(is_blank)
        n_converted = count(converted)
        n_failed = count(lit(1)) - n_blank - n_converted
        return {
            "field": field,
            "n_blank": n_blank,
            "n_converted": n_converted,
            "n_lost": n_failed,
        }

    return df.agg(
        explode_records(build_metrics(field, *exprs) for field, exprs in fields.items())
    )


def count_foreign_key_violations(tables: Tables) -> DataFrame:
    """Count the child rows with a null or orphaned key for each foreign key between billing tables."""
    source = open_tables(
        tables,
        sorted(
            {
                table
                for table_pairs in FOREIGN_KEYS.values()
                for pair in table_pairs
                for table in pair
            }
        ),
    )
    return union_all(
        _check_foreign_keys(source, keys, table_pairs)
        for keys, table_pairs in FOREIGN_KEYS.items()
    )


def _check_foreign_keys(
    source: Tables, keys: Sequence[str], table_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check all foreign keys on `keys` in one aggregation by counting the rows per key in each table."""
    child_tables = {child for child, _ in table_pairs}

    def select_keys(table: str) -> DataFrame:
        df = source[table]
        if table == "meter" and table in child_tables:
            df = df.filter(~col("location_id").eqNullSafe(billing.NOT_INSTALLED))
        return df.select(
            *(
                unpadded(key) if BILLING_TABLES[table][key] == "string" else key
                for key in keys
            )
        )

    def count_rows(table: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(table))), lit(0))

    def build_metrics(child: str, parent: str) -> dict[str, Column | str]:
        has_null_key = array_max(array(*map(isnull, keys)))
        is_orphan = ~has_null_key & (col(child) > 0) & (col(parent) == 0)
        return {
            "child_table": child,
            "parent_table": parent,
            "n_rows": count_rows(child, lit(True)),
            "n_null": count_rows(child, has_null_key),
            "n_broken": count_rows(child, is_orphan),
            "n_broken_keys": count_if(is_orphan),
        }

    table_names = sorted({table for pair in table_pairs for table in pair})
    return (
        union_labelled("table", {table: select_keys(table) for table in table_names})
        .groupBy(*keys)
        .agg(*(count_if(col("table") == table).alias(table) for table in table_names))
        .agg(explode_records(build_metrics(*pair) for pair in table_pairs))
    )


def find_overlapping_agreements(
    agreement: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the periods, past or future, in which two different customers have agreements for the same service."""
    service_agreements = _get_complete_agreements(agreement).filter(
        col("status_code").isin(*settings.service_statuses)
    )
    overlaps = find_overlaps(
        service_agreements, billing.SERVICE_KEY, "customer_id", "start_date", "end_date"
    )
    return overlaps.withColumnsRenamed(
        {"owner_a": "customer_a", "owner_b": "customer_b"}
    )


def count_services_by_month(
    agreement: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count the served locations, and those with multiple customers, per service type on the first of each month.

    Instead of being exploded into months, each agreement emits a +1 delta at its start and a -1 at its end. Running
    totals roll agreement deltas up into customer deltas, then location deltas, and finally the counts.
    """
    base_month = first_month.replace(day=1)
    n_months = (
        (last_month.year - base_month.year) * 12
        + last_month.month
        - base_month.month
        + 1
    )

    def ceil_month_index(date_col: str, default: int) -> Column:
        month_index = (
            (year(date_col) - base_month.year) * 12
            + month(date_col)
            - base_month.month
            + (dayofmonth(date_col) > 1).cast("int")
        )
        return least(
            greatest(coalesce(month_index, lit(default)), lit(0)), lit(n_months)
        )

    service_keys = billing.SERVICE_KEY
    customer_keys = [*billing.SERVICE_KEY, "customer_id"]
    intervals = _get_complete_agreements(agreement).select(
        *customer_keys,
        ceil_month_index("start_date", 0).alias("up"),
        ceil_month_index("end_date", n_months).alias("down"),
    )
    delta_records = (
        {"month": col("up"), "agreements": lit(1)},
        {"month": col("down"), "agreements": lit(-1)},
    )
    deltas = intervals.filter("up < down").select(
        *customer_keys, explode_records(delta_records)
    )
    deltas = running_totals(deltas, customer_keys, "month", ["agreements"]).withColumn(
        "customers", threshold_crossing("agreements", 1)
    )
    deltas = running_totals(
        deltas.filter("customers != 0"), service_keys, "month", ["customers"]
    ).withColumns(
        {
            "served": threshold_crossing("customers", 1),
            "shared": threshold_crossing("customers", 2),
        }
    )
    totals = running_totals(deltas, ["service_type"], "month", ["served", "shared"])
    return (
        totals.withColumn(
            "until",
            lead("month").over(Window.partitionBy("service_type").orderBy("month")),
        )
        .filter(col("total_served") > 0)
        .withColumn("month", explode(sequence("month", col("until") - 1)))
        .select(
            add_months(lit(base_month), "month").alias("month_start"),
            "service_type",
            col("total_served").alias("n_locations"),
            col("total_shared").alias("n_shared"),
        )
    )


def _get_complete_agreements(agreement: DataFrame) -> DataFrame:
    has_required_keys = "customer_id is not null and location_id is not null and service_type is not null"
    return billing.parse_agreement_dates(agreement.filter(has_required_keys))


def find_unbilled_meters(
    meter: DataFrame, agreement: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the in-service meters with no active agreement, along with the date their last agreement ended."""
    as_of = lit(settings.as_of)
    end_date = col("end_date")
    coverage = (
        billing.parse_agreement_dates(agreement)
        .groupBy(*billing.SERVICE_KEY)
        .agg(
            bool_or(
                billing.is_active_agreement(settings.as_of, settings.service_statuses)
            ).alias("covered"),
            F.max(when(end_date <= as_of, end_date)).alias("last_end_date"),
        )
    )
    meters = billing.filter_in_service_meters(meter).select(
        trim_column("meter_number"), "location_id", unpadded("service_type"), "sequence"
    )
    days_unbilled = (
        datediff(as_of, "last_end_date").cast("bigint").alias("days_unbilled")
    )
    return (
        lookup_join(meters, coverage, billing.SERVICE_KEY)
        .filter(~col("covered").eqNullSafe(True))
        .select(
            "meter_number", billing.meter_service_id(), "last_end_date", days_unbilled
        )
        .distinct()
    )


def find_last_event_conflicts(meter: DataFrame, meter_event: DataFrame) -> DataFrame:
    """Find the meters whose recorded location contradicts their latest install or removal event."""
    meter_locations = (
        meter.select(unpadded("meter_number"), "location_id").dropna().distinct()
    )
    last_event_types = col("last_event_types")
    is_installed = billing.is_installed()
    conflict = (
        when(array_size(last_event_types) > 1, "tied_events")
        .when(
            is_installed & array_contains(last_event_types, REMOVE),
            "installed_but_removed",
        )
        .when(
            ~is_installed & array_contains(last_event_types, INSTALL),
            "shelved_but_installed",
        )
        .when(is_installed & last_event_types.isNull(), "installed_without_event")
    )
    return (
        lookup_join(
            meter_locations, get_latest_event_per_meter(meter_event), ["meter_number"]
        )
        .select("meter_number", "location_id", conflict.alias("conflict"), "event_text")
        .filter(col("conflict").isNotNull())
    )
