"""Cross-record plausibility checks for well-formed records that pass cleaning but conflict with other data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    get,
    least,
    lit,
    struct,
    trim,
    when,
)

from curbstop.functions.dates import try_make_date, integer_divide, parse_split_date
from curbstop.functions.text import unpadded
from curbstop.operators.intervals import contains_day
from curbstop.operators.joins import left_join_distinct, lookup_join
from curbstop.operators.tables import with_pushdown_barrier
from curbstop.plans import billing
from curbstop.settings import DEFAULTS, Settings

ACTIVE_STATUSES = ("A", "T")
CLOSED_STATUSES = ("F", "I")

AS_RECORDED = "as_recorded"


def find_agreement_status_conflicts(
    agreement: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct agreements whose status conflicts with their dates as of the business date."""
    start = col("start_date")
    end = col("end_date")
    status = col("status_code")
    conflict = (
        when(end < start, "ends_before_start")
        .when(
            status.isin(*ACTIVE_STATUSES),
            when(end <= lit(settings.as_of), "running_but_ended"),
        )
        .when(
            status.isin(*CLOSED_STATUSES),
            when(contains_day(start, end, settings.as_of), "closed_but_running"),
        )
        .otherwise("unknown_status")
    )
    return (
        billing.parse_agreement_dates(agreement)
        .withColumn("conflict", conflict)
        .dropna(subset="conflict")
        .distinct()
    )


def suggest_purchase_date_repairs(
    meter: DataFrame, meter_purchase: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invalid or implausible purchase dates, each with the first plausible alternative parse.

    A date is plausible if it is no earlier than the meter's manufacture date and no later than either its install
    date or the business date.
    """
    meter_dates = meter.groupBy(unpadded("meter_number")).agg(
        F.min(parse_split_date("made")).alias("made"),
        F.max(parse_split_date("install")).alias("installed"),
    )
    packed = col("purchase_packed")
    century = settings.purchase_century
    first, second, third = (
        integer_divide(packed, divisor) % 100 for divisor in (10000, 100, 1)
    )

    def build_candidate(fault: str, year: Column, month: Column, day: Column) -> Column:
        return struct(
            lit(fault).alias("fault"), try_make_date(year, month, day).alias("date")
        )

    def is_plausible(candidate: Column) -> Column:
        day = candidate["date"]
        return day.between(
            coalesce("made", day), least("installed", lit(settings.as_of))
        )

    candidates = array(
        build_candidate(AS_RECORDED, century + first, second, third),
        build_candidate("earlier_century", century - 100 + first, second, third),
        *(
            build_candidate("month_first", base + third, first, second)
            for base in (century, century - 100)
        ),
    )
    purchases = meter_purchase.filter(packed > 0).select(
        unpadded("meter_number"), packed
    )
    parsed = with_pushdown_barrier(
        lookup_join(purchases, meter_dates, ["meter_number"]), readings=candidates
    )
    classified = with_pushdown_barrier(
        parsed, best=get(F.filter("readings", is_plausible), 0)
    ).select(
        *purchases.columns,
        col("readings")[0]["date"].alias("purchase_date"),
        coalesce("best.fault", lit("unexplained")).alias("fault"),
        col("best.date").alias("repaired_date"),
    )
    return classified.filter(col("fault") != AS_RECORDED).distinct()


def find_duplicate_customers(
    agreement: DataFrame, account_holder: DataFrame
) -> DataFrame:
    """Return customers that share a name and location with a lower customer id, with the lowest id as `same_as`.

    Names are trimmed before comparison, and blank names are ignored. Duplicates are compared only with the lowest
    id in their group, which avoids a pairwise join explosion when many ids share a name.
    """
    names = account_holder.select(
        "customer_id", trim("customer_name").alias("customer_name")
    )
    customer_locations = (
        agreement.select("location_id", "customer_id").dropna().distinct()
    )
    customers = left_join_distinct(customer_locations, names, ["customer_id"]).filter(
        col("customer_name") != ""
    )
    group_keys = ["location_id", "customer_name"]
    id_ranges = customers.groupBy(*group_keys).agg(
        F.min("customer_id").alias("same_as"), F.max("customer_id").alias("last")
    )
    duplicates = lookup_join(
        customers, id_ranges.filter("same_as < last"), group_keys, "inner"
    ).filter("customer_id > same_as")
    return duplicates.select(*group_keys, "customer_id", "same_as")


def find_stale_devices(
    services: DataFrame,
    messages: DataFrame,
    min_days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return services whose radio's latest dated message is at least `min_days` before the business date."""
    latest_messages = messages.groupBy("radio").agg(
        F.max("message_time").alias("last_message_time")
    )
    days_silent = datediff(
        lit(settings.as_of), col("last_message_time").cast("date")
    ).cast("bigint")
    stale_radios = latest_messages.withColumn("days_silent", days_silent).filter(
        col("days_silent") >= min_days
    )
    return lookup_join(
        services.select("service_id", "meter_number", "radio"),
        stale_radios,
        ["radio"],
        "inner",
    ).distinct()
