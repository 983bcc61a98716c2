"""Per-key window operations that avoid sorting all rows of a skewed key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, row_number, struct, when


def with_next_row(
    df: DataFrame, key: str, order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add `next`, a struct of the `order_by` columns from the key's next row, or null for its last row.

    Rows must be unique on `key` and `order_by`. `bucket` must split the ordering into contiguous ranges of bounded
    size, such as months. The next row is first looked up within each bucket; only the first and last row of each
    bucket then go into a shared window partition to link adjacent buckets.
    """
    sort_key = struct(*order_by)
    bucket_window = Window.partitionBy(key, "_span").orderBy(*order_by)
    bucketed_df = df.withColumn("_span", bucket).withColumns(
        {
            "next": lead(sort_key).over(bucket_window),
            "_rank": row_number().over(bucket_window),
        }
    )
    interior_bucket = when((col("_rank") > 1) & col("next").isNotNull(), col("_span"))
    boundary_window = Window.partitionBy(key, interior_bucket).orderBy(*order_by)
    return bucketed_df.withColumn(
        "next", coalesce("next", lead(sort_key).over(boundary_window))
    ).drop("_span", "_rank")


def running_totals(
    deltas: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by `keys` and `time_col`, and add its running total as `total_<measure>`.

    Aggregating first leaves at most one row per `time_col` value in each window partition.
    """
    summed_df = deltas.groupBy(*keys, time_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return summed_df.withColumns(
        {f"total_{name}": F.sum(name).over(cumulative_window) for name in measures}
    )


def threshold_crossing(measure: str, threshold: int) -> Column:
    """For a `running_totals` row, return 1 if the total rises to or past `threshold`, -1 if it drops below, else 0."""
    current_total = col(f"total_{measure}")
    previous_total = current_total - col(measure)
    return (current_total >= threshold).cast("int") - (
        previous_total >= threshold
    ).cast("int")
