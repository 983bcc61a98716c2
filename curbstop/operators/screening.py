"""Data quality checks that quarantine rows with missing or duplicate keys.

A suite is an ordered list of checks. Each check receives the rows that passed the previous checks and *reports*
violations across all of them for each of its columns, but *drops* rows one column at a time. For example, given
the (radio, register) pairs (r1, g1), (r1, g2) and (r2, g2), the last is reported for a duplicate register but
still passes, because (r1, g2) has already been dropped for a duplicate radio.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from curbstop.operators.joins import lookup_join
from curbstop.operators.keys import filter_unique_keys
from curbstop.operators.sieve import build_bloom_filter
from curbstop.operators.tables import union_all
from curbstop.sources.scratch import Scratch

DROP_REASON_COLUMN = "dropped_for"
_EXAMINED_COLUMN = "_examined"


def _record_check_result(
    df: DataFrame, reason: str, should_report: Column, should_drop: Column
) -> DataFrame:
    return df.withColumns(
        {
            reason: col(_EXAMINED_COLUMN) & should_report,
            DROP_REASON_COLUMN: coalesce(DROP_REASON_COLUMN, when(should_drop, reason)),
        }
    )


def _is_missing(column: str) -> Column:
    return coalesce(column, lit("")) == ""


class NotEmptyCheck:
    """Check that string columns are neither null nor empty. Whitespace-only values pass."""

    def __init__(self, *columns: str):
        self.reasons = {column: f"missing_{column}" for column in columns}

    def flag(self, df: DataFrame, column: str) -> DataFrame:
        is_missing = _is_missing(column)
        return _record_check_result(df, self.reasons[column], is_missing, is_missing)

    def flag_unrivalled(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(self.reasons[column], lit(False))

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        return df.filter(col(column) != "")


class UniqueCheck:
    """Check that each column has no duplicate values. Null is treated as a regular value."""

    def __init__(self, *columns: str):
        self.reasons = {column: f"duplicate_{column}" for column in columns}

    def flag(self, df: DataFrame, column: str) -> DataFrame:
        duplicates = (
            df.filter(_EXAMINED_COLUMN)
            .groupBy(column)
            .agg(
                count(lit(1)).alias("_n_examined"),
                count_if(isnull(DROP_REASON_COLUMN)).alias("_n_left"),
            )
            .filter(col("_n_examined") > 1)
            .select(column, "_n_left")
        )
        n_remaining = col("_n_left")
        joined_df = lookup_join(df, duplicates, [column], null_safe=True)
        return _record_check_result(
            joined_df, self.reasons[column], n_remaining.isNotNull(), n_remaining > 1
        ).drop("_n_left")

    def flag_unrivalled(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(self.reasons[column], lit(False))

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        return filter_unique_keys(df, column)


class Screen:
    """Data quality checks to run in order."""

    def __init__(self, *checks: NotEmptyCheck | UniqueCheck):
        self.checks = checks
        self.reasons = [reason for check in checks for reason in check.reasons.values()]

    def flag(self, df: DataFrame, unrivalled: bool = False) -> DataFrame:
        """Add a boolean column per reason, plus `dropped_for`, which is null if the row passes.

        Set `unrivalled` to skip the shuffle when the checked columns are known to have no missing or duplicate values.
        """
        df = df.withColumn(DROP_REASON_COLUMN, lit(None).cast("string"))
        for check in self.checks:
            df = df.withColumn(_EXAMINED_COLUMN, isnull(DROP_REASON_COLUMN))
            for column in check.reasons:
                df = (
                    check.flag_unrivalled(df, column)
                    if unrivalled
                    else check.flag(df, column)
                )
        return df.drop(_EXAMINED_COLUMN)

    def flag_in_parts(
        self, df: DataFrame, scratch: Scratch | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the output of `flag` in two parts: rows with missing or possibly duplicate values, and the rest.

        Intended for wide DataFrames that are cheap to rescan. All violations are in the first part, so only that part
        is shuffled at full width or needed by `dropped` and `reported`. With `scratch`, its rows are materialized
        once instead of being recomputed for each check.
        """
        unique_cols = [
            column
            for check in self.checks
            if isinstance(check, UniqueCheck)
            for column in check.reasons
        ]
        hashes = {column: xxhash64(lit(column), column) for column in unique_cols}
        counts = {column: df.groupBy(column).count() for column in unique_cols}
        duplicate_hashes = (
            counts[column].filter("count > 1").select(hashes[column].alias("hash"))
            for column in unique_cols
        )
        may_be_duplicate = reduce(
            or_, map(build_bloom_filter(union_all(duplicate_hashes)), hashes.values())
        )
        required_cols = [
            column
            for check in self.checks
            if isinstance(check, NotEmptyCheck)
            for column in check.reasons
        ]
        may_fail = reduce(or_, map(_is_missing, required_cols), may_be_duplicate)
        suspect_df = (
            scratch.materialize(df.filter(may_fail), "doubtful")
            if scratch
            else df.filter(may_fail)
        )
        return self.flag(suspect_df), self.flag(df.filter(~may_fail), unrivalled=True)

    def passed(self, flagged_df: DataFrame) -> DataFrame:
        """Return the passing rows from the output of `flag`."""
        return flagged_df.filter(isnull(DROP_REASON_COLUMN)).drop(
            DROP_REASON_COLUMN, *self.reasons
        )

    def dropped(self, flagged_df: DataFrame) -> DataFrame:
        """Return the rejected rows from the output of `flag`."""
        return flagged_df.filter(isnotnull(DROP_REASON_COLUMN)).drop(
            DROP_REASON_COLUMN, *self.reasons
        )

    def reported(self, flagged_df: DataFrame) -> DataFrame:
        """Explode the output of `flag` into one row per violation, with its `reason`."""
        reasons = array_compact(
            array(*(when(col(reason), reason) for reason in self.reasons))
        )
        violations = flagged_df.filter(" or ".join(self.reasons))
        return violations.select(explode(reasons).alias("reason"), "*").drop(
            DROP_REASON_COLUMN, *self.reasons
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the same rows as `passed(flag(df))`, scanning `df` only once but sorting it for every check."""
        for check in self.checks:
            for column in check.reasons:
                df = check.keep(df, column)
        return df

    def clean_wide(self, df: DataFrame) -> DataFrame:
        """Run `clean` on just the checked columns and semi-join back. Suits wide inputs that are cheap to scan twice."""
        checked_cols = list(
            dict.fromkeys(column for check in self.checks for column in check.reasons)
        )
        return lookup_join(
            df,
            self.clean(df.select(*checked_cols)),
            checked_cols,
            "left_semi",
            null_safe=True,
        )
