"""Tests for data skew: with broadcast joins disabled, a hot key with a third of the rows must be split across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, md5, spark_partition_id, when

from curbstop.operators.joins import (
    ROWS_PER_TASK_SETTING,
    anti_join,
    left_join_distinct,
    is_key_balanced,
    lookup_join,
)
from curbstop.operators.sequences import with_next_row
from curbstop.plans.cleaning import DEVICE_VALIDATOR
from tests.support import to_multiset, configured, get_final_plan, create_df

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_on_a_large_cluster(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        ROWS_PER_TASK_SETTING: "1000",
    }
    with configured(spark, skew_conf):
        yield


def make_skewed_df(spark, hot_key="hot"):
    id_string = col("id").cast("string")
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(id_string)
    return spark.range(N_ROWS, numPartitions=8).select(
        key.alias("key"), md5(id_string).alias("value")
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_plain_join_to_aggregate_leaves_hot_key_in_one_partition(spark):
    df = make_skewed_df(spark)
    assert (
        get_max_partition_share(df.join(df.groupBy("key").count(), "key", "left"))
        > 0.33
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_join_splits_hot_key(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], null_safe=True)
    assert get_max_partition_share(joined_df) < 0.1
    assert to_multiset(joined_df.select("count")) == {
        (1,): N_ROWS * 2 // 3,
        (N_ROWS // 3,): N_ROWS // 3,
    }


def test_joins_on_same_key_share_shuffle_unless_skewed(spark):
    def join_twice(df):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        return lookup_join(
            joined_df, df.groupBy("key").agg(F.max("value").alias("last")), ["key"]
        )

    assert get_max_partition_share(join_twice(make_skewed_df(spark))) < 0.1
    balanced_plan = get_final_plan(
        join_twice(make_skewed_df(spark).filter("key != 'hot'"))
    )
    assert balanced_plan.count("Exchange hashpartitioning") == 1 + 2 + 2


def test_left_join_distinct_splits_hot_key_in_right_table(spark):
    left_df = create_df(
        spark,
        "key string, n int",
        [("hot", 1), ("hot", 2), ("1", 3), ("absent", 4), (None, 5)],
    )
    right_df = make_skewed_df(spark)
    joined_df = left_join_distinct(left_df, right_df.union(right_df), ["key"])
    assert get_max_partition_share(joined_df) < 0.25
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))


def test_duplicates_on_both_sides_do_not_cause_join_fan_out(spark):
    duplicates_df = spark.range(N_ROWS).select(
        lit("hot").alias("key"), lit("same").alias("value")
    )
    assert (
        left_join_distinct(
            make_skewed_df(spark).drop("value"), duplicates_df, ["key"]
        ).count()
        == N_ROWS
    )
    assert (
        anti_join(make_skewed_df(spark), duplicates_df, ["key"]).count()
        == N_ROWS * 2 // 3
    )


def test_duplicate_rows_do_not_trigger_skew_handling(spark):
    duplicates_df = spark.range(N_ROWS).select(
        lit("hot").alias("key"), lit("same").alias("value")
    )
    assert "_n_parts" not in get_final_plan(
        left_join_distinct(make_skewed_df(spark).drop("value"), duplicates_df, ["key"])
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_key_is_balanced_only_if_no_table_is_skewed(spark, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    balanced_df = skewed_df.filter("key != 'hot'")
    assert is_key_balanced("key", balanced_df, balanced_df) and not is_key_balanced(
        "key", balanced_df, skewed_df
    )


def test_validation_distributes_placeholder_identifier_across_partitions(spark):
    flagged_df = DEVICE_VALIDATOR.flag(make_skewed_df(spark).toDF("register", "radio"))
    assert get_max_partition_share(flagged_df) < 0.1
    assert DEVICE_VALIDATOR.reported(flagged_df).count() == N_ROWS // 3


def test_with_next_row_distributes_hot_key_across_partitions(spark):
    id_col = col("id")
    df = spark.range(N_ROWS).select(
        when(id_col % 3 == 0, -1).otherwise(id_col).alias("key"), "id"
    )
    with_next_df = with_next_row(df, "key", ["id"], floor(id_col / 300))
    assert get_max_partition_share(with_next_df) < 0.1
    hot_key_ids = range(0, N_ROWS, 3)
    assert to_multiset(
        with_next_df.filter("key = -1").select("id", "next.id")
    ) == to_multiset(zip(hot_key_ids, [*hot_key_ids[1:], None]))
    assert with_next_df.filter("key != -1 and next is not null").isEmpty()
