"""Test the skew-handling primitives that distribute hot keys across tasks."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from adloom.operators.joins import fits_broadcast, lookup_join, repeat_rows, tiled_join
from adloom.operators.sequencing import (
    compute_running_aggregates,
    add_row_numbers,
    assign_sorted_blocks,
)
from adloom.sources.scratch import materialize, release, scratch_scope
from tests.support import (
    get_executed_plan,
    make_dataframe,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_share(df):
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    lookup_df = materialize(spark.range(1000))
    assert fits_broadcast(lookup_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert not fits_broadcast(lookup_df)
        assert "Broadcast" not in get_executed_plan(
            lookup_join(spark.range(5000), lookup_df, "id", "inner")
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_shuffle_lookup_join_splits_hot_key_across_partitions(spark, hot_key):
    join_key = (
        when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000).alias("key")
    )
    facts_df = spark.range(0, 60_000, 1, 16).select("id", join_key)
    lookup_df = (
        spark.range(3000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST | NO_COALESCING | skew_join_settings):
        joined_df = materialize(
            lookup_join(facts_df, lookup_df, "key").withColumn(
                "task", spark_partition_id()
            )
        )
    partition_sizes = [
        size for _, size in collect_sorted_rows(joined_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 10_000


def test_null_safe_join_is_opt_in(spark):
    facts_df = make_dataframe(spark, {"key": "string"}, [(None,)])
    lookup_df = make_dataframe(spark, {"key": "string", "value": "int"}, [(None, 1)])
    assert collect_sorted_rows(lookup_join(facts_df, lookup_df, "key")) == [
        (None, None)
    ]
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, "key", nulls_match=True)
    ) == [(None, 1)]


def test_tiled_join_matches_inner_join_and_balances_partitions(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["warm", "cold", None]
    left_df = make_dataframe(
        spark,
        {"key": "string", "a": "int"},
        [(rng.choice([*keys, "left only"]), n) for n in range(150)],
    )
    right_df = make_dataframe(
        spark, {"key": "string", "b": "int"}, [(rng.choice(keys), n) for n in range(90)]
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_max_partition_share(joined_df) < 0.3


def test_repeat_rows_expands_counts_across_chunks(spark):
    counts_df = make_dataframe(
        spark, {"value": "string", "copies": "bigint"}, [("a", 1), ("b", 4), (None, 9)]
    )
    assert (
        collect_sorted_rows(repeat_rows(counts_df, "copies", chunk=4))
        == [(None,)] * 9 + [("a",)] + [("b",)] * 4
    )


@pytest.fixture(scope="module")
def ordered_rows(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.choice([None, -2, 1, 5, n]))
        for n in range(200)
    ]
    return make_dataframe(
        spark, {"key": "string", "position": "int", "x": "bigint"}, rows
    )


def test_blockwise_running_aggregates_match_window_functions(ordered_rows):
    input_df = ordered_rows.withColumns(
        dict.fromkeys(["sum", "max", "min_after"], col("x"))
    )
    output_filter = col("position") % 7 == 0
    forward_aggs = {"sum": F.sum, "max": F.max}
    backward_aggs = {"min_after": F.min}
    actual_df = compute_running_aggregates(
        input_df, ["key"], ["position"], forward_aggs, backward_aggs, output_filter
    )

    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order)
        for order in (asc("position"), desc("position"))
    )
    window_columns = {
        "sum": F.sum("x").over(asc_window),
        "max": F.max("x").over(asc_window),
        "min_after": F.min("x").over(desc_window),
    }
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        input_df.withColumns(window_columns).filter(output_filter)
    )


def test_row_numbers_do_not_depend_on_hot_key_threshold(ordered_rows):
    def collect_numbered_rows(max_window_rows):
        order_by = [col("position") % 3, "x", "position"]
        return collect_sorted_rows(
            add_row_numbers(
                ordered_rows, ["key"], order_by, "number", "of", max_window_rows
            )
        )

    assert (
        collect_numbered_rows(0)
        == collect_numbered_rows(50)
        == collect_numbered_rows(1000)
    )


def test_rows_with_same_timestamp_are_distributed_across_blocks(spark):
    burst_df = spark.range(8000).select(
        lit("robot").alias("user"), lit(0).alias("time"), "id"
    )
    block_sizes = [
        size
        for _, size in collect_sorted_rows(
            assign_sorted_blocks(burst_df, ["user"], ["time"]).groupBy("_block").count()
        )
    ]
    assert len(block_sizes) == 8 and max(block_sizes) < 1500


def test_scratch_scope_deletes_intermediates_but_preserves_result_and_input(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with scratch_scope() as materialize_result:
        intermediate_df = materialize(input_df)
        result_df = materialize_result(intermediate_df)
        intermediate_file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
        release(input_df)
        assert intermediate_file.exists()
    assert (
        not intermediate_file.parent.exists()
        and result_df.count() == input_df.count() == 3
    )
