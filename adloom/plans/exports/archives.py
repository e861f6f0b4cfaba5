"""Archive maintenance: audit delivered files and apply stricter privacy policies to a masked log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, max_by, to_date

from adloom.functions.columns import any_of, named
from adloom.functions.numbers import exact_sum, null_to_zero
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy
from adloom.plans.exports.recurring import SAMPLE, receipts_table
from adloom.sources.delimited import read_delimited
from adloom.sources.files import find_first_data_file, exists, list_names
from adloom.sources.loads import LOAD_COLUMN
from adloom.sources.log_store import LOG_DATE_COLUMN
from adloom.sources.partitions import copy_date_partitions, write_partitions
from adloom.sources.schemas import typed
from adloom.sources.tables import empty_table, rebuild_table

# Maps each PII column to the report column that counts its non-null values after a policy rollout.
REMAINING_PII_COUNT_COLUMNS = {
    "ip_address": "ip_addresses_left",
    "device_id": "device_ids_left",
    "last_ip": "last_ips_left",
    "user_agent": "user_agents_left",
}


def audit_deliveries(
    spark: SparkSession, archive_dir: str, cost_column: str | None = "cost"
) -> DataFrame:
    """Reconcile each archived delivery's row count and cost against its latest receipt. The audit is read-only.

    ``cost_column`` is the name of the cost column in the export layout; if None, only row counts are compared.
    """
    deliveries_dir = f"{archive_dir}/deliveries"
    join_keys = ["advertiser_id", "date_range"]
    empty_df = empty_table(
        spark, typed("string", "for_account", "date_range", cost_column or "cost")
    )
    # Read the column names from a single file. Otherwise Spark would rescan all files sequentially to pick a header.
    first_file = find_first_data_file(spark, deliveries_dir)
    delivered_rows = (
        read_delimited(
            spark, deliveries_dir, read_delimited(spark, first_file, schema=None).schema
        )
        if first_file
        else empty_df
    )
    cost = (
        exact_sum(named(cost_column).try_cast("double"))
        if cost_column
        else lit(None).cast("double")
    )
    actual_totals = delivered_rows.groupBy(
        col("for_account").cast("bigint").alias("advertiser_id"), "date_range"
    ).agg(count("*").alias("file_rows"), cost.alias("file_cost"))
    receipts = (
        receipts_table(spark, archive_dir).read().filter(col("run_mode") != SAMPLE)
    )
    expected_totals = receipts.groupBy(
        "advertiser_id", concat_ws("_", "start_date", "end_date").alias("date_range")
    ).agg(
        max_by("row_count", LOAD_COLUMN).alias("receipt_rows"),
        max_by("cost", LOAD_COLUMN).alias("receipt_cost"),
    )
    row_counts_match = col("file_rows").eqNullSafe(col("receipt_rows"))
    has_cost_mismatch = any_of(
        [F.round(col("file_cost") - null_to_zero("receipt_cost"), 6) != 0]
    )
    return expected_totals.join(actual_totals, join_keys, "full").withColumn(
        "is_intact", row_counts_match & ~has_cost_mismatch
    )


def archive_masked_log(
    log: DataFrame, archive_dir: str, policy: PrivacyPolicy = DEFAULT_POLICY
) -> None:
    """Mask the log and overwrite the matching date partitions. ``log`` must contain complete UTC days."""
    masked = apply_privacy_policy(log, policy).withColumn(
        LOG_DATE_COLUMN, to_date("request_time")
    )
    write_partitions(masked, archive_dir, [LOG_DATE_COLUMN])
    if not list_names(log.sparkSession, archive_dir):
        masked.limit(0).write.mode("append").parquet(f"{archive_dir}/_columns")


def apply_policy_to_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    policy: PrivacyPolicy,
    previous: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply a stricter policy to a log masked under the ``previous`` policy, without reading the raw log.

    Only date partitions with changed values are rewritten. Returns a summary of changes by account and date,
    and writes the pairs that need redelivery to ``output_dir/POLICY_DIGEST/redeliveries``.

    The summary is saved before the archive is modified, and partitions are rewritten from a staged copy.
    The rollout is therefore idempotent: a rerun or a restart at any point yields the same archive and redelivery list.
    """
    rollout_dir = f"{output_dir}/{hashlib.sha256(repr((previous, policy)).encode()).hexdigest()[:16]}"
    effects_dir, staging_dir, redeliveries_dir = (
        f"{rollout_dir}/{name}" for name in ("effects", "staging", "redeliveries")
    )

    def is_complete(step_dir: str) -> bool:
        return exists(spark, f"{step_dir}/_SUCCESS")

    report = spark.read.parquet(effects_dir) if is_complete(effects_dir) else None
    if not is_complete(staging_dir) and not is_complete(redeliveries_dir):
        archive = spark.read.parquet(
            archive_dir if list_names(spark, archive_dir) else f"{archive_dir}/_columns"
        )
        if report is None:
            report = rebuild_table(
                _summarize_policy_changes(archive, policy, previous), effects_dir
            )
        changed_dates = (
            report.filter("needs_redelivery")
            .select(LOG_DATE_COLUMN)
            .distinct()
            .collect()
        )
        # Spark deletes a partition before moving in its replacement. Stage a copy so a failure in between loses no data.
        copy_date_partitions(
            archive,
            archive_dir,
            LOG_DATE_COLUMN,
            [day for (day,) in changed_dates],
            staging_dir,
        )
    if not is_complete(redeliveries_dir):
        if list_names(spark, staging_dir):
            write_partitions(
                apply_privacy_policy(spark.read.parquet(staging_dir), policy),
                archive_dir,
                [LOG_DATE_COLUMN],
            )
        rebuild_table(
            report.filter("needs_redelivery").select("advertiser_id", LOG_DATE_COLUMN),
            redeliveries_dir,
        )
    # Clear the staged copy: it was masked under the less strict policy and must not be retained after the rollout.
    rebuild_table(report.limit(0), staging_dir)
    return report


def _summarize_policy_changes(
    archive: DataFrame, policy: PrivacyPolicy, previous: PrivacyPolicy
) -> DataFrame:
    is_newly_restricted = policy.is_restricted() & ~previous.is_restricted()
    with_originals = archive.withColumns(
        {f"_before_{name}": named(name) for name in archive.columns}
        | {"_newly": is_newly_restricted}
    )
    masked = apply_privacy_policy(with_originals, policy)
    new_values = {
        name: named(name) if name in masked.columns else lit(None)
        for name in {*archive.columns, *REMAINING_PII_COUNT_COLUMNS}
    }
    affected_columns = [
        name
        for name in archive.columns
        if policy.masks(name) or name not in masked.columns
    ]
    changed_count = count_if(
        any_of(
            ~named(f"_before_{name}").eqNullSafe(new_values[name])
            for name in affected_columns
        )
    )
    return masked.groupBy("advertiser_id", LOG_DATE_COLUMN).agg(
        count("*").alias("row_count"),
        count_if("_newly").alias("newly_restricted_rows"),
        changed_count.alias("changed_rows"),
        *[
            count(new_values[name]).alias(count_column)
            for name, count_column in REMAINING_PII_COUNT_COLUMNS.items()
        ],
        (changed_count > 0).alias("needs_redelivery"),
    )
