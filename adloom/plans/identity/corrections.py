"""Corrections for delivered events whose partner ID changes under a new identity graph snapshot."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from adloom.functions.numbers import from_micros
from adloom.operators.identity import (
    DEFAULT_SEED,
    DEVICE_COLUMNS,
    fill_rates,
    resolve_device_combinations,
)
from adloom.operators.joins import lookup_join
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy
from adloom.operators.selection import filter_activity
from adloom.session import run_concurrently
from adloom.sources.delimited import write_parts
from adloom.sources.partitions import cluster_for_writing
from adloom.sources.scratch import materialize, scratch_scope
from adloom.sources.tables import rebuild_table

logger = logging.getLogger(__name__)

_PARTNER_ID_COLUMNS = ["old_partner_id", "new_partner_id"]


def run_corrections(
    log: DataFrame,
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    policy: PrivacyPolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return the events whose partner ID differs between ``old_snapshot`` and ``new_snapshot``.

    Overwrites ``output_dir/events`` with gzipped pipe-delimited files partitioned by account, and writes
    both fill rates to ``output_dir/fill_rates``. Only distinct device ID combinations are resolved, and
    only those that changed are joined back to the log.
    """
    events = filter_activity(apply_privacy_policy(log, policy))
    old_id, new_id = map(col, _PARTNER_ID_COLUMNS)
    with scratch_scope() as materialize_output:
        resolved = combinations = materialize(events.groupBy(*DEVICE_COLUMNS).count())
        for id_column, snapshot in zip(
            _PARTNER_ID_COLUMNS, (old_snapshot, new_snapshot)
        ):
            identities = resolve_device_combinations(
                combinations.drop("count"), snapshot, crosswalk, seed
            )
            partner_ids = identities.select(
                *DEVICE_COLUMNS, col("partner_id").alias(id_column)
            )
            resolved = lookup_join(
                resolved, partner_ids, DEVICE_COLUMNS, nulls_match=True
            )
        resolved = materialize(resolved)
        changed = materialize(resolved.filter(~old_id.eqNullSafe(new_id)))
        corrections = lookup_join(
            events, changed, DEVICE_COLUMNS, "inner", nulls_match=True
        ).select(
            col("auction_id").alias("event_id"),
            "advertiser_id",
            "request_time",
            *_PARTNER_ID_COLUMNS,
            when(old_id.isNull(), "gained")
            .when(new_id.isNull(), "lost")
            .otherwise("changed")
            .alias("change_type"),
            from_micros("cost").alias("total_cost"),
        )
        corrections, rates = run_concurrently(
            log.sparkSession,
            partial(
                materialize_output, cluster_for_writing(corrections, ["advertiser_id"])
            ),
            partial(
                rebuild_table,
                fill_rates(resolved, _PARTNER_ID_COLUMNS, weight="count"),
                f"{output_dir}/fill_rates",
            ),
        )
    output_df = corrections.withColumn("for_account", col("advertiser_id"))
    write_parts(
        output_df, f"{output_dir}/events", ["for_account"], sep="|", compression="gzip"
    )
    for row in rates.take(len(_PARTNER_ID_COLUMNS)):
        logger.info(
            "%d of %d events have a value in %s",
            row.filled_rows,
            row.total_rows,
            row.column_name,
        )
    return corrections
