"""Catalog of exportable log columns, and an audit of the data withheld by the catalog and privacy policy."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from adloom.functions.columns import named
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy


@dataclass(frozen=True)
class LogCatalog:
    """An allowlist of exact column names. New log columns are not exported until they are declared here.

    The defaults cover the declared log schema plus other columns that this library has rules for. The privacy policy
    also applies, so a declared column may still be masked or denied.
    """

    # Grouping columns, exported as logged. request_date and request_hour are derived.
    dimensions: tuple[str, ...] = tuple("""
        auction_id request_time request_date request_hour received timestamp
        local_visit_timestamp email_event_timestamp email_sent_timestamp ltconv_start_time ltconv_end_time
        advertiser_id sub_advertiser_id line_item_id campaign_id nativead_id creative_id
        network_id deal_id matched_cseg_and_rt conv_tracker_id conv_order_id supply_inventory_type page
        country region dma zipcode full_zipcode device_geo_lat device_geo_long
        device_type device_dnt device_id device_id_md5 device_id_sha device_id_sha256 device_ifa user_agent
        ip_address ip_address_sha256 hashed_ip last_ip click_req_ip cookie_req_ip win_notice_ip
        uniq_imp_id request_user_id user_buyer_uid liveramp_id lrid lrid_hashed email_recipient_address
        request_duid request_duid_hashed request_duid_sha256
        most_associated_duid most_associated_duid_hashed most_associated_duid_sha256 most_associated_duid_tier
        most_associated_ip most_associated_ip_hashed
        """.split())
    # Numeric columns, exported with 0 in place of missing and invalid values.
    metrics: tuple[str, ...] = tuple("""
        has_won has_click has_conv has_ltconv has_s_ltconv has_secondary_conversion
        line_item_has_secondary_conversion_deduped advertiser_has_secondary_conversion_deduped
        cost cost_usd addon_cost stats_tp_cpm_cost stats_tp_cpc_cost
        campaign_conversion_revenue line_item_conversion_revenue_deduped advertiser_conversion_revenue_deduped
        ltconv_revenue stats_revenue stats_profit en_pl_margin margin margin_adjusted
        bid_price bid_price_prered bid_reduction win_price win_price_prered
        total_time_on_site stats_imp_time stats_click_time
        """.split())

    def role(self, name: str) -> str:
        return (
            "metric"
            if name in self.metrics
            else "dimension" if name in self.dimensions else "undeclared"
        )

    def resolve(self, log: DataFrame, requested: Iterable[str]) -> list[str]:
        """Return requested columns found in both the catalog and log: dimensions, then metrics, each in request order."""
        available = {*self.dimensions, *self.metrics} & set(log.columns)
        return sorted(
            (name for name in dict.fromkeys(requested) if name in available),
            key=self.metrics.__contains__,
        )


DEFAULT_CATALOG = LogCatalog()


def audit_columns(
    log: DataFrame,
    catalog: LogCatalog = DEFAULT_CATALOG,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report each stored column's export treatment and its withheld, altered and released value counts in one scan."""
    masked = apply_privacy_policy(
        log.withColumn("_stored", struct(*map(named, log.columns))), policy
    )
    exportable_cols = catalog.resolve(masked, log.columns)

    def get_treatment(name: str) -> str:
        if name in exportable_cols:
            return "masked" if policy.masks(name) else "open"
        return "unlisted" if catalog.role(name) == "undeclared" else "denied"

    def build_column_stats(name: str) -> Column:
        raw_value = col("_stored")[name]
        exported_count = (
            count_if(raw_value.isNotNull() & named(name).isNotNull())
            if name in exportable_cols
            else lit(0)
        )
        altered_count = (
            count_if(raw_value != named(name))
            if get_treatment(name) == "masked"
            else lit(0)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(catalog.role(name)).alias("catalog_role"),
            lit(get_treatment(name)).alias("treatment"),
            count(raw_value).alias("stored_values"),
            (count(raw_value) - exported_count).alias("withheld_values"),
            altered_count.cast("bigint").alias("altered_values"),
            (exported_count - altered_count).cast("bigint").alias("released_values"),
        )

    return masked.agg(
        array(*map(build_column_stats, log.columns)).alias("figures")
    ).select(inline("figures"))
