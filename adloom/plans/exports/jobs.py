"""Jobs that export the event log to clients, masked, enriched with names and converted to their time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
)

from adloom.functions.numbers import from_micros, plain_decimal, total
from adloom.functions.text import is_present
from adloom.functions.times import (
    ONE_DAY,
    UTC,
    local_day_start_utc,
    timestamp_ntz_literal,
    to_local,
    zone_safe_bucket,
)
from adloom.operators.enrichment import enrich_log
from adloom.operators.entities import (
    get_account_zones,
    build_audience_dimension,
    get_hierarchy_names,
    select_entity_kind,
    with_account_zone,
)
from adloom.operators.layout import ExportLayout, localize_time, format_log_for_export
from adloom.operators.log_catalog import DEFAULT_CATALOG, LogCatalog, audit_columns
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy
from adloom.operators.selection import filter_entities, filter_local_dates
from adloom.plans.defaults import AS_OF, REPORTING_ZONE
from adloom.plans.exports import layouts
from adloom.plans.exports.recurring import ExportScope, receipts_table
from adloom.plans.exports.requests import Destination, ExportRequest, run_export
from adloom.sources.loads import LOAD_COLUMN
from adloom.sources.scratch import output_folder
from adloom.sources.tables import Source, Table, load
from adloom.sources.warehouse import (
    normalize_time_columns,
    write_string_table,
    write_table,
)


@dataclass(frozen=True)
class ScheduledRun:
    """One scheduled run of a recurring export."""

    run_date: date
    repull: bool = False


# The initial runs for a new request: a sample, a backfill after approval, two daily runs and a repull.
ONBOARDING_RUNS = (
    ScheduledRun(AS_OF - 3 * ONE_DAY),
    ScheduledRun(AS_OF - 3 * ONE_DAY),
    ScheduledRun(AS_OF - 2 * ONE_DAY),
    ScheduledRun(AS_OF - ONE_DAY),
    ScheduledRun(AS_OF - ONE_DAY, repull=True),
)


def log_level_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    request: ExportRequest | None = None,
    run_date: date = AS_OF,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export each account's masked event log with local timestamps, entity names and amounts in currency units.

    A CSV copy per account is kept in ``output_dir/archive``. Without a ``request``, every account's full
    history is written to the ``output_dir/delivered`` table in the standard layout.
    """
    output_root = output_folder(spark, output_dir)
    if request is None:
        destination = Destination(
            "table", Table(f"{output_root}/delivered"), overwrite=True
        )
        request = ExportRequest(
            layouts.STANDARD, ExportScope(repull=True), destination, sample=False
        )
    log = load(spark, source, "ad_log")
    entities = load(spark, source, "ad_entities")
    return run_export(
        log, entities, request, f"{output_root}/archive", run_date, policy
    )


def incremental_export_runs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    request: ExportRequest = ExportRequest(layouts.COMPACT),
    runs: Sequence[ScheduledRun] = ONBOARDING_RUNS,
) -> DataFrame:
    """Execute several runs of a recurring export and return the archive's receipts.

    Each run uses only the archive's state to choose between a sample, a backfill and a previous-day increment.
    """
    log = load(spark, source, "ad_log")
    entities = load(spark, source, "ad_entities")
    archive_dir = f"{output_folder(spark, output_dir)}/archive"
    for run in runs:
        scope = replace(request.scope, repull=run.repull)
        run_export(
            log, entities, replace(request, scope=scope), archive_dir, run.run_date
        )
    run_number = col(LOAD_COLUMN).cast("int").alias("run_number")
    receipts = receipts_table(spark, archive_dir).read()
    return receipts.select(
        "advertiser_id", run_number, "run_mode", "end_date", "row_count", "cost"
    )


def export_catalog_audit(
    spark: SparkSession,
    source: Source,
    catalog: LogCatalog = DEFAULT_CATALOG,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report whether each stored log column is exportable and how many of its values are withheld."""
    return audit_columns(load(spark, source, "ad_log"), catalog, policy)


def privacy_safe_log(
    spark: SparkSession, source: Source, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the privacy policy to the full log: drop confidential columns, mask identifiers, truncate postal codes."""
    return apply_privacy_policy(load(spark, source, "ad_log"), policy)


def account_timezones(
    spark: SparkSession, source: Source, day: date = AS_OF - 2 * ONE_DAY
) -> DataFrame:
    """Return each account's reporting time zone and the UTC bounds of ``day`` in that zone."""
    log_accounts = load(spark, source, "ad_log").select("advertiser_id").distinct()
    zone = coalesce("zone_id", lit(UTC))
    accounts = get_account_zones(load(spark, source, "ad_entities")).join(
        log_accounts, "advertiser_id", "full"
    )
    return accounts.select(
        "advertiser_id",
        "zone_label",
        zone.alias("zone_id"),
        col("zone_id").isNull().alias("is_default"),
        local_day_start_utc(day, zone).alias("day_start_utc"),
        local_day_start_utc(day + ONE_DAY, zone).alias("day_end_utc"),
    )


def hierarchy_name_map(
    spark: SparkSession, source: Source, level: str = "nativead_id"
) -> DataFrame:
    """Flatten accounts, sub-advertisers, line items, campaigns and creatives into one ID-to-name lookup table.

    ``level`` is the log's ID column for the lowest level to include. ``source`` can point to name tables
    in a database, e.g. ``{"ad_entities": Table.jdbc(url, table)}``.
    """
    return get_hierarchy_names(load(spark, source, "ad_entities"), level)


def audience_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List every audience code with its name and log row count, including unused audiences and unmapped codes."""
    log = load(spark, source, "ad_log").filter(is_present("matched_cseg_and_rt"))
    usage = log.groupBy("matched_cseg_and_rt").agg(count("*").alias("log_rows"))
    audiences = build_audience_dimension(load(spark, source, "ad_entities"))
    return audiences.join(usage, "matched_cseg_and_rt", "full").fillna(0, ["log_rows"])


def log_lookup_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich the log with audience, market, conversion, network and deal names, masking other accounts' deal IDs."""
    columns = """
        auction_id request_time advertiser_id matched_cseg_and_rt audience dma dma_name
        conv_tracker_id conversion_name network_id network_name deal_id deal_name
    """.split()
    return enrich_log(
        load(spark, source, "ad_log"), load(spark, source, "ad_entities")
    ).select(*columns)


def export_custom_layout(
    spark: SparkSession,
    source: Source,
    layout: ExportLayout = layouts.AGENCY,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Format the log with a client's custom columns, expressions and aliases, all subject to the privacy policy."""
    return format_log_for_export(load(spark, source, "ad_log"), layout, policy=policy)


def export_entity_filter(
    spark: SparkSession,
    source: Source,
    campaign_types: Sequence[str] = ("video", "ctv"),
    scope: ExportScope = ExportScope(
        start_date=date(2025, 8, 1), end_date=date(2025, 9, 7)
    ),
) -> DataFrame:
    """Filter the log to the requested entities and a date range in each account's time zone.

    If ``scope`` has no filter level, select each account's own campaigns matching ``campaign_types``.
    """
    entities = load(spark, source, "ad_entities")
    level, ids = scope.filter_level, scope.filter_ids
    if level is None:
        matching_entities = entities.filter(col("campaign_type").isin(*campaign_types))
        level = "campaign_id"
        ids = select_entity_kind(
            matching_entities,
            "campaign",
            advertiser_id="user_id",
            campaign_id="entity_id",
        )
    log = filter_entities(
        apply_privacy_policy(load(spark, source, "ad_log")), scope.accounts, level, ids
    )
    zone = col("zone_id")
    filtered_log = filter_local_dates(
        with_account_zone(log, get_account_zones(entities)),
        scope.start_date,
        scope.end_date,
        zone,
    )
    return filtered_log.select(
        "auction_id",
        "advertiser_id",
        "campaign_id",
        col("request_time").alias("request_time_utc"),
        to_local("request_time", zone).alias("request_time"),
        from_micros("cost").alias("cost"),
    )


def export_to_warehouse_table(
    spark: SparkSession,
    source: Source,
    table: Table | None = None,
    layout: ExportLayout = layouts.WAREHOUSE,
    append_from: date = date(2025, 9, 1),
) -> DataFrame:
    """Load the log into a warehouse table with timestamps as strings: overwrite with history, then append recent days.

    Timestamp columns are detected once across all rows so that both loads are consistent.
    """
    table = table or Table(f"{output_folder(spark, None)}/warehouse_table")
    is_recent = col("request_time") >= timestamp_ntz_literal(append_from)
    log = load(spark, source, "ad_log").withColumn("_is_recent", is_recent)
    export_df = normalize_time_columns(
        format_log_for_export(log, layout, carry=["_is_recent"])
    )
    for is_recent_batch in (False, True):
        batch = export_df.filter(col("_is_recent") == is_recent_batch).drop(
            "_is_recent"
        )
        write_table(batch, table, overwrite=not is_recent_batch, normalize_times=False)
    return table.read(spark)


def export_to_string_table(
    spark: SparkSession,
    source: Source,
    table: Table | None = None,
    layout: ExportLayout = layouts.TEXT_TABLE,
) -> DataFrame:
    """Overwrite a warehouse table with the log, writing every column as a non-null string."""
    table = table or Table(f"{output_folder(spark, None)}/text_table")
    write_string_table(
        format_log_for_export(load(spark, source, "ad_log"), layout), table
    )
    return table.read(spark)


def export_geo_hourly(
    spark: SparkSession,
    source: Source,
    zone: str = REPORTING_ZONE,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export events for geospatial analysis, with coordinates where allowed, the local hour and no personal IDs."""
    return format_log_for_export(
        load(spark, source, "ad_log"), layouts.GEO, zone=zone, policy=policy
    )


def privacy_restriction_audit(
    spark: SparkSession, source: Source, policy: PrivacyPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report each account's privacy-restricted rows and spend, with row counts by restriction reason."""
    is_restricted = policy.is_restricted()
    log = load(spark, source, "ad_log")
    return log.groupBy("advertiser_id").agg(
        count("*").alias("total_rows"),
        *[
            count_if(condition).alias(f"{reason}_rows")
            for reason, condition in policy.reasons().items()
        ],
        count_if(is_restricted).alias("restricted_rows"),
        count_if(policy.is_geo_restricted()).alias("geo_masked_rows"),
        (count_if(is_restricted) / count("*")).alias("restricted_share"),
        from_micros(F.sum(when(is_restricted, col("cost")))).alias("restricted_cost"),
    )


def audience_market_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Report each account's delivery, spend and conversion revenue by audience and market name.

    The log is pre-aggregated by code so that the lookup joins run only on the aggregated rows.
    """
    entities = load(spark, source, "ad_entities")
    metrics = (
        "has_won",
        "has_click",
        "has_conv",
        "cost",
        "campaign_conversion_revenue",
    )
    by_code = load(spark, source, "ad_log").groupBy(
        "advertiser_id", "matched_cseg_and_rt", "dma"
    )
    totals = enrich_log(
        by_code.agg(*[total(name).alias(name) for name in metrics]), entities
    )
    cost = from_micros(F.sum("cost"))
    revenue = from_micros(F.sum("campaign_conversion_revenue"))
    return totals.groupBy("advertiser_id", "audience", "dma_name").agg(
        F.sum("has_won").alias("impressions"),
        F.sum("has_click").alias("clicks"),
        F.sum("has_conv").alias("conversions"),
        cost.alias("cost"),
        revenue.alias("revenue"),
        try_divide(revenue, cost).alias("return_on_spend"),
    )


def local_daypart_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Report each account's delivery, spend and time on site by weekday and hour in its own time zone.

    The log is pre-aggregated into 15-minute buckets so that only the aggregated rows need time zone conversion.
    """
    zones = get_account_zones(load(spark, source, "ad_entities"))
    metrics = {name: col(name) for name in ("has_won", "has_click", "cost", "cost_usd")}
    metrics["seconds_on_site"] = plain_decimal("total_time_on_site")
    log = load(spark, source, "ad_log")
    by_quarter_hour = log.groupBy(
        "advertiser_id", zone_safe_bucket("request_time").alias("request_time")
    )
    totals = by_quarter_hour.agg(
        *[total(value).alias(name) for name, value in metrics.items()]
    )
    local_totals = localize_time(with_account_zone(totals, zones), col("zone_id"))
    weekday = F.weekday("request_time") + 1
    hour = F.hour("request_time")
    return local_totals.groupBy(
        "advertiser_id", weekday.alias("local_weekday"), hour.alias("local_hour")
    ).agg(
        count_distinct(to_date("request_time")).alias("active_days"),
        F.sum("has_won").alias("impressions"),
        F.sum("has_click").alias("clicks"),
        from_micros(F.sum("cost")).alias("cost"),
        from_micros(F.sum("cost_usd")).alias("cost_usd"),
        F.sum("seconds_on_site").alias("seconds_on_site"),
    )
