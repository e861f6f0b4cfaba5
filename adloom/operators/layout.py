"""Format log rows to match a client's export layout."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from adloom.functions.columns import named
from adloom.functions.numbers import (
    amount_or_zero,
    from_micros,
    null_to_zero,
    plain_decimal,
)
from adloom.functions.times import UTC, start_of_day, start_of_hour, to_local
from adloom.operators.custom_columns import with_custom_columns
from adloom.operators.enrichment import enrich_log, find_finest_level, level_keys
from adloom.operators.log_catalog import DEFAULT_CATALOG, LogCatalog
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy

logger = logging.getLogger(__name__)

# Metrics that are logged in micros and exported in currency units. Other cost columns stay in micros.
CURRENCY_COLUMNS = (
    "cost",
    "line_item_conversion_revenue_deduped",
    "advertiser_conversion_revenue_deduped",
    "campaign_conversion_revenue",
    "cost_usd",
    "stats_revenue",
    "stats_profit",
    "ltconv_revenue",
    "stats_tp_cpm_cost",
    "stats_tp_cpc_cost",
    "en_pl_margin",
)


@dataclass(frozen=True)
class ExportLayout:
    """Column configuration for a log export.

    ``columns`` not in the ``catalog`` are dropped; ``names`` adds display names for the selected IDs
    and codes. ``custom_columns`` are SQL expressions over the catalog's columns after masking.
    ``omit`` drops columns needed only for name lookups, and ``renames`` are applied last.
    ``hourly`` truncates the event time to the hour, and ``coordinates`` exports the device's location
    instead of any personal identifiers.
    """

    columns: Sequence[str]
    custom_columns: Mapping[str, str] = field(default_factory=dict)
    omit: Sequence[str] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    names: bool = True
    hourly: bool = False
    coordinates: bool = False
    catalog: LogCatalog = DEFAULT_CATALOG


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that ``a`` to ``b`` and ``b`` to ``c`` do not chain."""
    missing_cols = [name for name in renames if name not in df.columns]
    if missing_cols:
        logger.warning("Not renaming absent columns: %s", ", ".join(missing_cols))
    new_names = [renames.get(name, name) for name in df.columns]
    duplicate_names = [
        name
        for name, count in Counter(name.lower() for name in new_names).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(f"several columns would be named {', '.join(duplicate_names)}")
    return df.toDF(*new_names)


def localize_time(log: DataFrame, zone: Column | str) -> DataFrame:
    """Convert ``request_time`` from UTC to local time in ``zone``."""
    return log.withColumn("request_time", to_local("request_time", zone))


def derive_time_buckets(log: DataFrame) -> DataFrame:
    """Add ``request_date`` and ``request_hour`` by truncating the already localized ``request_time``."""
    buckets = {
        "request_date": start_of_day("request_time"),
        "request_hour": start_of_hour("request_time"),
    }
    return log.withColumns(buckets)


def coerce_metrics(df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Coerce metrics to numeric types, replacing missing and invalid values with 0."""
    dtypes = dict(df.dtypes)

    def to_numeric(name: str) -> Column:
        if dtypes[name] == "string":
            return null_to_zero(plain_decimal(name))
        return (
            amount_or_zero(name)
            if dtypes[name] in ("double", "float")
            else null_to_zero(name)
        )

    return df.withColumns({name: to_numeric(name) for name in metrics})


def micros_to_currency(
    df: DataFrame, columns: Iterable[str] = CURRENCY_COLUMNS
) -> DataFrame:
    existing_cols = df.columns
    return df.withColumns(
        {name: from_micros(name) for name in columns if name in existing_cols}
    )


def format_log_for_export(
    log: DataFrame,
    layout: ExportLayout,
    entities: DataFrame | None = None,
    zone: Column | str = UTC,
    policy: PrivacyPolicy = DEFAULT_POLICY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Format raw log rows for a client: mask values, localize times, add names and convert micros to currency.

    The privacy policy is applied first, so no column selection, expression or rename can expose unmasked values.
    Without ``entities`` no names are added. Columns in ``carry`` pass through for the caller's use.
    """
    df = apply_privacy_policy(
        log, policy, layout.coordinates, hourly_in=zone if layout.hourly else None
    )
    allowed_cols = layout.catalog.resolve(df, df.columns)
    # Use temporary aliases for custom columns so they cannot shadow a column that is still needed.
    custom_aliases = {
        f"_custom_{position}": name
        for position, name in enumerate(layout.custom_columns)
    }
    df = with_custom_columns(
        df, dict(zip(custom_aliases, layout.custom_columns.values())), allowed_cols
    )
    df = derive_time_buckets(df if layout.hourly else localize_time(df, zone))

    columns = layout.catalog.resolve(df, layout.columns)
    level = find_finest_level(columns)
    extra_join_keys = (
        [key for key in level_keys(level) if key not in columns] if level else []
    )
    df = df.select(*map(named, [*columns, *custom_aliases, *extra_join_keys, *carry]))
    metrics = [name for name in columns if name in layout.catalog.metrics]
    df = micros_to_currency(
        coerce_metrics(df, metrics),
        [name for name in metrics if name in CURRENCY_COLUMNS],
    )
    if layout.names and entities is not None:
        df = enrich_log(df, entities, level)
    df = rename_columns(df.drop(*extra_join_keys, *layout.omit), custom_aliases)
    return rename_columns(df, layout.renames)
