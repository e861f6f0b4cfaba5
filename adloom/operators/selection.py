"""Filter log rows for a data pull by entity, local date and activity."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from adloom.functions.columns import ColumnOrName
from adloom.functions.times import (
    ONE_DAY,
    local_day_start_utc,
    timestamp_ntz_literal,
    to_local,
)
from adloom.operators.joins import measured, restrict_to_keys
from adloom.sources.log_store import filter_utc_range

# Hierarchy levels below the account that can be filtered by a list of ids.
FILTER_LEVELS = ("nativead_id", "campaign_id", "line_item_id", "sub_advertiser_id")
# A row qualifies for delivery if it is an impression, a click or a conversion.
ACTIVITY_FLAGS = ("has_won", "has_click", "has_conv")


def filter_entities(
    log: DataFrame,
    account_ids: Collection[int] | None = None,
    level: str | None = None,
    ids: Collection[int] | DataFrame = (),
) -> DataFrame:
    """Filter to rows in ``account_ids`` (all accounts if None) whose ``level`` column is in ``ids``.

    Any level outside ``FILTER_LEVELS`` selects the whole account. To filter many accounts at once,
    pass ``ids`` as a DataFrame with ``advertiser_id`` and the ``level`` column.
    """
    if account_ids is not None:
        log = log.filter(col("advertiser_id").isin(list(account_ids)))
    if level not in FILTER_LEVELS:
        return log
    if isinstance(ids, DataFrame):
        return restrict_to_keys(log, measured(ids.select("advertiser_id", level)))
    return log.filter(col(level).isin(list(ids)))


def filter_local_dates(
    log: DataFrame,
    first_date: date | None,
    last_date: date | None,
    time_zone: Column | str,
) -> DataFrame:
    """Filter to local dates from ``first_date`` to ``last_date`` inclusive; None means unbounded.

    For a constant time zone, the exact bounds are pushed down to the scan. If ``time_zone`` is a column,
    the scan range is padded by one day, which exceeds any UTC offset, and only rows near the bounds
    need a per-row time zone conversion.
    """
    request_time = col("request_time")
    is_zone_column = lit(isinstance(time_zone, Column))
    log = filter_utc_range(
        log, first_date and first_date - ONE_DAY, last_date and last_date + 2 * ONE_DAY
    )
    if first_date is not None:
        within_safe_bound = is_zone_column & (
            request_time >= timestamp_ntz_literal(first_date + ONE_DAY)
        )
        log = log.filter(
            within_safe_bound
            | (request_time >= local_day_start_utc(first_date, time_zone))
        )
    if last_date is not None:
        within_safe_bound = is_zone_column & (
            request_time < timestamp_ntz_literal(last_date)
        )
        log = log.filter(
            within_safe_bound
            | (request_time < local_day_start_utc(last_date + ONE_DAY, time_zone))
        )
    return log


def local_date(time_zone: Column | str) -> Column:
    """Return the date of ``request_time`` in ``time_zone``."""
    return to_date(to_local("request_time", time_zone))


def filter_activity(log: DataFrame, flags: Sequence[str] = ACTIVITY_FLAGS) -> DataFrame:
    """Filter to rows where at least one of the ``flags`` columns is 1."""
    return log.filter(" OR ".join(f"`{flag}` = 1" for flag in flags))


def sample_rows(
    df: DataFrame,
    limit: int = 20,
    order_by: Sequence[ColumnOrName] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, overall or ``per`` group.

    Each task applies the limit locally before the shuffle.
    """
    if not per:
        return (df.orderBy(*order_by) if order_by else df).limit(limit)
    row_number = F.row_number().over(
        Window.partitionBy(*per).orderBy(*(order_by or per))
    )
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def collect_log_dates(log: DataFrame) -> list[date]:
    """Collect the log's distinct UTC dates in ascending order. At most one value per day reaches the driver."""
    return sorted(
        day for (day,) in log.select(to_date("request_time")).distinct().collect()
    )
