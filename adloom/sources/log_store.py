"""Event log storage: Parquet partitioned by shard and UTC date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from adloom.functions.times import timestamp_ntz_literal
from adloom.sources.partitions import write_partitions
from adloom.sources.schemas import AD_LOG, Schema, ddl
from adloom.sources.tables import require_schema

LOG_DATE_COLUMN = "log_date"


def union_tagged(
    dfs_by_tag: Mapping[int | str, DataFrame], tag_column: str
) -> DataFrame:
    """Union DataFrames with the same schema, such as per-shard logs, recording each row's source in ``tag_column``."""
    tagged_dfs = (
        df.drop(tag_column).select(lit(tag).alias(tag_column), "*")
        for tag, df in dfs_by_tag.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def store_event_log(log: DataFrame, root: str) -> None:
    """Write complete days of the log, overwriting any existing partition for the same shard and date."""
    require_schema(log, AD_LOG, "ad_log")
    write_partitions(
        log.withColumn(LOG_DATE_COLUMN, to_date("request_time")),
        root,
        ["shard", LOG_DATE_COLUMN],
    )


def scan_event_log(
    spark: SparkSession,
    root: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    schema: Schema = AD_LOG,
) -> DataFrame:
    """Read the log across all shards from ``start`` (inclusive) to ``end`` (exclusive), both in UTC."""
    log = spark.read.schema(ddl({**schema, LOG_DATE_COLUMN: "date"})).parquet(root)
    return filter_utc_range(log.select(*schema, LOG_DATE_COLUMN), start, end)


def filter_utc_range(
    log: DataFrame, start: date | datetime | None, end: date | datetime | None
) -> DataFrame:
    """Filter the log to the UTC range ``[start, end)``, with partition pruning if ``log_date`` is present."""
    has_date_partition = LOG_DATE_COLUMN in log.columns
    if start is not None:
        log = log.filter(col("request_time") >= timestamp_ntz_literal(start))
        if has_date_partition:
            log = log.filter(col(LOG_DATE_COLUMN) >= _to_datetime(start).date())
    if end is not None:
        log = log.filter(col("request_time") < timestamp_ntz_literal(end))
        if has_date_partition:
            log = log.filter(
                col(LOG_DATE_COLUMN)
                <= (_to_datetime(end) - timedelta(microseconds=1)).date()
            )
    return log


def _to_datetime(bound: date | datetime) -> datetime:
    return bound if isinstance(bound, datetime) else datetime.combine(bound, time.min)
