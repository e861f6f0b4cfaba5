"""Configuration and execution of recurring log-level export requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from adloom.operators.layout import ExportLayout, format_log_for_export
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy
from adloom.plans.exports.recurring import (
    DELIVERY_COLUMN,
    ExportScope,
    incremental_extract,
    receipts_table,
    record_run,
    materialize_by_account,
)
from adloom.sources.delimited import read_delimited, write_csv_folders
from adloom.sources.scratch import scratch_scope
from adloom.sources.tables import Table
from adloom.sources.warehouse import (
    normalize_time_columns,
    write_once,
    write_string_table,
    write_table,
)

# The output format for each destination kind.
DESTINATION_KINDS = {
    "folder": "CSV, laid out like the archive",
    "table": "typed columns",
    "warehouse": "typed columns, but times as text",
    "text_table": "nothing but text, replaced by every run",
}


@dataclass(frozen=True)
class Destination:
    """The output target for a client's export.

    Unless ``overwrite`` is set, a table retains earlier deliveries. Its rows then also include ``for_account``
    and ``for_date`` (the local date), which serve as the idempotency key for retries and repulls.
    """

    kind: str
    target: Table
    overwrite: bool = False

    def __post_init__(self) -> None:
        if self.kind not in DESTINATION_KINDS:
            raise ValueError(
                f"unknown destination {self.kind!r}; choose from {', '.join(DESTINATION_KINDS)}"
            )
        if self.kind == "folder" and not self.target.path:
            raise ValueError("a folder destination needs a path")

    def deliver(self, df: DataFrame, sample: bool) -> None:
        if self.kind == "folder":
            _write_account_folders(df, self.target.path, sample)
        elif self.kind == "text_table":
            write_string_table(df.drop(DELIVERY_COLUMN), self.target)
        elif self.overwrite:
            write_table(
                df.drop(DELIVERY_COLUMN),
                self.target,
                overwrite=True,
                normalize_times=self.kind == "warehouse",
            )
        else:
            output_df = normalize_time_columns(df) if self.kind == "warehouse" else df
            key_columns = {
                "for_account": col(DELIVERY_COLUMN)["advertiser_id"],
                "for_date": col(DELIVERY_COLUMN)["local_date"],
            }
            write_once(
                output_df.withColumns(key_columns).drop(DELIVERY_COLUMN),
                self.target,
                list(key_columns),
                sample,
            )


@dataclass(frozen=True)
class ExportRequest:
    """An export's column layout, row filters and destination. Without a destination, rows are only archived.

    With ``sample=None``, the archive's first run is a sample so that the client can approve the layout.
    """

    layout: ExportLayout
    scope: ExportScope = ExportScope()
    destination: Destination | None = None
    sample: bool | None = None


def _write_account_folders(df: DataFrame, root: str, sample: bool) -> None:
    """CSV under ``root/deliveries/for_account=ID/date_range=START_END``, or under ``root/samples``."""
    delivery = col(DELIVERY_COLUMN)
    partition_columns = {
        "for_account": delivery["advertiser_id"],
        "date_range": concat_ws("_", delivery["start_date"], delivery["end_date"]),
    }
    output_df = df.select(
        "*", *[value.alias(name) for name, value in partition_columns.items()]
    ).drop(DELIVERY_COLUMN)
    write_csv_folders(
        output_df,
        f"{root}/{'samples' if sample else 'deliveries'}",
        by=list(partition_columns),
    )


def read_archive(
    spark: SparkSession, archive_dir: str, layout_schema: StructType
) -> DataFrame:
    """Read all archived deliveries using ``layout_schema`` plus the ``for_account`` and ``date_range`` columns."""
    schema = (
        StructType(list(layout_schema))
        .add("for_account", "long")
        .add("date_range", "string")
    )
    return read_delimited(spark, f"{archive_dir}/deliveries", schema)


def run_export(
    log: DataFrame,
    entities: DataFrame,
    request: ExportRequest,
    archive_dir: str,
    run_date: date,
    policy: PrivacyPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Archive, deliver and return the pending rows for all of the request's accounts in one batch.

    Each request needs its own archive. Rows are masked and formatted once, before any output is
    written, so the archive and the client receive identical data.
    """
    receipts = receipts_table(log.sparkSession, archive_dir)
    sample = not receipts.loads(newest=1) if request.sample is None else request.sample
    with scratch_scope() as materialize_fn:
        pending_rows = incremental_extract(
            log, entities, request.scope, receipts, run_date, sample
        )
        export_df = materialize_by_account(
            format_log_for_export(
                pending_rows,
                request.layout,
                entities,
                col("zone_id"),
                policy,
                [DELIVERY_COLUMN],
            ),
            materialize_fn,
        )
    _write_account_folders(export_df, archive_dir, sample)
    if request.destination is not None and not export_df.isEmpty():
        request.destination.deliver(export_df, sample)
    record_run(receipts, export_df, run_date)
    return export_df.drop(DELIVERY_COLUMN)
