"""Streaming conversion deduplication and click-to-conversion matching."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.times import elapsed_seconds, start_of_week
from adloom.operators.events import (
    DEDUPE_GROUP_COLUMNS,
    USER_ID_COLUMN,
    aggregate_conversion_slots,
    stage_events,
)
from adloom.operators.joins import restrict_to_keys
from adloom.operators.journeys import LOOKBACK_DAYS, join_lookback_touches
from adloom.sources.dated import DAY, DatePartitionedTable
from adloom.sources.loads import IS_LIVE_COLUMN, AppendTable, UpsertTable
from adloom.sources.log_store import union_tagged
from adloom.sources.schemas import typed
from adloom.sources.scratch import materialize, scratch_scope
from adloom.streaming.runner import StreamJob, deduplicate_batch

DEDUPED_CONVERSIONS_SCHEMA = {
    **typed("string", "event_id", *DEDUPE_GROUP_COLUMNS, "campaign_id"),
    "conversion_at": "timestamp_ntz",
    "conversion_value": "double",
}
# Staged event columns required by ``aggregate_conversion_slots``.
SLOT_INPUT_COLUMNS = """
    event_id anonymous_user_id conversion_tracker_id conversion_event_id order_id campaign_id
    event_at event_date conversion_value conversion_count_type has_conversion
""".split()
# Its sort order within a slot. Columns after the first two only break ties between differing rows with the same ID.
CONVERSION_SORT_COLUMNS = """
    conversion_at event_id conversion_event_id campaign_id order_id conversion_value conversion_count_type
""".split()
SEEN_EVENTS_SCHEMA = {
    **typed("string", "event_id", USER_ID_COLUMN),
    "event_at": "timestamp_ntz",
    **typed("boolean", "has_click", "has_conversion"),
}
MATCHES_SCHEMA = {
    **typed("string", "conversion_id", "click_id", USER_ID_COLUMN),
    **typed("timestamp_ntz", "conversion_at", "click_at"),
    "seconds_to_convert": "bigint",
}


class ConversionDedupeJob(StreamJob):
    """Maintain a table of deduplicated conversions, correcting it when an earlier event arrives late.

    Each micro-batch upserts one row per slot from ``aggregate_conversion_slots``, however often a tracker fires.
    The table keeps the earliest row per slot, so a late event can replace or remove the retained conversion
    without any streaming state.
    """

    @property
    def table(self) -> UpsertTable:
        schema = {
            **DEDUPED_CONVERSIONS_SCHEMA,
            **typed(
                "string",
                "slot",
                "conversion_event_id",
                "order_id",
                "conversion_count_type",
            ),
        }
        keys = (*DEDUPE_GROUP_COLUMNS, "slot")
        return UpsertTable(
            self.spark,
            f"{self.output_dir}/conversions",
            schema,
            keys,
            first_by=CONVERSION_SORT_COLUMNS,
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        # Filter and select here: Spark does not push predicates or projections from foreachBatch down to the source.
        conversions_df = (
            stage_events(events_df).filter("has_conversion").select(*SLOT_INPUT_COLUMNS)
        )
        return conversions_df.writeStream.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self.table.read().select(*DEDUPED_CONVERSIONS_SCHEMA)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_df = aggregate_conversion_slots(batch_df).withColumnRenamed(
            "source_event_id", "event_id"
        )
        self.table.upsert(
            slots_df.withColumn(IS_LIVE_COLUMN, col("copies") > 0), batch_id
        )


@dataclass(frozen=True)
class ClickConversionMatchJob(StreamJob):
    """Match each conversion to every click by the same user within the lookback window.

    A pair is written in the micro-batch in which its second event arrives. Spark's stream-stream join would
    keep all of a bot's events in one state partition, so past events are stored in a table partitioned by
    week instead. Each micro-batch runs a tiled join against its own users' events in the weeks that could match.
    """

    lookback_days: int = LOOKBACK_DAYS

    @property
    def seen(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.output_dir}/events", SEEN_EVENTS_SCHEMA
        )

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/matches", MATCHES_SCHEMA)

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        filtered_df = stage_events(events_df).filter(
            col(USER_ID_COLUMN).isNotNull() & (col("has_click") | col("has_conversion"))
        )
        week_start = start_of_week(to_date("event_at")).alias(DAY)
        return filtered_df.select(
            *SEEN_EVENTS_SCHEMA, week_start
        ).writeStream.foreachBatch(self._match)

    def read(self) -> DataFrame:
        return self.table.read().select(*MATCHES_SCHEMA)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_df, batch_weeks = deduplicate_batch(
                batch_df, "event_id", self.seen, batch_id
            )
            window_days = self.lookback_days + 7
            candidate_weeks = [
                week
                for week in self.seen.days()
                if any(
                    abs((week - batch_week).days) < window_days
                    for batch_week in batch_weeks
                )
            ]
            history_df = materialize(
                restrict_to_keys(
                    self.seen.read(candidate_weeks, before=batch_id),
                    new_df.select(USER_ID_COLUMN),
                )
            )
            self.table.append(self._completed_pairs(history_df, new_df), batch_id)

    def _completed_pairs(self, history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Join new conversions to all clicks, and previously seen conversions to new clicks only."""

        def build_join_side(
            event_type: str, dfs_by_tag: dict[str, DataFrame]
        ) -> DataFrame:
            return (
                union_tagged(dfs_by_tag, "completed_by")
                .filter(f"has_{event_type}")
                .select(
                    "completed_by",
                    USER_ID_COLUMN,
                    col("event_id").alias(f"{event_type}_id"),
                    "event_at",
                )
            )

        conversions_df = build_join_side(
            "conversion", {"conversion": new_df, "click": history_df}
        )
        clicks_df = build_join_side(
            "click", {"conversion": history_df.union(new_df), "click": new_df}
        )
        conversions_df = conversions_df.withColumnRenamed("event_at", "conversion_at")
        pairs_df = join_lookback_touches(
            conversions_df, clicks_df, self.lookback_days
        ).withColumnRenamed("event_at", "click_at")
        return pairs_df.withColumn(
            "seconds_to_convert", elapsed_seconds("click_at", "conversion_at")
        )
