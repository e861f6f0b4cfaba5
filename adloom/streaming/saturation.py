"""A live dashboard of each line item's exact reach and frequency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from adloom.operators.joins import restrict_to_keys
from adloom.operators.reach import (
    LINE_ITEM_KEY,
    USER_ID_COLUMN,
    bucket_name,
    impressions,
    net_threshold_crossings,
)
from adloom.sources.loads import UpsertTable
from adloom.sources.schemas import typed
from adloom.sources.scratch import materialize, release
from adloom.streaming.runner import StreamJob

VIEWER_KEYS = (*LINE_ITEM_KEY, USER_ID_COLUMN)


@dataclass(frozen=True)
class SaturationDashboardJob(StreamJob):
    """Track reach, impressions and high-frequency user counts per line item.

    Each micro-batch updates its users' running totals in the state store. The dashboard is updated incrementally
    from the thresholds those users crossed, so the full audience is never rescanned or collected in one place.
    """

    thresholds: Sequence[int] = (5, 10, 20, 50)

    @property
    def table(self) -> UpsertTable:
        schema = {
            **typed("bigint", *LINE_ITEM_KEY, "reach", "impressions"),
            "avg_imp_per_user": "double",
            **typed("bigint", *map(bucket_name, self.thresholds)),
            "last_impression_at": "timestamp_ntz",
        }
        return UpsertTable(
            self.spark, f"{self.output_dir}/dashboard", schema, LINE_ITEM_KEY
        )

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        impressions_df = impressions(log_df).select(
            *VIEWER_KEYS, "has_won", "request_time"
        )
        # The aggregation emits only each user's new total. Union the batch's rows to derive the previous total.
        totals_df = impressions_df.groupBy(*VIEWER_KEYS).agg(
            F.sum("has_won").alias("imps")
        )
        combined_df = totals_df.unionByName(impressions_df, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("update").foreachBatch(
            self._move_dashboard
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _move_dashboard(self, batch_df: DataFrame, batch_id: int) -> None:
        viewers_df = batch_df.groupBy(*VIEWER_KEYS).agg(
            F.max("imps").alias("imps"),
            F.sum("has_won").alias("added_imps"),
            F.max("request_time").alias("added_at"),
        )
        new_total = col("imps")
        old_total = col("imps") - col("added_imps")
        buckets = {
            bucket_name(k): net_threshold_crossings(old_total, new_total, k)
            for k in self.thresholds
        }
        metrics = {
            "reach": net_threshold_crossings(old_total, new_total, 1),
            "impressions": F.sum("added_imps"),
            **buckets,
        }
        deltas_df = viewers_df.groupBy(*LINE_ITEM_KEY).agg(
            *[expr.alias(name) for name, expr in metrics.items()],
            F.max("added_at").alias("last_impression_at"),
        )
        deltas_df = materialize(deltas_df)
        previous_df = self.table.read(
            before=batch_id,
            narrow=partial(restrict_to_keys, keys=deltas_df.select(*LINE_ITEM_KEY)),
        )
        by_line_item = previous_df.unionByName(
            deltas_df, allowMissingColumns=True
        ).groupBy(*LINE_ITEM_KEY)
        updated_df = by_line_item.agg(
            *[F.sum(name).alias(name) for name in metrics],
            (F.sum("impressions") / F.sum("reach")).alias("avg_imp_per_user"),
            F.max("last_impression_at").alias("last_impression_at"),
        )
        self.table.upsert(updated_df, batch_id)
        release(deltas_df)
