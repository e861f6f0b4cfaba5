"""A streaming table partitioned by date, so each micro-batch touches only the dates it contains."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, sort_array, struct

from adloom.sources.files import list_names, list_numbered_folders
from adloom.sources.partitions import write_partitions
from adloom.sources.schemas import Schema, ddl
from adloom.sources.scratch import materialize, release
from adloom.sources.tables import empty_table

DAY, _VERSION = "day", "version"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``day`` and written in numbered batches. With ``keys``, reads keep the latest row per key.

    Batch n writes version 2n of each affected day, so a replay overwrites the same folders. Once a day exceeds
    ``max_changes`` active versions, the batch compacts them into version 2n + 1, a snapshot that later reads start from.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    max_changes: int = 16

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix(f"{DAY}="))
            for name in list_names(self.spark, self.path)
        ]

    def read(
        self, days: Iterable[date] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given days (all by default), optionally using only batches with an ID less than ``before``."""
        schema = {**self.schema, DAY: "date"}
        folders = [
            folder
            for day in (self.days() if days is None else days)
            for folder in self._current(day, before)
        ]
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(ddl({**schema, _VERSION: "bigint"})).option(
            "basePath", self.path
        )
        df = reader.parquet(*folders)
        if self.keys:
            latest_record = max_by(
                struct(*[name for name in schema if name not in self.keys]), _VERSION
            )
            df = (
                df.groupBy(*self.keys)
                .agg(latest_record.alias("newest"))
                .select(*self.keys, "newest.*")
            )
        return df.select(*schema)

    def write(self, df: DataFrame, days: Iterable[date], batch_id: int) -> None:
        """Write a batch and compact its partitions as needed. ``days`` must list the dates in ``df``."""
        self._write_version(df, 2 * batch_id)
        if days_to_compact := [
            day for day in days if len(self._current(day, batch_id)) >= self.max_changes
        ]:
            snapshot = materialize(self.read(days_to_compact, before=batch_id + 0.5))
            self._write_version(snapshot, 2 * batch_id + 1)
            release(snapshot)

    def _write_version(self, df: DataFrame, version: int) -> None:
        write_partitions(
            df.select(*self.schema, DAY, lit(version).alias(_VERSION)),
            self.path,
            [DAY, _VERSION],
        )

    def _current(self, day: date, before: float) -> list[str]:
        """Return the paths of a day's latest snapshot and all subsequent changes."""
        folders = list_numbered_folders(
            self.spark, f"{self.path}/{DAY}={day}", _VERSION
        )
        visible_versions = [version for version in folders if version < 2 * before]
        snapshot_version = max(
            (version for version in visible_versions if version % 2), default=0
        )
        return [
            folders[version]
            for version in visible_versions
            if version >= snapshot_version
        ]


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of ``day``. Dates have low cardinality, so they are safe to collect."""
    return df.agg(sort_array(collect_set(DAY))).first()[0]
