"""Parquet tables that scheduled and streaming jobs update incrementally in numbered loads.

Each load is written to its own folder and is committed only once Spark writes the ``_SUCCESS`` marker.
Partial loads are therefore invisible to readers and can safely be retried with the same load ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from adloom.operators.joins import fits_broadcast, lookup_join, split_by_keys
from adloom.sources.files import exists, list_numbered_folders
from adloom.sources.schemas import Schema, ddl
from adloom.sources.tables import empty_table

LOAD_COLUMN = "load"
IS_LIVE_COLUMN = "is_live"

DataFrameFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Reads include each row's load ID in the ``load`` column."""

    spark: SparkSession
    path: str
    schema: Schema

    def loads(
        self,
        before: float = math.inf,
        after: float = -math.inf,
        newest: int | None = None,
    ) -> list[int]:
        """Return committed load IDs within the exclusive bounds, ascending. ``newest`` keeps only the latest N."""
        folders = list_numbered_folders(self.spark, self.path, LOAD_COLUMN)
        candidate_ids = sorted(
            (load_id for load_id in folders if after < load_id < before), reverse=True
        )
        committed_ids = (
            load_id
            for load_id in candidate_ids
            if exists(self.spark, f"{folders[load_id]}/_SUCCESS")
        )
        return sorted(islice(committed_ids, newest))

    def append(self, df: DataFrame, load_id: int) -> None:
        df.select(*self.schema).write.mode("overwrite").parquet(self._folder(load_id))

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        load_ids = self.loads() if load_ids is None else load_ids
        schema = {**self.schema, LOAD_COLUMN: "bigint"}
        if not load_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, load_ids))

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/{LOAD_COLUMN}={load_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each load writes only the changed keys.

    Reads return the latest row per key. After ``max_changes`` loads, the next one compacts the table into a
    full snapshot to keep reads fast; loads older than the latest snapshot are retained only as history.

    With ``first_by``, reads instead return each key's first row ordered by those columns, regardless of load.
    Tombstones are ranked like any other row, so they must include those columns and are retained in snapshots.
    In this mode, the table must be modified only through ``upsert``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    max_changes: int = 16
    first_by: Sequence[str] = ()

    @property
    def _copies(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/full",
            self._changes.schema if self.first_by else self.schema,
        )

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/changes",
            {**self.schema, IS_LIVE_COLUMN: "boolean"},
        )

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return sorted({*self._copies.loads(), *self._changes.loads()})

    def is_pending(self, load_id: int) -> bool:
        """Return whether a load has yet to be applied. Raise ValueError if applying it would be out of order."""
        committed_ids = self.loads()
        if load_id in committed_ids:
            return False
        if committed_ids and load_id < committed_ids[-1]:
            raise ValueError(
                f"load {load_id} is older than load {committed_ids[-1]} of {self.path}"
            )
        return True

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._copies.append(df, load_id)

    def upsert(self, changes: DataFrame, load_id: int) -> None:
        """Insert or update rows by key. A row with ``is_live`` set to false is a tombstone that deletes its key.

        If a load both deletes and upserts a key, the upsert takes precedence.
        """
        if IS_LIVE_COLUMN not in changes.columns:
            changes = changes.withColumn(IS_LIVE_COLUMN, lit(True))
        self._changes.append(changes, load_id)
        if len(self._current_loads(load_id + 1)[1]) > self.max_changes:
            read_snapshot = self._first_rows if self.first_by else self.read
            self.replace(read_snapshot(before=load_id + 1), load_id)

    def restate(self, df: DataFrame, key_filter: DataFrameFilter, load_id: int) -> None:
        """Replace the rows selected by ``key_filter``, a filter on the key columns, with ``df``."""
        tombstones = self.read(before=load_id, narrow=key_filter).select(
            *self.keys, lit(False).alias(IS_LIVE_COLUMN)
        )
        self.upsert(
            df.withColumn(IS_LIVE_COLUMN, lit(True)).unionByName(
                tombstones, allowMissingColumns=True
            ),
            load_id,
        )

    def read(
        self, before: float = math.inf, narrow: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        """Read the table, optionally using only loads with an ID less than ``before``.

        ``narrow`` is an optional filter on the key columns. It runs before deduplication, so excluded
        keys are never shuffled. The snapshot also avoids a shuffle as long as the change set is small.
        """
        if self.first_by:
            return (
                self._first_rows(before, narrow)
                .filter(IS_LIVE_COLUMN)
                .select(*self.schema)
            )
        snapshot_ids, change_ids = self._current_loads(before)
        snapshot = narrow(self._copies.read(snapshot_ids)).select(*self.schema)
        if not change_ids:
            return snapshot
        changes = narrow(self._changes.read(change_ids))
        value_columns = [name for name in self.schema if name not in self.keys]
        latest_changes = changes.groupBy(*self.keys).agg(
            F.max(struct(LOAD_COLUMN, IS_LIVE_COLUMN, *value_columns)).alias("newest")
        )
        upserts = (
            latest_changes.select(*self.keys, "newest.*")
            .filter(IS_LIVE_COLUMN)
            .select(*self.schema)
        )
        if not snapshot_ids:
            return upserts
        return lookup_join(
            snapshot, latest_changes.drop("newest"), self.keys, "anti", nulls_match=True
        ).union(upserts)

    def upserted_by(self, load_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given load."""
        return self._changes.read([load_id]).filter(IS_LIVE_COLUMN).select(*self.schema)

    def _first_rows(
        self, before: float, narrow: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        """Return the first row per key in ``first_by`` order, including tombstones."""
        snapshot_ids, change_ids = self._current_loads(before)
        snapshot = narrow(self._copies.read(snapshot_ids)).drop(LOAD_COLUMN)
        changes = narrow(self._changes.read(change_ids)).drop(LOAD_COLUMN)
        if not change_ids:
            return snapshot
        value_columns = [
            name for name in changes.columns if name not in (*self.keys, *self.first_by)
        ]
        first_record = F.min(struct(*self.first_by, *value_columns)).alias("first")

        def merge_changes(df: DataFrame) -> DataFrame:
            return (
                df.union(changes)
                .groupBy(*self.keys)
                .agg(first_record)
                .select(*self.keys, "first.*")
            )

        if snapshot_ids and fits_broadcast(changes):
            matched_df, unchanged_df = split_by_keys(
                snapshot, changes.select(*self.keys).distinct()
            )
            return unchanged_df.unionByName(merge_changes(matched_df))
        return merge_changes(snapshot)

    def _current_loads(self, before: float) -> tuple[list[int], list[int]]:
        """Return the load IDs of the latest snapshot, if any, and of all subsequent changes."""
        snapshot_ids = self._copies.loads(before, newest=1)
        return snapshot_ids, self._changes.loads(
            before, after=max(snapshot_ids, default=-math.inf)
        )
