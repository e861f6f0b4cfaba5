"""Intermediate results stored in the cluster's shared checkpoint directory.

Results are written as tables rather than cached, so losing an executor only requires a task retry
instead of recomputing the lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from adloom.session import is_local, run_concurrently
from adloom.sources.files import make_temporary_folder, remove_temporary_folder

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[set[DataFrame]] = ContextVar("scope")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that lasts for the lifetime of the application."""
    path = f"{_shared_root(spark)}/adloom-{purpose}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new scratch directory for a trial run."""
    return (
        str(output_dir).rstrip("/") if output_dir else scratch_folder(spark, "output")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage.

    Downstream steps get accurate size statistics and column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[materialized_df] = path
    _SCOPE.get(set()).add(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _FOLDERS:
            remove_temporary_folder(df.sparkSession, _FOLDERS.pop(df))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release every DataFrame materialized inside the ``with`` block on exit.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_scope = _SCOPE.get(set())
    current_scope = set()

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        current_scope.remove(materialized_df)
        outer_scope.add(materialized_df)
        return materialized_df

    token = _SCOPE.set(current_scope)
    try:
        yield materialize_in_outer_scope
    finally:
        _SCOPE.reset(token)
        release(*current_scope)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
