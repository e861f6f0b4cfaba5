"""Sorting and ranking for report output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnull

from adloom.functions.columns import ColumnOrName
from adloom.operators.sequencing import add_row_numbers


def order_report(
    report: DataFrame,
    metric: str,
    keys: Sequence[str],
    sections: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Sort by ``sections``, then by ``metric`` descending with nulls last; ``keys`` break ties deterministically."""
    return report.orderBy(*sections, desc_nulls_last(metric), *keys)


def rank_descending(
    report: DataFrame,
    partition_by: Sequence[str],
    metric: str,
    tiebreaker: str,
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number ordered by ``metric`` descending, nulls last. ``report`` should be materialized."""
    ranked = add_row_numbers(
        report,
        partition_by,
        [isnull(metric), -col(metric), tiebreaker],
        rank_col,
        "_ranked",
    )
    return ranked.withColumn(rank_col, col(rank_col).cast("int")).drop("_ranked")
