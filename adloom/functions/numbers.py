"""Null-safe arithmetic and currency helpers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    sort_array,
    when,
)

from adloom.functions.columns import ColumnOrName, as_column

MICROS_PER_UNIT = 1e6
EXACT_TYPE = "decimal(38,18)"
_LARGE_AMOUNT_THRESHOLD = 1e10


def nan_to_null(number: ColumnOrName) -> Column:
    return nanvl(number, lit(None))


def null_to_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def amount_or_zero(number: ColumnOrName) -> Column:
    """Replace null and NaN with 0 in a floating-point column."""
    return null_to_zero(nan_to_null(number))


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return null_to_zero(F.sum(number))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert micros to currency units, treating null as 0. Sum micros before converting."""
    return null_to_zero(micros) / MICROS_PER_UNIT


def to_exact_decimal(amount: ColumnOrName) -> Column:
    """Cast a floating-point amount below 1e20 to decimal for exact addition and subtraction."""
    return as_column(amount).cast(EXACT_TYPE)


def exact_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum floating-point amounts as decimals, so refunds cancel exactly and row order does not affect the result.

    Amounts large enough to risk decimal overflow are summed in floating point.
    """
    amount = as_column(amount)
    fits_decimal = F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
    sums = [
        F.sum(to_exact_decimal(when(fits_decimal, amount))),
        F.sum(when(~fits_decimal, amount)),
    ]
    small_sum, large_sum = (
        null_to_zero((agg if over is None else agg.over(over)).cast("double"))
        for agg in sums
    )
    return small_sum + large_sum


@dataclass(frozen=True)
class ScaledDecimalCodec:
    """Encodes doubles of any magnitude as scaled decimals for exact addition and subtraction.

    Each amount uses the scale factor in ``units`` that matches its magnitude: a power of 2^32, an infinity or NaN.
    There are at most 35 scale factors, and typical data needs only the factor 1.
    """

    units: tuple[float, ...]

    @staticmethod
    def _unit_of(amount: Column) -> Column:
        exponent = least(floor(log2(greatest(F.abs(amount), lit(1.0))) / 32), lit(31))
        return when(F.abs(amount) < math.inf, F.pow(2.0**32, exponent)).otherwise(
            amount
        )

    @classmethod
    def of(cls, df: DataFrame, amount_col: str) -> ScaledDecimalCodec:
        """Build a codec with the scale factors needed for ``amount_col``."""
        return cls(
            tuple(
                df.agg(sort_array(collect_set(cls._unit_of(col(amount_col))))).first()[
                    0
                ]
            )
            or (1.0,)
        )

    def split(
        self, prefix: str, amount: Column, weight: Column | float = 1.0
    ) -> dict[str, Column]:
        """Encode ``amount`` times ``weight`` as one decimal column per scale factor, named with ``prefix``."""
        scaled = [
            amount / unit if math.isfinite(unit) else lit(1.0) for unit in self.units
        ]
        parts = [
            when(self._unit_of(amount) == unit, value * weight)
            for unit, value in zip(self.units, scaled)
        ]
        return {f"{prefix}_{i}": to_exact_decimal(part) for i, part in enumerate(parts)}

    def join(self, prefix: str) -> Column:
        """Decode the summed columns from ``split`` back into a double."""
        scaled = [col(f"{prefix}_{i}").cast("double") for i in range(len(self.units))]
        return sum(
            when(value != 0, value * unit).otherwise(0.0)
            for unit, value in zip(self.units, scaled)
        )


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a number such as ``12`` or ``-0.5``. Exponents, units, spaces and other invalid input return null."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def exceeds_percent_diff(
    base: ColumnOrName, other: ColumnOrName, percent: float
) -> Column:
    """Check whether two integers differ by more than ``percent`` of ``base``, using exact arithmetic."""
    base = as_column(base).cast("decimal(19,0)")
    other = as_column(other).cast("decimal(19,0)")
    return F.abs(other - base) * 100 > F.abs(base) * lit(Decimal(str(percent)))
