"""Column-level helpers used across the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = "str | Column"


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    ``order`` is compared lexicographically; negate a numeric column to prefer its
    lowest value.  Runs as a grouped ``max_by``, so each task pre-reduces its rows
    before the shuffle and a hot key never gathers its rows in one place.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def normalise_code(c: "str | Column") -> Column:
    """Lower-case, trim surrounding white space and read '_' as '-'."""
    return F.translate(F.lower(strip(c)), "_", "-")


def strip(c: "str | Column") -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def days_between(later: "str | Column", earlier: "str | Column") -> Column:
    """Fractional days from ``earlier`` to ``later`` (timestamps), as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(86_400_000_000.0)


def hours_between(later: "str | Column", earlier: "str | Column") -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def ratio(numerator: Column, denominator: Column, scale: int = 4, precision: int = 8) -> Column:
    """``numerator / denominator`` of counts, rounded half-even, NULL when the denominator is 0."""
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    exact = F.when(den != 0, num / den)
    return F.bround(exact, scale).cast(f"decimal({precision},{scale})")


def explode_struct_array(df: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``array_col`` with the element's fields as columns."""
    return df.select(*keep, F.explode(array_col).alias("_e")).select(*keep, "_e.*")
