"""Long and wide layouts of theme series, and stacking of result batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def quoted(name: str):
    """A column reference by exact name; theme names hold dots, spaces and brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def wide_matrix(long: DataFrame, key: str, value: str, labels: Sequence[str],
                index: str = "tradedate", index_name: str = "DATETIME") -> DataFrame:
    """Pivot ``(index, key, value)`` rows into one row per ``index`` and one column per label.

    ``labels`` are the pivot columns in order; passing them keeps the pivot a
    single aggregation (no extra pass to discover values). Missing cells are null.
    """
    return (long.groupBy(F.col(index).alias(index_name))
            .pivot(key, list(labels))
            .agg(F.first(value)))


def pivot_labels(long: DataFrame, key: str) -> list[str]:
    """The distinct values of ``key`` in code-point order: the columns of a wide export.

    This is the one place a job brings values to the driver: column names, one
    per theme.
    """
    return [r[0] for r in long.select(key).distinct().filter(F.col(key).isNotNull()).orderBy(key).collect()]


def unpivot_wide(wide: DataFrame, index: str = "DATETIME", key: str = "concept",
                 value: str = "weighted_return") -> DataFrame:
    """Wide table back into long ``(tradedate, key, value)`` rows; null cells are kept."""
    columns = [c for c in wide.columns if c != index]
    longer = wide.unpivot([quoted(index)], [quoted(c) for c in columns], key, value)
    return longer.select(F.col(index).alias("tradedate"), key, value)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Stack result batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
