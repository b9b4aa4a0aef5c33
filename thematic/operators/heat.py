"""Daily heat (news attention) per theme: cleaning, range selection, filling, bands and signals.

All windows are per theme in date order and hold one row per trading day of
the theme, so their partitions are bounded by the calendar, not by data
volume. Cleaning first collapses repeated fetches of a theme-day with map-side
partial aggregation, so a theme fetched over and over never floods one task;
the fill, band and signal windows then share one shuffle by theme.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F

from thematic.functions import as_date, finite_double, parse_ymd

WINDOW_ROWS = 20
LAMBDA = 2.0


def clean_heat(elements: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Typed heat, one row per theme id and day.

    ``tradedate`` reads ``date`` strictly (elements whose date does not read are
    dropped), ``hot_index`` is ``val1`` and ``concept_index`` is ``val2`` as finite
    doubles ('' and junk become null). When several responses hold the same id
    and day, the element of the latest ``fetched_at``, then the highest
    ``response_id`` (then the later position) counts. ``concept`` is the catalogue
    name of the id when ``names`` (``concept_id, concept``) is given.
    """
    typed = (elements
             .select("concept_id", parse_ymd(F.col("date")).alias("tradedate"),
                     finite_double(F.col("val1")).alias("hot_index"),
                     finite_double(F.nullif(F.col("val2"), F.lit(""))).alias("concept_index"),
                     F.struct("fetched_at", "response_id", "pos").alias("_rank"))
             .filter(F.col("tradedate").isNotNull()))
    picked = (typed.groupBy("concept_id", "tradedate")
              .agg(F.max_by(F.struct("concept_index", "hot_index"), "_rank").alias("v"))
              .select("concept_id", "tradedate", "v.concept_index", "v.hot_index"))
    if names is None:
        return picked
    return (picked.join(names, "concept_id", "left")
            .select("concept_id", "concept", "tradedate", "concept_index", "hot_index"))


_RELATIVE = re.compile(r"^([1-9][0-9]*)(year|month|week)$")
_EXPLICIT = re.compile(r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})~([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})$")


def heat_range(heat: DataFrame, token: str = "1week", anchor=None) -> DataFrame:
    """Rows selected by a vendor range token.

    ``all`` keeps every row; ``a~b`` keeps ``a <= tradedate <= b``; ``Nyear``,
    ``Nmonth`` and ``Nweek`` keep ``anchor - N units < tradedate <= anchor`` (years
    and months by calendar, the day clamped to the month's end; a week is 7
    days); ``real`` keeps each theme's latest row. Unknown tokens raise.
    """
    if token == "all":
        return heat
    if token == "real":
        latest = heat.groupBy("concept_id").agg(F.max("tradedate").alias("tradedate"))
        return heat.join(latest, ["concept_id", "tradedate"], "left_semi")
    explicit = _EXPLICIT.match(token)
    if explicit:
        lo, hi = (F.to_date(F.lit(v), "yyyy-M-d") for v in explicit.groups())
        return heat.filter((F.col("tradedate") >= lo) & (F.col("tradedate") <= hi))
    relative = _RELATIVE.match(token)
    if relative:
        if anchor is None:
            raise ValueError(f"range token {token!r} needs an anchor date")
        n, unit = int(relative.group(1)), relative.group(2)
        a = as_date(anchor)
        lower = {"year": F.add_months(a, -12 * n), "month": F.add_months(a, -n),
                 "week": F.date_sub(a, 7 * n)}[unit]
        return heat.filter((F.col("tradedate") > lower) & (F.col("tradedate") <= a))
    raise ValueError(f"unknown range token {token!r}")


def _series(key: list[str]) -> Window:
    return Window.partitionBy(*key).orderBy("tradedate")


def forward_fill(heat: DataFrame, key: list[str] | None = None, col: str = "concept_index") -> Column:
    """``col`` with nulls replaced by the theme's latest earlier non-null value."""
    key = key or ["concept_id"]
    upto = _series(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(upto)


def bollinger_band(heat: DataFrame, key: list[str] | None = None, lbd: float = LAMBDA,
                   rows: int = WINDOW_ROWS) -> DataFrame:
    """Adds ``mean``, ``std`` (sample) and ``upper = mean + lbd * std`` over each row and its
    ``rows - 1`` predecessors; all null unless that window holds ``rows`` non-null values."""
    key = key or ["concept_id"]
    frame = _series(key).rowsBetween(-(rows - 1), Window.currentRow)
    full = F.count("hot_index").over(frame) == rows
    # The sums behind a mean round; a flat window has exactly its value as mean and no deviation.
    low, high = F.min("hot_index").over(frame), F.max("hot_index").over(frame)
    mean = F.when(full, F.when(low == high, low).otherwise(F.avg("hot_index").over(frame)))
    std = F.when(full, F.when(low == high, F.lit(0.0)).otherwise(F.stddev_samp("hot_index").over(frame)))
    return (heat.withColumn("mean", mean).withColumn("std", std)
            .withColumn("upper", F.col("mean") + F.lit(lbd) * F.col("std")))


def shift_signal(banded: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Adds ``signal``: 1 when the previous row is strictly below its band and this row strictly above."""
    key = key or ["concept_id"]
    w = _series(key)
    cross = ((F.lag("hot_index").over(w) < F.lag("upper").over(w))
             & (F.col("hot_index") > F.col("upper")))
    return banded.withColumn("signal", F.coalesce(cross, F.lit(False)).cast("int"))


def signal_points(hot: DataFrame) -> DataFrame:
    """Breakout days with their date and index values: the data behind the chart markers."""
    return (hot.filter(F.col("signal") == 1)
            .select("tradedate", "concept", "concept_index", "hot_index"))
