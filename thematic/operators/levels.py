"""Lasting changes in a theme's heat, as opposed to short spikes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SHORTEST = 20


def segment_starts(values: np.ndarray, shortest: int = SHORTEST, prune: bool = True) -> list[int]:
    """Where the best division of ``values`` into segments of constant level begins each segment.

    It has the smallest sum of squared distances from the segments' means, plus
    ``2 ln(n)`` times the sample variance for each segment; of equal ones, the fewest segments.

    The best division up to a point extends the best one up to its last cut. A cut that is already
    worse than cutting later can't win again, so it is dropped (``prune``) once the later cut is far enough back.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return [0]
    # In units of the deviation, so that the scale of the heat plays no part.
    values = (values - values.mean()) / values.std(ddof=1)
    sums, squares = (np.concatenate([[0.0], np.cumsum(column)]) for column in (values, values**2))
    penalty = 2 * np.log(n)
    best, count, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    cuts, leaves = np.array([0]), np.array([n + 1])
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            cuts, leaves = np.append(cuts, end - shortest), np.append(leaves, n + 1)
        kept = leaves > end
        cuts, leaves = cuts[kept], leaves[kept]
        inside = squares[end] - squares[cuts] - (sums[end] - sums[cuts])**2 / (end - cuts)
        total = best[cuts] + inside + penalty
        near = np.flatnonzero(total <= total.min() + 1e-9)
        pick = near[np.argmin(count[cuts[near]])]
        best[end], count[end], last[end] = total[pick], count[cuts[pick]] + 1, cuts[pick]
        if prune:
            worse = best[cuts] + inside > best[end] + 1e-9
            leaves[worse] = np.minimum(leaves[worse], end + shortest)
    starts, at = [], n
    while at:
        at = int(last[at])
        starts.append(at)
    return starts[::-1]


def level_shifts(heat: DataFrame) -> DataFrame:
    """Divide each theme's heat into stretches of one level: ``concept_id, first_day, last_day, days, level``.

    ``heat`` is clean, with one row per theme and day; days without a value are skipped. A
    theme's series holds at most one value per calendar day, so it fits in a task.
    """
    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("tradedate")
        values, days = series["hot_index"].to_numpy(float), series["tradedate"].to_numpy()
        starts = segment_starts(values)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame({"concept_id": series["concept_id"].iloc[0], "first_day": days[starts], "last_day": days[np.array(ends) - 1],
                             "days": np.array(ends) - starts, "level": [values[a:b].mean() for a, b in zip(starts, ends)]})

    return (heat.filter(F.col("hot_index").isNotNull()).select("concept_id", "tradedate", "hot_index").groupBy("concept_id")
            .applyInPandas(divide, "concept_id long, first_day date, last_day date, days long, level double"))
