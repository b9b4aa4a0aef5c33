"""Following themes from month end to month end by the stocks that they hold."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.plans.maps import member_months, month_end_dates

# Added to the similarity of themes with the same name: it settles ties and nothing else.
_SAME_NAME = 1e-12


def best_links(weights: Sequence[np.ndarray], columns: Sequence[np.ndarray] | None = None) -> np.ndarray:
    """The column linked to each row, or -1, so that the linked weights have the greatest sum.

    ``weights`` holds each row's weights, and ``columns`` the numbers of their columns; without it,
    every row has a weight for every column. Every row and column has one link at most, and a weight of 0 is no link.

    Rows are taken in one by one. Each moves earlier links along the cheapest chain that ends at a free
    column or at a row that gives its link up; prices on rows and columns keep the costs along a chain
    from falling below 0. Memory is in proportion to the number of weights.
    """
    places, costs = [], []
    for i, row in enumerate(weights):
        used = np.flatnonzero(row > 0)
        places.append(used if columns is None else columns[i][used])
        costs.append(-row[used])
    size = max((int(place.max()) + 1 for place in places if len(place)), default=0)
    row_price, column_price = np.zeros(len(places)), np.zeros(size)
    owner, found = np.full(size, -1), np.full(len(places), -1)
    least, before = np.full(size, np.inf), np.full(size, -1)
    for row in range(len(places)):
        row_price[row] = min(0.0, (costs[row] - column_price[places[row]]).min(initial=0.0))
        at, length, total, last, end = row, 0.0, np.inf, row, -1
        closed, queue, touched = [], [], []
        while True:
            # The chain may end here, with this row left without a link.
            if length - row_price[at] < total:
                total, last, end = length - row_price[at], at, -1
            near = places[at]
            reach = length + costs[at] - row_price[at] - column_price[near]
            better = np.flatnonzero(reach < np.minimum(least[near], total))
            near, reach = near[better], reach[better]
            least[near], before[near] = reach, at
            touched.append(near)
            free = owner[near] < 0
            if free.any():
                best = int(np.where(free, reach, np.inf).argmin())
                total, end = reach[best], int(near[best])
            for step in zip(reach[~free].tolist(), near[~free].tolist()):
                heappush(queue, step)
            while queue and queue[0][0] > least[queue[0][1]]:
                heappop(queue)
            if not queue or queue[0][0] >= total:
                break
            length, column = heappop(queue)
            closed.append((length, column))
            least[column] = -np.inf
            at = int(owner[column])
        row_price[row] += total
        for length, column in closed:
            column_price[column] -= total - length
            row_price[owner[column]] += total - length
        # Every row of the chain takes the column through which the chain left it.
        if end < 0:
            end, found[last] = int(found[last]), -1
        while end >= 0:
            at = int(before[end])
            owner[end], found[at], end = at, end, int(found[at])
        for near in touched:
            least[near] = np.inf
    return found


def theme_lineage(log: DataFrame, start, end) -> DataFrame:
    """Link every theme at a month end to the theme of the month end before that it continues.

    Returns ``record_date, concept, predecessor, jaccard`` for the themes with members, from the
    second month end of the range on. A month's links are one to one and have the greatest sum of Jaccard
    similarities; equal names decide only between equal sums. Both are null without a link.

    A theme that holds the same stocks at both month ends continues itself: one less the Jaccard similarity is a
    distance, so no other linking has a greater sum. Of the others, those with a stock in common are compared.
    Months are solved in parallel, each in memory in proportion to its number of such pairs.
    """
    months = [row["month_end"] for row in month_end_dates(log.sparkSession, start, end).orderBy("month_end").collect()]
    kind = "record_date date, concept string, predecessor string, jaccard double"
    if len(months) < 2:
        return log.sparkSession.createDataFrame([], kind)
    members = member_months(log, months[0], months[-1])
    following = F.last_day(F.date_add("record_date", 1))
    # Every theme's stocks at a month end ``m``, at the one before, or at both.
    held = (members.select(F.col("record_date").alias("m"), "concept", "wind_code", F.lit(1).alias("now"), F.lit(0).alias("then"))
            .unionByName(members.select(following.alias("m"), "concept", "wind_code", F.lit(0).alias("now"), F.lit(1).alias("then")))
            .filter(F.col("m").between(months[1], months[-1]))
            .groupBy("m", "concept", "wind_code").agg(F.max("now").alias("now"), F.max("then").alias("then")))
    held = stored(held, "month-members")
    themes = stored(held.groupBy("m", "concept").agg(F.sum("now").alias("n_now"), F.sum("then").alias("n_then"),
                                                     F.min(F.col("now") * F.col("then")).alias("same")), "month-themes")
    changed = held.join(themes.filter("same = 0"), ["m", "concept"])
    now = changed.filter("now = 1").select("m", "wind_code", F.col("concept").alias("now"), "n_now")
    then = changed.filter("then = 1").select("m", "wind_code", F.col("concept").alias("then"), "n_then")
    similar = (now.join(then, ["m", "wind_code"]).groupBy("m", "now", "then", "n_now", "n_then").agg(F.count("*").alias("shared"))
               .select("m", "now", "then", (F.col("shared") / (F.col("n_now") + F.col("n_then") - F.col("shared"))).alias("jaccard")))

    def link(month: pd.DataFrame) -> pd.DataFrame:
        rows, now = pd.factorize(month["now"])
        columns, then = pd.factorize(month["then"])
        weights = month["jaccard"].to_numpy() + _SAME_NAME * (month["now"] == month["then"]).to_numpy()
        order = np.argsort(rows, kind="stable")
        cuts = np.flatnonzero(np.diff(rows[order])) + 1
        found = best_links(np.split(weights[order], cuts), np.split(columns[order], cuts))
        linked = month[found[rows] == columns]
        return pd.DataFrame({"record_date": linked["m"], "concept": linked["now"], "predecessor": linked["then"],
                             "jaccard": linked["jaccard"]})

    links = similar.groupBy("m").applyInPandas(link, kind)
    return (themes.filter("n_now > 0").select(F.col("m").alias("record_date"), "concept", "same")
            .join(links, ["record_date", "concept"], "left")
            .select("record_date", "concept", F.when(F.col("same") == 1, F.col("concept")).otherwise(F.col("predecessor")).alias("predecessor"),
                    F.when(F.col("same") == 1, 1.0).otherwise(F.col("jaccard")).alias("jaccard")))
