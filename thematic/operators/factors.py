"""From themes back to stocks: theme factors, the breakout backtest and return attribution.

Pairs of theme and stock meet the trading days through validity intervals, as in
:mod:`thematic.operators.index`. There are far more rows by pair and day than anything else
here, so they are summed in the task that makes them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from thematic.execution import broadcast_if_small, calendar_broadcast
from thematic.operators import index as ix
from thematic.operators.membership import PAIR

HORIZONS = (1, 5, 20)


def stock_theme_factor(state: DataFrame, eff: DataFrame, theme_returns: DataFrame, signals: DataFrame, daily: DataFrame) -> DataFrame:
    """Per stock and trading day: the weighted return of its themes and how many of them break out.

    A stock's themes are those whose interval in ``state`` is active on the day that ``eff`` names,
    even with weight 0. ``theme_return`` is null when the weights sum to 0. ``pct_chg`` is the stock's own
    return in ``daily``, null without one. ``signals(concept, tradedate)`` lists the breakout days.

    The intervals are dealt out by stock. If the themes' daily values are few, they go to
    every task, so that no row by pair and day is shuffled; if not, both sides meet by theme and year.
    """
    days = calendar_broadcast(eff.filter(F.col("x").isNotNull()))
    hot = signals.select("concept", "tradedate", F.lit(1).alias("hot")).distinct()
    values = (theme_returns.join(days, "tradedate").join(hot, ["concept", "tradedate"], "left")
              .select("concept", "tradedate", "x", ix.bucket("x").alias("bucket"), "weighted_return", F.coalesce("hot", F.lit(0)).alias("hot")))
    pairs = ix.interval_buckets(state.filter("active"), eff).repartition("wind_code")
    return (pairs.join(broadcast_if_small(values, "theme-values"), ["concept", "bucket"])
            .filter(ix.covers(F.col("x")))
            .groupBy("wind_code", "tradedate")
            .agg(F.count("*").alias("themes"), F.sum(F.col("weight") * F.col("weighted_return")).alias("top"),
                 F.sum("weight").alias("total"), F.sum("hot").alias("hot_themes"))
            .join(daily, ["tradedate", "wind_code"], "left")
            .select("tradedate", "wind_code", "themes", F.when(F.col("total") != 0, F.col("top") / F.col("total")).alias("theme_return"),
                    "hot_themes", "pct_chg"))


def forward_returns(theme_returns: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``(concept, after, horizon, forward)``: each theme's return over ``horizon`` days, in percent.

    The days are those that follow the first ``after`` trading days. Ends of the calendar
    that are too short for a horizon have no row. The window holds one row per trading day.
    """
    series = Window.partitionBy("concept").orderBy("tradedate")
    growth = F.lit(1.0) + F.col("weighted_return") / F.lit(100.0)
    ahead = [F.struct(F.lit(h).alias("horizon"),
                      F.when(F.count("*").over(series.rowsBetween(0, h - 1)) == h,
                             100 * (F.product(growth).over(series.rowsBetween(0, h - 1)) - 1)).alias("forward")) for h in horizons]
    return (theme_returns.select("concept", (F.row_number().over(series) - 1).alias("after"), F.array(*ahead).alias("ahead"))
            .select("concept", "after", F.inline("ahead")).filter(F.col("forward").isNotNull()))


def signal_backtest(heat: DataFrame, theme_returns: DataFrame, calendar: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per theme and horizon: its mean return after breakout days, beside that after any day with heat.

    A day's forward return compounds the theme's returns over the next trading days, the day
    itself not included. Days with too few trading days after them don't count. A mean over no days is null.
    """
    # Days with heat need not be trading days; both are calendar-sized.
    marked = (heat.select("tradedate", F.lit(0).alias("trading")).unionByName(calendar.select("tradedate", F.lit(1).alias("trading")))
              .groupBy("tradedate").agg(F.max("trading").alias("trading")))
    after = marked.select("tradedate", F.sum("trading").over(
        Window.orderBy("tradedate").rowsBetween(Window.unboundedPreceding, 0)).alias("after"))
    tested = heat.select("concept", "tradedate", "signal").join(theme_returns.select("concept").distinct(), "concept", "left_semi")
    days = (tested.join(calendar_broadcast(after), "tradedate")
            .select("concept", "after", "signal", F.explode(F.array(*map(F.lit, horizons))).alias("horizon")))
    hot = F.when(F.col("signal") == 1, F.col("forward"))
    return (days.join(forward_returns(theme_returns, horizons), ["concept", "after", "horizon"], "left")
            .groupBy("concept", "horizon")
            .agg(F.count("forward").alias("days"), F.avg("forward").alias("mean_all"),
                 F.count(hot).alias("signals"), F.avg(hot).alias("mean_signal")))


def return_attribution(state: DataFrame, eff: DataFrame, totals: DataFrame, theme_returns: DataFrame, daily: DataFrame) -> DataFrame:
    """Per theme and stock: how many percentage points the stock added to the theme's compounded return.

    A day's contribution, weight share times return, counts on the level that the theme had reached by
    then. So a theme's contributions add up to ``theme_return``. ``days`` counts the trading days on which the
    stock was a member. Days without a return, or with weights that sum to 0, add nothing.
    """
    series = Window.partitionBy("concept").orderBy("tradedate")
    growth = F.lit(1.0) + F.col("weighted_return") / F.lit(100.0)
    reached = theme_returns.select("concept", "tradedate", F.coalesce(
        F.product(growth).over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("reached"))
    # What one unit of weight times return adds to the theme that day.
    factors = (reached.join(totals, ["concept", "tradedate"]).filter(F.col("total_weight") != 0)
               .select("concept", "tradedate", (F.col("reached") / F.col("total_weight")).alias("factor")))
    days = ix.align_to_calendar(state, eff).filter(F.col("concept").isNotNull()).groupBy(*PAIR).agg(F.count("*").alias("days"))
    added = (ix.members_with_returns(state, daily, eff).join(broadcast_if_small(factors, "theme-factors"), ["concept", "tradedate"])
             .groupBy(*PAIR).agg(F.sum(F.col("weight") * F.col("pct_chg") * F.col("factor")).alias("added")))
    whole = theme_returns.groupBy("concept").agg((100 * (F.product(growth) - 1)).alias("theme_return"))
    return (days.join(added, PAIR, "left").join(whole, "concept")
            .select(*PAIR, "days", F.coalesce("added", F.lit(0.0)).alias("contribution"), "theme_return"))


def _mean_rank(value: Column, group: list[str]) -> Column:
    """The rank of ``value`` from 1 (lowest) within ``group``; equal values share their mean rank."""
    same = F.count("*").over(Window.partitionBy(*group, value))
    return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (same - 1) / 2


def theme_factor_test(factor: DataFrame, daily: DataFrame, calendar: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per day and horizon: whether the stocks' theme returns rank them by what they earn next.

    ``rank_ic`` is the correlation of the ranks by ``theme_return`` and by the return compounded over the next ``horizon``
    trading days; ``spread`` is the mean of that return among the top fifth less that among the bottom fifth.
    Days without a return count as 0, but a stock needs one at least. Ranks ignore differences beyond 8 decimals.

    A stock's days are read in one pass by their number in the calendar; a day's stocks are ranked together.
    """
    numbered = calendar_broadcast(calendar.select("tradedate", F.row_number().over(Window.orderBy("tradedate")).alias("day"),
                                                  F.count("*").over(Window.partitionBy()).alias("last_day")))
    rows = (factor.select("tradedate", "wind_code", "theme_return").join(daily, ["tradedate", "wind_code"], "full")
            .join(numbered, "tradedate"))
    growth = F.coalesce(F.lit(1.0) + F.col("pct_chg") / F.lit(100.0), F.lit(1.0))

    def ahead(h: int) -> Column:
        frame = Window.partitionBy("wind_code").orderBy("day").rangeBetween(1, h)
        known = (F.count("pct_chg").over(frame) > 0) & (F.col("day") + h <= F.col("last_day"))
        return F.struct(F.lit(h).alias("horizon"), F.when(known, 100 * (F.product(growth).over(frame) - 1)).alias("forward"))

    both = (rows.select("tradedate", "theme_return", F.array(*map(ahead, horizons)).alias("ahead")).filter(F.col("theme_return").isNotNull())
            .select("tradedate", "theme_return", F.inline("ahead")).filter(F.col("forward").isNotNull()))
    group = ["tradedate", "horizon"]
    ranked = both.select(*group, "forward", _mean_rank(F.round("theme_return", 8), group).alias("a"),
                         _mean_rank(F.round("forward", 8), group).alias("b"), F.count("*").over(Window.partitionBy(*group)).alias("n"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    alike = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    top = F.avg(F.when(5 * F.col("a") >= 4 * F.col("n") + 5, F.col("forward")))
    bottom = F.avg(F.when(5 * F.col("a") <= F.col("n"), F.col("forward")))
    return ranked.groupBy(*group).agg(F.count("*").alias("stocks"), F.when(varied, alike).alias("rank_ic"),
                                      (top - bottom).alias("spread"))


def theme_factor_returns(state: DataFrame, daily: DataFrame, eff: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Each theme's own return per day, with the market and all other themes held fixed.

    A day's stock returns are fitted by a market return plus weight times theme return over the
    stock's themes (least squares, with ``penalty`` times the squared theme returns). Stocks without a theme count for the market.

    Days are fitted in parallel. A task holds one day's memberships and a table of themes by themes.
    """
    market = daily.groupBy("tradedate").agg(F.count("*").alias("n"), F.sum("pct_chg").alias("total"))
    held = (ix.members_with_returns(state, daily, eff).filter(F.col("concept").isNotNull())
            .join(calendar_broadcast(market), "tradedate"))

    def fit(day: pd.DataFrame) -> pd.DataFrame:
        themes, column = np.unique(day["concept"].to_numpy(object), return_inverse=True)
        stocks, row = np.unique(day["wind_code"].to_numpy(object), return_inverse=True)
        weight, change = day["weight"].to_numpy(), day["pct_chg"].to_numpy()
        n, total = float(day["n"].iloc[0]), day["total"].iloc[0]
        size = len(themes)
        products = penalty * np.eye(size)
        order = np.argsort(row, kind="stable")
        for at in range(0, len(stocks), 1000):
            own = order[np.searchsorted(row[order], at):np.searchsorted(row[order], at + 1000)]
            block = np.zeros((1000, size))
            block[row[own] - at, column[own]] = weight[own]
            products += block.T @ block
        sums = np.bincount(column, weight, size)
        found = np.linalg.solve(products - np.outer(sums, sums) / n, np.bincount(column, weight * change, size) - sums * total / n)
        return pd.DataFrame({"tradedate": day["tradedate"].iloc[0], "concept": themes, "stocks": np.bincount(column, minlength=size),
                             "theme_return": found, "market_return": (total - sums @ found) / n})

    return held.groupBy("tradedate").applyInPandas(fit, "tradedate date, concept string, stocks long, theme_return double, market_return double")
