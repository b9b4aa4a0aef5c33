"""Similarity-weighted daily theme returns.

For theme c and trading day d, with the pairs' weights taken on day x(d)::

    r(c, d) = sum(weight * pct_chg) / sum(weight)

A member without a return that day adds nothing above but stays in the sum
below; no members, or a zero weight sum, gives 0.0. Two alignments choose x(d):

* ``event_day`` (the original job's behaviour): x(d) is the latest trading day up to
  d on which any theme has an event, so a weekend change waits for the next
  such day and membership from before the range waits for the first one;
* ``asof``: x(d) = d.

Plan shape. Weights are validity intervals, one per pair event day. The
numerator joins daily returns to the intervals on ``(wind_code, year of x)``
with a range test, so the join never degenerates into a nested loop and no
pair-by-day table is shuffled: each joined row is summed into ``(concept, day)``
partials on the spot. The denominator is a per-theme step function (exact
decimal running sums of interval starts and ends) read on each day by one
running window per theme. The calendar, its x(d) map and the event days hold
at most one row per day, so they are broadcast directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from thematic.execution import calendar_broadcast
from thematic.functions import in_range
from thematic.operators.membership import PAIR, daily_pair_changes, similarity_state

EVENT_DAY = "event_day"
ASOF = "asof"

# Weights are summed exactly, in one column per order of magnitude: a very large
# or very small similarity then neither overflows nor rounds the others away.
# Weights from _VAST on fit no decimal. They are summed as doubles, with their number,
# so that the sum is 0 again when the last of them has left.
_EXACT = {"huge": "decimal(38,0)", "plain": "decimal(38,18)", "tiny": "decimal(38,38)", "vast": "double", "vast_members": "bigint"}
_VAST, _HUGE, _TINY = 1e28, 1e16, 1e-9


def _usable(col: str = "PCT_CHG") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(col)


def daily_returns(returns: DataFrame, start=None, end=None) -> DataFrame:
    """One return per stock and day: the mean of its usable (not null, not NaN) rows."""
    return (returns.filter(in_range("DATETIME", start, end) & _usable())
            .groupBy(F.col("DATETIME").alias("tradedate"), "wind_code")
            .agg(F.avg("PCT_CHG").alias("pct_chg")))


def trading_calendar(returns: DataFrame, start=None, end=None) -> DataFrame:
    """Days of the range on which at least one stock has a usable return."""
    return (returns.filter(in_range("DATETIME", start, end) & _usable())
            .select(F.col("DATETIME").alias("tradedate")).distinct())


def index_weights(log: DataFrame) -> DataFrame:
    """Validity intervals of every pair's weight."""
    return similarity_state(daily_pair_changes(log))


def event_days(log: DataFrame) -> DataFrame:
    """Distinct days on which any theme has an event (rows with a code and a date)."""
    return (log.filter(F.col("tradedate").isNotNull() & F.col("wind_code").isNotNull())
            .select("tradedate").distinct())


def effective_days(calendar: DataFrame, events_on: DataFrame, alignment: str = EVENT_DAY) -> DataFrame:
    """``(tradedate, x)``: the day whose membership state each trading day uses.

    Under ``event_day`` x is the latest calendar day up to the day that is also an
    event day (null before the first); under ``asof`` it is the day itself. The
    window runs over the calendar alone, one row per trading day.
    """
    if alignment == ASOF:
        return calendar.select("tradedate", F.col("tradedate").alias("x"))
    if alignment != EVENT_DAY:
        raise ValueError(f"unknown alignment {alignment!r}; use {EVENT_DAY!r} or {ASOF!r}")
    # Event days are distinct dates, so the table is bounded by the calendar.
    marked = calendar.join(F.broadcast(events_on.select("tradedate", F.lit(True).alias("is_event"))),
                           "tradedate", "left")
    upto = Window.orderBy("tradedate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("tradedate", F.max(F.when(F.col("is_event"), F.col("tradedate"))).over(upto).alias("x"))


# Intervals and days meet in calendar-year buckets: a long-lived membership
# expands to one row per year it spans (not per month or day), while a return
# row meets only the few intervals of its pair within that year.
BUCKET_UNIT = "year"


def bucket(day: Column | str) -> Column:
    return F.trunc(day, BUCKET_UNIT)


def interval_buckets(state: DataFrame, eff: DataFrame) -> DataFrame:
    """Intervals clipped to the span of x values and exploded to the year buckets they cover."""
    lo = eff.select(F.min("x")).scalar()
    hi = eff.select(F.max("x")).scalar()
    start = F.greatest(F.col("valid_from"), lo)
    stop = F.least(F.coalesce(F.date_sub(F.col("valid_to"), 1), hi), hi)
    return (state.filter(start <= stop)
            .select(*PAIR, "valid_from", "valid_to", "weight", "active",
                    F.explode(F.sequence(bucket(start), bucket(stop),
                                         F.expr(f"INTERVAL 1 {BUCKET_UNIT.upper()}"))).alias("bucket")))


def covers(x: Column) -> Column:
    return (F.col("valid_from") <= x) & (F.col("valid_to").isNull() | (x < F.col("valid_to")))


def align_to_calendar(state: DataFrame, eff: DataFrame) -> DataFrame:
    """Every active pair's weight on every trading day, by the state at x(d).

    The largest intermediate of the index: one row per active pair and trading
    day. Intervals join the broadcast calendar on the year of x.
    """
    eff = calendar_broadcast(eff.filter(F.col("x").isNotNull())
                             .select("tradedate", "x", bucket(F.col("x")).alias("bucket")))
    buckets = interval_buckets(state.filter(F.col("active")), eff)
    return (buckets.join(eff, "bucket")
            .filter(covers(F.col("x")))
            .select(*PAIR, "tradedate", "weight"))


def concept_weights(aligned: DataFrame, totals: DataFrame) -> DataFrame:
    """Each aligned pair's share of its theme's weight that day; null when the day's total is 0.

    ``totals`` comes from :func:`theme_totals`, so the pair-by-day rows are neither
    summed nor computed a second time.
    """
    return (aligned.join(totals, ["concept", "tradedate"])
            .select(*PAIR, "tradedate",
                    F.when(F.col("total_weight") != 0, F.col("weight") / F.col("total_weight")).alias("share")))


def return_contributions(aligned: DataFrame, daily: DataFrame) -> DataFrame:
    """Aligned weights matched to the day's return; contribution is null without a return."""
    return (aligned.join(daily, ["tradedate", "wind_code"], "left")
            .select(*PAIR, "tradedate", "weight", "pct_chg",
                    (F.col("weight") * F.col("pct_chg")).alias("contribution")))


def _theme_days(concepts: DataFrame, eff: DataFrame) -> DataFrame:
    """Every theme on every trading day, with x. The calendar is an array literal
    from a scalar subquery (bounded by the number of days), so no join is needed."""
    days = eff.select(F.array_sort(F.collect_list(F.struct("tradedate", "x")))).scalar()
    return concepts.select("concept", F.explode(days).alias("d")).select("concept", "d.tradedate", "d.x")


def _daily_deltas(state: DataFrame) -> DataFrame:
    """Per theme and change day: the change in total weight and in active members.

    Interval starts add and ends subtract. Sums are exact decimals, so a theme
    whose members all left totals exactly zero. Map-side partials collapse a
    broad theme's many intervals to one row per change day before the shuffle.
    """
    size, act = F.abs("weight"), F.col("active").cast("long")
    inside = {"vast": size >= _VAST, "vast_members": size >= _VAST, "huge": (size >= _HUGE) & (size < _VAST), "plain": (size >= _TINY) & (size < _HUGE), "tiny": size < _TINY}

    def change(day: str, sign: int) -> list[Column]:
        sums = [F.when(inside[name], (F.lit(sign) if name == "vast_members" else sign * F.col("weight")).cast(kind)).otherwise(F.lit(0).cast(kind)).alias(name)
                for name, kind in _EXACT.items()]
        return [F.col("concept"), F.col(day).alias("day"), *sums, (sign * act).alias("dn")]

    starts = state.select(*change("valid_from", 1))
    ends = state.filter(F.col("valid_to").isNotNull()).select(*change("valid_to", -1))
    return starts.unionByName(ends).groupBy("concept", "day").agg(*[F.sum(name).alias(name) for name in (*_EXACT, "dn")])


def _theme_day_totals(grid: DataFrame, state: DataFrame) -> DataFrame:
    """For each grid row ``(concept, tradedate, x)``: total weight and active members at x.

    Change rows and grid rows of a theme are merged and read with one running
    sum in date order (a change on day x counts for x). A theme holds at most one
    row per change day plus one per trading day, so the window stays bounded by
    the calendar however many members the theme has. Days whose x is null
    (before any event day) get null totals.
    """
    changes = _daily_deltas(state).select(
        "concept", F.col("day").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("date").alias("tradedate"), *_EXACT, "dn")
    days = grid.select("concept", F.col("x").alias("at"), F.lit(1).alias("kind"), "tradedate",
                       *[F.lit(0).cast(kind).alias(name) for name, kind in _EXACT.items()],
                       F.lit(0).cast("long").alias("dn"))
    upto = (Window.partitionBy("concept").orderBy(F.col("at").asc_nulls_first(), "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tiny, plain, huge = (F.sum(name).over(upto).cast("double") for name in ("tiny", "plain", "huge"))
    vast = F.when(F.sum("vast_members").over(upto) > 0, F.sum("vast").over(upto)).otherwise(F.lit(0.0))
    merged = changes.unionByName(days).select(
        "concept", "kind", "tradedate", "at",
        (tiny + plain + huge + vast).alias("total_weight"),
        F.sum("dn").over(upto).cast("long").alias("active_members"))
    known = F.col("at").isNotNull()
    return merged.filter(F.col("kind") == 1).select(
        "concept", "tradedate",
        F.when(known, F.col("total_weight")).alias("total_weight"),
        F.when(known, F.col("active_members")).alias("active_members"))


def theme_totals(concepts: DataFrame, state: DataFrame, eff: DataFrame) -> DataFrame:
    """``(concept, tradedate, total_weight, active_members)`` of every theme on every day of ``eff``."""
    return _theme_day_totals(_theme_days(concepts, eff), state)


def members_with_returns(state: DataFrame, daily: DataFrame, eff: DataFrame) -> DataFrame:
    """``(concept, wind_code, tradedate, weight, pct_chg)`` of every member with a weight and a return."""
    eff_b = calendar_broadcast(eff.filter(F.col("x").isNotNull()))
    rets = (daily.join(eff_b, "tradedate")
            .select("tradedate", "wind_code", "pct_chg", "x", bucket(F.col("x")).alias("bucket")))
    buckets = interval_buckets(state.filter(F.col("weight") != 0), eff)
    return (rets.join(buckets, ["wind_code", "bucket"])
            .filter(covers(F.col("x")))
            .select(*PAIR, "tradedate", "weight", "pct_chg"))


def concept_return(concepts: DataFrame, state: DataFrame, daily: DataFrame, eff: DataFrame,
                   more_than: int | None = None) -> DataFrame:
    """Weighted return of every theme on every day of ``eff`` (see the module notes).

    ``eff`` comes from :func:`effective_days`; it may hold a part of the calendar,
    and then only those days are computed. With ``more_than``, theme-days with
    that many active members or fewer are left out.
    """
    eff = calendar_broadcast(eff)
    grid = theme_totals(concepts, state, eff)
    if more_than is not None:
        grid = grid.filter(F.col("active_members") > more_than)
    nums = (members_with_returns(state, daily, eff).groupBy("concept", "tradedate")
            .agg(F.sum(F.col("weight") * F.col("pct_chg")).alias("num")))
    total = F.col("total_weight")
    value = (F.when(total.isNull() | (total == 0), F.lit(0.0))
             .otherwise(F.coalesce(F.col("num"), F.lit(0.0)) / total))
    return (grid.join(nums, ["concept", "tradedate"], "left")
            .select("concept", "tradedate", value.alias("weighted_return")))


def eligible_concepts(concepts: DataFrame, state: DataFrame, calendar: DataFrame, events_on: DataFrame,
                      threshold: int = 10, alignment: str = EVENT_DAY) -> DataFrame:
    """Theme-days with more than ``threshold`` active members at x(d), whatever their similarity."""
    eff = calendar_broadcast(effective_days(calendar, events_on, alignment))
    grid = theme_totals(concepts, state, eff)
    return (grid.filter(F.col("active_members") > threshold)
            .select("concept", "tradedate", F.col("active_members").cast("long")))


def index_level(returns_by_day: DataFrame, base: float = 100.0) -> DataFrame:
    """Compound each theme's daily returns, read as percent, into a level from ``base``.

    The first day's level already includes that day's return. The window is per
    theme and holds one row per trading day.
    """
    upto = (Window.partitionBy("concept").orderBy("tradedate")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    growth = F.lit(1.0) + F.col("weighted_return") / F.lit(100.0)
    return returns_by_day.select("concept", "tradedate",
                                 (F.lit(base) * F.product(growth).over(upto)).alias("level"))


def alignment_gap(event_day: DataFrame, asof: DataFrame, rel_tol: float = 1e-9, zero_tol: float = 1e-12) -> DataFrame:
    """Theme-days where the two alignments give different returns."""
    a, b = F.col("event_day"), F.col("asof")
    big = F.greatest(F.abs(a), F.abs(b))
    diff = F.abs(a - b)
    differs = F.when(big <= zero_tol, diff > rel_tol).otherwise(diff > rel_tol * big)
    return (event_day.select("concept", "tradedate", F.col("weighted_return").alias("event_day"))
            .join(asof.select("concept", "tradedate", F.col("weighted_return").alias("asof")),
                  ["concept", "tradedate"])
            .filter(differs))
