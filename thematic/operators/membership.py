"""Point-in-time membership from the event log.

Three membership rules exist and they disagree on purpose; each has its own
operator and none is corrected to another:

* set difference (theme map): stocks ever added minus stocks ever removed;
* latest event (stock map): the pair's most recent event is an add;
* net count (index weights): adds minus removes so far is above zero.

Every operator reduces events to one row per theme-stock pair first (a
shuffle by pair with map-side partial aggregation), so a broad theme is spread
over many tasks; only the final per-theme or per-stock lists are gathered, and
those are bounded by the number of stocks or themes, not by the number of
events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from thematic.functions import as_date
from thematic.schemas import ADDED, REMOVED

PAIR = ["concept", "wind_code"]


def _is(status: str) -> Column:
    return F.coalesce(F.col("status") == F.lit(status), F.lit(False))


def _sign() -> Column:
    return F.when(_is(ADDED), F.lit(1)).when(_is(REMOVED), F.lit(-1)).otherwise(F.lit(0))


def events_as_of(log: DataFrame, as_of, concept: str | None = None, status: str | None = None) -> DataFrame:
    """Events dated on or before ``as_of``, optionally of one theme and one status.

    Rows stay unchanged and repeated events are kept; null dates never qualify.
    """
    rows = log.filter(F.col("tradedate") <= as_date(as_of))
    if concept is not None:
        rows = rows.filter(F.col("concept") == F.lit(concept))
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    return rows


def distinct_concepts(log: DataFrame) -> DataFrame:
    """The distinct non-null themes of the log."""
    return log.filter(F.col("concept").isNotNull()).select("concept").distinct()


def pair_flags(events: DataFrame) -> DataFrame:
    """Per theme-stock pair with a code: was it ever added, ever removed, its net count and latest event."""
    return (events.filter(F.col("wind_code").isNotNull())
            .groupBy(*PAIR)
            .agg(F.bool_or(_is(ADDED)).alias("ever_added"),
                 F.bool_or(_is(REMOVED)).alias("ever_removed"),
                 F.sum(_sign()).alias("net"),
                 F.max_by(F.struct("tradedate", "status", "similarity", "seq"),
                          F.struct("tradedate", "seq")).alias("latest")))


def members_except(events: DataFrame) -> DataFrame:
    """Distinct pairs ever added and never removed (the set-difference rule)."""
    return (pair_flags(events)
            .filter(F.col("ever_added") & ~F.col("ever_removed"))
            .select(*PAIR))


def concept_stocks(events: DataFrame) -> DataFrame:
    """Each theme's members by the set-difference rule.

    One row per theme with any event in ``events``; ``stocks`` joins the member
    codes in code-point order ('' when none) and ``count`` is their number. A
    stock re-added after a removal stays out.
    """
    flags = (events.groupBy(*PAIR)
             .agg(F.bool_or(_is(ADDED)).alias("ever_added"),
                  F.bool_or(_is(REMOVED)).alias("ever_removed")))
    member = F.when(F.col("wind_code").isNotNull() & F.col("ever_added") & ~F.col("ever_removed"),
                    F.col("wind_code"))
    return (flags.filter(F.col("concept").isNotNull())
            .groupBy("concept")
            .agg(F.array_sort(F.collect_list(member)).alias("members"))
            .select("concept", F.array_join("members", ",").alias("stocks"),
                    F.size("members").cast("int").alias("count")))


def latest_status(events: DataFrame) -> DataFrame:
    """The latest event of each pair with a code; same-day ties go to the greater ``seq``."""
    return (pair_flags(events)
            .select(*PAIR, "latest.tradedate", "latest.status", "latest.similarity", "latest.seq"))


def stock_concepts(events: DataFrame) -> DataFrame:
    """Each stock's themes by the latest-event rule.

    Pairs whose latest event is an add are kept; ``concepts`` joins the kept
    themes in code-point order and ``count`` is their number. Stocks with no kept
    theme are absent.
    """
    latest = (events.filter(F.col("wind_code").isNotNull() & F.col("concept").isNotNull())
              .groupBy(*PAIR)
              .agg(F.max_by("status", F.struct("tradedate", "seq")).alias("status")))
    return (latest.filter(_is(ADDED))
            .groupBy("wind_code")
            .agg(F.array_sort(F.collect_list("concept")).alias("themes"))
            .select("wind_code", F.array_join("themes", ",").alias("concepts"),
                    F.size("themes").cast("int").alias("count")))


def rule_disagreement(events: DataFrame) -> DataFrame:
    """Pairs whose three membership rules do not all agree."""
    flags = pair_flags(events).select(
        *PAIR,
        (F.col("ever_added") & ~F.col("ever_removed")).alias("in_set"),
        F.coalesce(F.col("latest.status") == F.lit(ADDED), F.lit(False)).alias("in_latest"),
        (F.col("net") > 0).alias("in_net"))
    return flags.filter(~((F.col("in_set") == F.col("in_latest")) & (F.col("in_latest") == F.col("in_net"))))


def membership_changes(log: DataFrame, first_date, second_date) -> DataFrame:
    """Stocks that joined or left each theme between two dates, by the set-difference rule.

    Both snapshots come from one pass over the events up to the later date.
    """
    d1, d2 = as_date(first_date), as_date(second_date)
    rows = log.filter(F.col("tradedate") <= d2)
    early = F.col("tradedate") <= d1
    flags = (rows.filter(F.col("wind_code").isNotNull())
             .groupBy(*PAIR)
             .agg(F.bool_or(_is(ADDED) & early).alias("a1"), F.bool_or(_is(REMOVED) & early).alias("r1"),
                  F.bool_or(_is(ADDED)).alias("a2"), F.bool_or(_is(REMOVED)).alias("r2")))
    in1 = F.col("a1") & ~F.col("r1")
    in2 = F.col("a2") & ~F.col("r2")
    return (flags.filter(in1 != in2)
            .select(*PAIR, F.when(in2, F.lit("joined")).otherwise(F.lit("left")).alias("change")))


def daily_pair_changes(log: DataFrame) -> DataFrame:
    """Per pair and event day: net change (adds minus removes) and mean similarity of the day's events.

    Repeated events of one pair and day collapse map-side before the shuffle, so
    even a pair repeated in a third of all rows reaches its task as a few partials.
    """
    return (log.filter(F.col("tradedate").isNotNull() & F.col("wind_code").isNotNull())
            .groupBy(*PAIR, "tradedate")
            .agg(F.sum(_sign()).cast("int").alias("net"),
                 F.avg("similarity").alias("similarity")))


def similarity_state(changes: DataFrame) -> DataFrame:
    """Validity intervals of each pair's index weight, one per pair event day.

    ``running_net`` sums the pair's net changes so far and ``active`` is
    ``running_net > 0``; ``weight`` is that day's mean similarity when active,
    else 0. It holds from ``valid_from`` up to ``valid_to`` (the pair's next event
    day, exclusive; null for the last). The window is per pair, so a broad theme
    never lands in one task.
    """
    pair = Window.partitionBy(*PAIR).orderBy("tradedate")
    upto = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("net").over(upto).cast("long")
    return (changes
            .select(*PAIR, "tradedate", "similarity", running.alias("running_net"),
                    F.lead("tradedate").over(pair).alias("valid_to"))
            .select(*PAIR, F.col("tradedate").alias("valid_from"), "valid_to",
                    "running_net", (F.col("running_net") > 0).alias("active"),
                    F.when(F.col("running_net") > 0, F.col("similarity")).otherwise(F.lit(0.0)).alias("weight")))


def running_membership(changes: DataFrame) -> DataFrame:
    """Per pair and event day: the running net count and whether the pair is active."""
    return similarity_state(changes).select(
        *PAIR, F.col("valid_from").alias("tradedate"), "running_net", "active")


def theme_turnover(log: DataFrame) -> DataFrame:
    """Per theme and calendar month: stocks that joined and left by the set-difference rule.

    Membership at a month end M is ``first add <= M < first removal``, so a pair
    joins in the month of its first add (unless removed that same month) and
    leaves in the month of its first removal (if it had joined in an earlier
    month). One pass over pairs, no per-month snapshots.
    """
    firsts = (log.filter(F.col("tradedate").isNotNull() & F.col("wind_code").isNotNull()
                         & F.col("concept").isNotNull())
              .groupBy(*PAIR)
              .agg(F.min(F.when(_is(ADDED), F.col("tradedate"))).alias("first_add"),
                   F.min(F.when(_is(REMOVED), F.col("tradedate"))).alias("first_remove")))
    add_m, rem_m = F.trunc("first_add", "month"), F.trunc("first_remove", "month")
    joins = firsts.filter(F.col("first_add").isNotNull() & (F.col("first_remove").isNull() | (rem_m > add_m))) \
        .select("concept", add_m.alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("left"))
    leaves = firsts.filter(F.col("first_add").isNotNull() & F.col("first_remove").isNotNull() & (rem_m > add_m)) \
        .select("concept", rem_m.alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("left"))
    return (joins.unionByName(leaves).groupBy("concept", "month")
            .agg(F.sum("joined").cast("long").alias("joined"), F.sum("left").cast("long").alias("left")))


def theme_overlap(members: DataFrame) -> DataFrame:
    """Pairs of themes with a stock in common: member counts, shared stocks and Jaccard similarity.

    ``members`` holds distinct ``(concept, wind_code)`` pairs; null themes are left out. Stocks in exactly the same themes
    count as one holding with a weight. Themes then meet on their holdings only, so themes without a
    common stock are never compared, and a widely held stock's rows can be split by adaptive execution.
    """
    named = members.filter(F.col("concept").isNotNull())
    holdings = (named.groupBy("wind_code").agg(F.array_sort(F.collect_list("concept")).alias("themes"))
                .groupBy("themes").agg(F.min("wind_code").alias("holding"), F.count("*").alias("stocks")))
    held = holdings.select("holding", "stocks", F.explode("themes").alias("concept_a"))
    other = held.select("holding", F.col("concept_a").alias("concept_b"))
    shared = (held.join(other, "holding").filter(F.col("concept_a") < F.col("concept_b"))
              .groupBy("concept_a", "concept_b").agg(F.sum("stocks").alias("shared")))
    sizes = named.groupBy("concept").agg(F.count("*").alias("n"))
    return (shared.join(sizes.toDF("concept_a", "members_a"), "concept_a").join(sizes.toDF("concept_b", "members_b"), "concept_b")
            .select("concept_a", "concept_b", "members_a", "members_b", "shared",
                    (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("jaccard")))
