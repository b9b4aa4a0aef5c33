"""Point-in-time membership maps: one date, or every month end of a range.

Theme rows use the set-difference rule and stock rows the latest-event rule;
the two maps may disagree and neither is corrected to the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from thematic.functions import as_date, month_ends, wall_clock
from thematic.operators.membership import PAIR, concept_stocks, events_as_of, stock_concepts
from thematic.schemas import ADDED, MAP_COLUMNS, REMOVED


def build_maps(log: DataFrame, record_date, run_time) -> DataFrame:
    """Both maps for ``record_date``, told apart by ``kind``, stamped with the date and run time."""
    events = events_as_of(log, record_date)
    themes = concept_stocks(events).select(
        F.lit("concept").alias("kind"), F.col("concept").alias("map_key"),
        F.col("stocks").alias("members"), "count")
    stocks = stock_concepts(events).select(
        F.lit("stock").alias("kind"), F.col("wind_code").alias("map_key"),
        F.col("concepts").alias("members"), "count")
    return (themes.unionByName(stocks)
            .withColumn("record_date", as_date(record_date))
            .withColumn("updatetime", wall_clock(run_time))
            .select(*MAP_COLUMNS))


def month_end_dates(spark: SparkSession, start, end) -> DataFrame:
    """``month_end`` rows for one range, by the month-end cursor rule."""
    return (spark.range(1)
            .select(F.explode(month_ends(as_date(start), as_date(end))).alias("month_end")))


def theme_month_ends(log: DataFrame) -> DataFrame:
    """Per theme, the month ends from its earliest to its latest dated event."""
    spans = (log.filter(F.col("tradedate").isNotNull() & F.col("concept").isNotNull())
             .groupBy("concept").agg(F.min("tradedate").alias("start"), F.max("tradedate").alias("end")))
    return spans.select("concept", F.explode(month_ends(F.col("start"), F.col("end"))).alias("month_end"))


def _months_between(lo, hi, first_end: dt.date, last_end: dt.date):
    """Month ends M of the snapshot range with ``lo <= M < hi`` (``hi`` null: no upper bound)."""
    first, last = F.lit(first_end), F.lit(last_end)
    start = F.greatest(F.last_day(lo), first)
    stop = F.when(hi.isNull(), last).otherwise(F.least(last, F.date_sub(hi, 1)))
    months = F.sequence(F.trunc(start, "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(start <= stop, F.filter(F.transform(months, F.last_day),
                                          lambda m: (m >= lo) & (m <= stop)))


def _pair_firsts(dated: DataFrame) -> DataFrame:
    """Per pair: the dates of its first add, first removal and first event."""
    return (dated.groupBy(*PAIR)
            .agg(F.min(F.when(F.col("status") == ADDED, F.col("tradedate"))).alias("first_add"),
                 F.min(F.when(F.col("status") == REMOVED, F.col("tradedate"))).alias("first_remove"),
                 F.min("tradedate").alias("first_event")))


def _member_months(pair_firsts: DataFrame, first_end: dt.date, last_end: dt.date) -> DataFrame:
    return (pair_firsts.filter(F.col("wind_code").isNotNull() & F.col("first_add").isNotNull())
            .select(*PAIR, F.explode(_months_between(F.col("first_add"), F.col("first_remove"), first_end, last_end))
                    .alias("record_date")))


def member_months(log: DataFrame, first_end: dt.date, last_end: dt.date) -> DataFrame:
    """``(concept, wind_code, record_date)``: every theme's members by set difference at the month ends of a range."""
    return _member_months(_pair_firsts(log.filter(F.col("tradedate").isNotNull() & F.col("concept").isNotNull())), first_end, last_end)


def monthly_maps(log: DataFrame, start, end) -> DataFrame:
    """Both maps at every month end of ``start``..``end`` (the last may fall after ``end``).

    Instead of re-reading the log once per month, each pair is reduced to the
    spans in which it is a member, and each span is expanded to the month ends
    it covers: set-difference membership runs from the first add to the first
    removal; latest-event membership holds from an add day to the pair's next
    event day. A theme appears from the month end after its first event, with
    '' and 0 when it has no members.
    """
    first_end, last_end = month_end_dates(log.sparkSession, start, end).agg(F.min("month_end"), F.max("month_end")).first()
    if first_end is None:
        return log.sparkSession.createDataFrame([], "kind string, map_key string, members string, count int, record_date date")
    dated = log.filter(F.col("tradedate").isNotNull() & F.col("concept").isNotNull())

    pair_first = _pair_firsts(dated)
    members = _member_months(pair_first, first_end, last_end)
    present = (pair_first.groupBy("concept").agg(F.min("first_event").alias("first_event"))
               .select("concept", F.explode(_months_between(F.col("first_event"), F.lit(None).cast("date"),
                                                            first_end, last_end)).alias("record_date")))
    theme_rows = (present.join(members, ["concept", "record_date"], "left")
                  .groupBy("concept", "record_date")
                  .agg(F.array_sort(F.collect_list("wind_code")).alias("m"))
                  .select(F.lit("concept").alias("kind"), F.col("concept").alias("map_key"),
                          F.array_join("m", ",").alias("members"), F.size("m").cast("int").alias("count"),
                          "record_date"))

    day_status = (dated.filter(F.col("wind_code").isNotNull())
                  .groupBy(*PAIR, "tradedate")
                  .agg(F.max_by("status", "seq").alias("status")))
    nxt = F.lead("tradedate").over(Window.partitionBy(*PAIR).orderBy("tradedate"))
    spans = day_status.select(*PAIR, "tradedate", "status", nxt.alias("next_day")).filter(F.col("status") == ADDED)
    held = spans.select("concept", "wind_code",
                        F.explode(_months_between(F.col("tradedate"), F.col("next_day"), first_end, last_end))
                        .alias("record_date"))
    stock_rows = (held.groupBy("wind_code", "record_date")
                  .agg(F.array_sort(F.collect_list("concept")).alias("m"))
                  .select(F.lit("stock").alias("kind"), F.col("wind_code").alias("map_key"),
                          F.array_join("m", ",").alias("members"), F.size("m").cast("int").alias("count"),
                          "record_date"))
    return theme_rows.unionByName(stock_rows)
