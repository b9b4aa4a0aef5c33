"""Keeping all of the library's tables in one place and bringing them up to date together.

Each table remembers what it was made from (see :mod:`thematic.streaming.upkeep`).
A refresh compares that with what has landed and recomputes only what can have
changed:

* the status log, for the themes with new responses or catalogue entries;
* the heat table, for the themes with new heat, or for all when the range moves;
* the month-end maps and the theme returns, from the month of the earliest change on.

The result is the same as building everything anew, however the input was split over the runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from thematic import schemas
from thematic.execution import stored
from thematic.functions import in_range
from thematic.operators import heat as ht, index as ix
from thematic.plans import hot_index as hot, maps
from thematic.plans.price_index import IndexInputs
from thematic.plans.status_log import IncrementalStatusLog
from thematic.sources import vendor
from thematic.streaming import upkeep

_MONTH = "month"


def _month_checksums(rows: DataFrame, day: str, source: str, columns: list[str]) -> DataFrame:
    """``(source, month, content)``: one row per month that has rows."""
    return (rows.groupBy(F.trunc(day, "month").alias(_MONTH)).agg(upkeep.checksum(*columns).alias("content"))
            .select(F.lit(source).alias("source"), _MONTH, "content"))


def _changed_months(now: DataFrame, path: str) -> dict[str, set[dt.date]]:
    """The changed months of each source. There are at most a few rows per calendar month."""
    found: dict[str, set[dt.date]] = {}
    for row in upkeep.differences(now, path).select("source", _MONTH).distinct().collect():
        found.setdefault(row["source"], set()).add(row[_MONTH])
    return found


class HeatTable:
    """The heat job of every catalogue theme, kept up to date.

    Heat payloads are parsed once: the clean daily rows of each theme id are kept, and
    the filled index and the signals are made from them.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def read(self) -> DataFrame:
        return (upkeep.read_parts(self.spark, f"{self.path}/signals", schemas.HOT_INDEX, "tradedate")
                .select(*schemas.HOT_INDEX_COLUMNS))

    def refresh(self, responses: DataFrame, start=None, end=None) -> bool:
        """Take in the landed ``responses``; whether the table changed."""
        heat = responses.filter(F.col("endpoint") == "heat")
        landed = stored(heat.select("concept_id", "response_id").distinct().groupBy("concept_id")
                        .agg(upkeep.checksum("response_id").alias("responses")), "heat-inputs")
        ids = stored(upkeep.differences(landed, f"{self.path}/heat_inputs").select("concept_id").distinct(), "heat-changes")
        days = f"{self.path}/days"
        if not ids.isEmpty():
            fresh = heat.join(ids.toDF("changed_id"), F.col("concept_id").eqNullSafe(F.col("changed_id")), "left_semi")
            upkeep.replace_keys(ht.clean_heat(vendor.heat_scan(fresh)), ids, schemas.CLEAN_HEAT, "concept_id", "tradedate",
                                self.buckets, days)
            landed.write.mode("overwrite").parquet(f"{self.path}/heat_inputs")

        names = hot.named_ids(vendor.catalog_scan(responses), hot.all_theme_names(responses))
        now = stored(names.join(landed, "concept_id").select("concept", "concept_id", "responses", F.lit(f"{start}~{end}").alias("range")),
                     "signal-inputs")
        changed = stored(upkeep.differences(now, f"{self.path}/signal_inputs").select("concept").distinct(), "signal-changes")
        if changed.isEmpty():
            return False
        themes = now.join(changed, "concept", "left_semi").select("concept", "concept_id")
        heat = upkeep.read_parts(self.spark, days, schemas.CLEAN_HEAT, "tradedate").drop(upkeep.BUCKET)
        upkeep.replace_keys(hot.heat_signals(heat, themes, start, end), changed, schemas.HOT_INDEX, "concept", "tradedate",
                            self.buckets, f"{self.path}/signals")
        now.write.mode("overwrite").parquet(f"{self.path}/signal_inputs")
        return True


class MonthEndMaps:
    """Both membership maps at every month end of a range, kept up to date.

    An event changes no map before its own date, so maps are rewritten from the
    earliest month with a changed event on.
    """

    TABLES = {"concept": "theme_stocks", "stock": "stock_themes"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        """The rows of both tables, told apart by ``kind``."""
        both = [upkeep.read_parts(self.spark, f"{self.path}/{table}", schemas.MONTH_END_MAP, "map_key", _MONTH, T.DateType())
                for table in self.TABLES.values()]
        return both[0].unionByName(both[1]).select(*schemas.MONTH_END_MAP.fieldNames())

    def refresh(self, log: DataFrame, start, end) -> bool:
        """Bring the maps in line with ``log`` for the month ends of ``start`` to ``end``; whether they changed."""
        events = log.filter(F.col("tradedate").isNotNull() & F.col("concept").isNotNull())
        ends = maps.month_end_dates(self.spark, start, end)
        now = stored(_month_checksums(events, "tradedate", "events", ["concept", "wind_code", "tradedate", "status", "seq"])
                     .unionByName(_month_checksums(ends, "month_end", "month ends", ["month_end"])), "map-inputs")
        changed = _changed_months(now, f"{self.path}/map_inputs")
        if not changed:
            return False
        touched = changed.get("month ends", set())
        if "events" in changed:
            first = min(changed["events"])
            touched |= {row[_MONTH] for row in now.filter("source = 'month ends'").collect() if row[_MONTH] >= first}
        rows = stored(maps.monthly_maps(log, start, end).withColumn(_MONTH, F.trunc("record_date", "month"))
                      .filter(F.col(_MONTH).isin(sorted(touched))), "month-end-maps")
        for kind, table in self.TABLES.items():
            upkeep.overwrite_parts(rows.filter(F.col("kind") == kind), schemas.MONTH_END_MAP, _MONTH, "date",
                                   sorted(touched), f"{self.path}/{table}")
        now.write.mode("overwrite").parquet(f"{self.path}/map_inputs")
        return True


class ThemeReturns:
    """The weighted daily return of every theme, kept up to date, by month.

    A changed return or event moves no theme's return before its month, so all themes are
    recomputed from the earliest changed month on. Earlier months change only in which themes they
    list: a theme that is new to the log has no member there, and so a return of 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self) -> DataFrame:
        return upkeep.read_parts(self.spark, f"{self.path}/theme_returns", schemas.THEME_RETURNS, "tradedate", _MONTH, T.DateType())

    def read(self) -> DataFrame:
        return self._stored().select(*schemas.THEME_RETURNS.fieldNames())

    def refresh(self, log: DataFrame, returns: DataFrame, start=None, end=None) -> bool:
        """Bring the returns in line with ``log`` and the stock ``returns`` from ``start`` to ``end``; whether they changed."""
        rows = returns.filter(in_range("DATETIME", start, end))
        dated = log.filter(F.col("tradedate").isNotNull() & F.col("wind_code").isNotNull())
        inputs = IndexInputs.of(log, returns, start, end)
        concepts = stored(inputs.concepts, "themes")
        listed = concepts.agg(upkeep.checksum("concept").alias("content")).select(
            F.lit("themes").alias("source"), F.lit(None).cast("date").alias(_MONTH), "content")
        now = stored(_month_checksums(rows, "DATETIME", "returns", ["DATETIME", "wind_code", "PCT_CHG"])
                     .unionByName(_month_checksums(dated, "tradedate", "events",
                                                   ["concept", "wind_code", "tradedate", "status", "similarity"]))
                     .unionByName(listed), "return-inputs")
        changed = _changed_months(now, f"{self.path}/return_inputs")
        if not changed:
            return False
        since = min((month for months in changed.values() for month in months if month), default=dt.date.max)
        recent = inputs.effective().filter(F.col("tradedate") >= F.lit(since))
        made = ix.concept_return(concepts, inputs.state, inputs.daily.filter(F.col("tradedate") >= F.lit(since)), recent)
        made = made.withColumn(_MONTH, F.trunc("tradedate", "month"))
        months = {row[_MONTH] for row in now.filter("source = 'returns'").collect()} | changed.get("returns", set())
        touched = {month for month in months if month >= since}
        if "themes" in changed:
            before = self._stored().filter(F.col(_MONTH) < F.lit(since))
            days = inputs.calendar.filter(F.col("tradedate") < F.lit(since))
            # The calendar is one small array; themes by trading days is the size of the result itself.
            grid = (concepts.select("concept", F.explode(days.select(F.collect_list("tradedate")).scalar()).alias("tradedate"))
                    .withColumn(_MONTH, F.trunc("tradedate", "month")))
            made = made.unionByName(grid.join(before, ["concept", "tradedate", _MONTH], "left")
                                    .select("concept", "tradedate", F.coalesce("weighted_return", F.lit(0.0)).alias("weighted_return"), _MONTH))
            touched = months
        upkeep.overwrite_parts(stored(made, "theme-returns"), schemas.THEME_RETURNS, _MONTH, "date", sorted(touched),
                               f"{self.path}/theme_returns")
        now.write.mode("overwrite").parquet(f"{self.path}/return_inputs")
        return True


class ThemeTables:
    """The status log, the month-end maps, the theme returns and the heat table under one folder.

    ``refresh`` takes everything that has landed and works out what is new. Late
    pages, themes that fail after all, and corrected returns revise what earlier runs
    stored. Running it again on the same input writes nothing.
    """

    def __init__(self, spark: SparkSession, location: str, run_time):
        base = location.rstrip("/")
        self.log = IncrementalStatusLog(spark, f"{base}/status_log", f"{base}/status_log_state", run_time)
        self.maps = MonthEndMaps(spark, f"{base}/maps")
        self.returns = ThemeReturns(spark, f"{base}/returns")
        self.heat = HeatTable(spark, f"{base}/heat")

    def refresh(self, responses: DataFrame, returns: DataFrame, start, end) -> list[str]:
        """Bring all tables up to date for ``start`` to ``end``; the names of those that changed."""
        changed = {"status_log": self.log.refresh(responses)}
        log = self.log.read()
        changed["maps"] = self.maps.refresh(log, start, end)
        changed["returns"] = self.returns.refresh(log, returns, start, end)
        changed["heat"] = self.heat.refresh(responses, start, end)
        return [name for name, is_new in changed.items() if is_new]

    def returns_and_heat(self) -> DataFrame:
        """Both daily tables side by side, one row per theme and day in either."""
        return (self.returns.read().join(self.heat.read(), ["concept", "tradedate"], "full")
                .select("concept", "tradedate", "weighted_return", "concept_index", "hot_index", "signal"))
