"""Similarity-weighted theme returns over a date range, and what is derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from thematic.execution import exact_names, fresh_dir, stored
from thematic.operators import index as ix
from thematic.operators.membership import distinct_concepts
from thematic.operators.reshape import pivot_labels, unpivot_wide, wide_matrix


@dataclass
class IndexInputs:
    """The shared inputs of every index job, derived once from the log and the returns."""

    concepts: DataFrame
    state: DataFrame
    daily: DataFrame
    calendar: DataFrame
    events_on: DataFrame

    @classmethod
    def of(cls, log: DataFrame, returns: DataFrame, start=None, end=None) -> "IndexInputs":
        """Event days come from the whole log, before any theme is filtered out.

        The calendar is the set of days of the daily returns, so both come from
        one scan and one aggregation of the returns.
        """
        daily = ix.daily_returns(returns, start, end)
        return cls(
            concepts=distinct_concepts(log),
            state=ix.index_weights(log),
            daily=daily,
            calendar=daily.select("tradedate").distinct(),
            events_on=ix.event_days(log),
        )

    def effective(self, alignment: str = ix.EVENT_DAY) -> DataFrame:
        return ix.effective_days(self.calendar, self.events_on, alignment)


def build_price_index(inputs: IndexInputs, alignment: str = ix.EVENT_DAY) -> DataFrame:
    """Weighted daily return of every theme on every trading day of the range."""
    return ix.concept_return(inputs.concepts, inputs.state, inputs.daily, inputs.effective(alignment))


def alignment_gap(inputs: IndexInputs) -> DataFrame:
    """Theme-days where the two alignments give different returns.

    Both agree on every day that uses its own membership, so only the other
    days are computed, from one stored copy of the weights.
    """
    days = inputs.effective(ix.EVENT_DAY).filter(~F.col("x").eqNullSafe(F.col("tradedate")))
    state = stored(inputs.state, "index-weights")
    daily = stored(inputs.daily.join(days.select("tradedate"), "tradedate", "left_semi"), "index-returns")
    event_day, asof = (ix.concept_return(inputs.concepts, state, daily, eff)
                       for eff in (days, days.withColumn("x", F.col("tradedate"))))
    return ix.alignment_gap(event_day, asof)


def aligned_weights(inputs: IndexInputs, alignment: str = ix.EVENT_DAY) -> DataFrame:
    """Every active pair's weight on every trading day (the index's largest intermediate)."""
    return ix.align_to_calendar(inputs.state, inputs.effective(alignment))


def eligible_price_index(inputs: IndexInputs, threshold: int = 10, alignment: str = ix.EVENT_DAY) -> DataFrame:
    """Index rows kept only on theme-days with more than ``threshold`` active members."""
    return ix.concept_return(inputs.concepts, inputs.state, inputs.daily, inputs.effective(alignment), threshold)


def index_slice(index: DataFrame, concept, start) -> DataFrame:
    """One theme's series from ``start`` on; ``concept`` is a name or a name-valued column."""
    name = concept if not isinstance(concept, str) else F.lit(concept)
    return (index.filter((F.col("concept") == name) & (F.col("tradedate") >= F.lit(str(start)).cast("date")))
            .select("tradedate", "weighted_return"))


def price_index_wide(index: DataFrame) -> DataFrame:
    """All theme series as one wide table: ``DATETIME`` and one column per theme name.

    The index is computed once and stored, then read for the names and for the
    cells. Names may differ only by case, so the table belongs to a session that
    tells them apart. Themes called ``DATETIME``, ``DATETIME_`` and so on get one
    more underscore, since the date column has that name.
    """
    path = fresh_dir(index.sparkSession, "price-index")
    index.write.parquet(path)
    long = (exact_names(index.sparkSession).read.schema(index.schema).parquet(path)
            .withColumn("concept", F.regexp_replace("concept", "^(DATETIME_*)$", "$1_")))
    return wide_matrix(long, "concept", "weighted_return", pivot_labels(long, "concept"))


def store_price_index_wide(index: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the wide table for downstream readers."""
    price_index_wide(index).write.mode(mode).parquet(path)


def read_price_index_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored wide index back as long ``(tradedate, concept, weighted_return)`` rows."""
    return (unpivot_wide(exact_names(spark).read.parquet(path))
            .withColumn("concept", F.regexp_replace("concept", "^(DATETIME_*)_$", "$1")))
