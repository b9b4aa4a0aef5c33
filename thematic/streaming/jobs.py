"""Streaming upkeep of the status log, the heat index, the price index and the news table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from thematic import schemas
from thematic.execution import stored
from thematic.functions import bucket_of
from thematic.operators import index as ix, news as nw
from thematic.operators.membership import distinct_concepts
from thematic.plans.refresh import HeatTable
from thematic.plans.status_log import IncrementalStatusLog
from thematic.streaming import runner, upkeep
_DAYS = T.StructType([T.StructField("tradedate", T.DateType()), T.StructField("batch", T.LongType())])


def stream_status_log(source: DataFrame, log: IncrementalStatusLog, checkpoint: str) -> None:
    """Fold a stream of landed responses into an incrementally kept status log, until caught up."""
    runner.run_until_caught_up(source, log.apply, checkpoint)


class IncrementalHotIndex:
    """The heat job for every catalogue theme, kept current as heat and catalogue responses land.

    A late response for an earlier period, or a successful retry, revises its
    theme's filled index and the signals after it.
    """

    def __init__(self, spark: SparkSession, table_path: str, state_path: str, buckets: int = 16):
        self.spark, self.table = spark, HeatTable(spark, table_path, buckets)
        self.landed_path = f"{state_path.rstrip('/')}/landed"

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upkeep.land(batch.filter(F.col("endpoint").isin("heat", "concept_all")), schemas.RESPONSES.fieldNames(),
                    self.landed_path, batch_id)
        self.table.refresh(self.spark.read.schema(schemas.RESPONSES).parquet(self.landed_path))


class IncrementalPriceIndex:
    """Every theme's weighted daily return, kept current as daily return rows land.

    Membership events are held fixed. A batch lands its rows, then recomputes
    the months of the days it touches; when it brings new trading days, the
    months from the first new day on are recomputed too, because a new day can
    move the event-day alignment of the days after it. The output is
    partitioned by month, and every recomputed month is overwritten whole.
    """

    def __init__(self, spark: SparkSession, log: DataFrame, table_path: str, state_path: str):
        self.spark, self.log, self.table_path = spark, log, table_path
        self.landed_path = f"{state_path.rstrip('/')}/landed"
        self.days_path = f"{state_path.rstrip('/')}/trading_days"

    def read(self) -> DataFrame:
        return (upkeep.read_parts(self.spark, self.table_path, schemas.THEME_RETURNS, "tradedate", "month", T.DateType())
                .select(*schemas.THEME_RETURNS.fieldNames()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        month = F.trunc("DATETIME", "month")
        # By month first, so that a later batch reads only the months that it touches.
        (batch.select(*schemas.RETURNS.fieldNames(), month.alias("month"), F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch").parquet(self.landed_path))
        upkeep.land(ix.trading_calendar(batch), ["tradedate"], self.days_path, batch_id)
        days = stored(upkeep.read_if_stored(self.spark, self.days_path, _DAYS).groupBy("tradedate").agg(F.min("batch").alias("first_batch")),
                      "trading-days")
        touched = batch.select(month.alias("month")).distinct()
        first_new = days.filter(F.col("first_batch") == batch_id).select(F.min("tradedate")).first()[0]
        if first_new is not None:
            later = days.filter(F.col("tradedate") >= F.lit(first_new))
            touched = touched.union(later.select(F.trunc("tradedate", "month"))).distinct()
        months = sorted(r[0] for r in touched.collect() if r[0] is not None)
        if not months:
            return
        # The calendar is needed whole, to align the days; returns only of the touched months.
        eff = ix.effective_days(days.select("tradedate"), ix.event_days(self.log))
        landed = upkeep.read_if_stored(self.spark, self.landed_path,
                                       T.StructType(schemas.RETURNS.fields + [T.StructField("month", T.DateType())]))
        index = ix.concept_return(distinct_concepts(self.log), ix.index_weights(self.log),
                                  ix.daily_returns(landed.filter(F.col("month").isin(months))),
                                  eff.filter(F.trunc("tradedate", "month").isin(months)))
        upkeep.overwrite_parts(index.withColumn("month", F.trunc("tradedate", "month")), schemas.THEME_RETURNS, "month", "date",
                               months, self.table_path)


class NewsDedupStream:
    """News landed as a stream, each item and theme kept once as its first-arriving copy.

    Within a batch the earliest-fetched copy of a key is taken; keys already
    stored are dropped by an anti join against the output's key columns in the
    touched hash buckets. A replayed batch finds its own rows and adds nothing.
    """

    def __init__(self, spark: SparkSession, table_path: str, buckets: int = 256):
        self.spark, self.table_path, self.buckets = spark, table_path, buckets

    def _stored(self) -> DataFrame:
        return upkeep.read_if_stored(self.spark, self.table_path,
                                     T.StructType(schemas.NEWS.fields + [T.StructField(upkeep.BUCKET, T.IntegerType())]))

    def read(self) -> DataFrame:
        return self._stored().select(*schemas.NEWS_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        firsts = nw.news_dedup(batch).withColumn(
            upkeep.BUCKET, bucket_of(F.col("news_id"), F.col("concept_id"), buckets=self.buckets))
        touched = [r[0] for r in batch.select(bucket_of(F.col("news_id"), F.col("concept_id"), buckets=self.buckets)).distinct().collect()]
        if not touched:
            return
        # Only the two key columns of the touched buckets are read.
        seen = self._stored().filter(F.col(upkeep.BUCKET).isin(touched)).select(*nw.NEWS_KEY, upkeep.BUCKET)
        fresh = firsts.join(seen, [*nw.NEWS_KEY, upkeep.BUCKET], "left_anti")
        fresh.hint("rebalance", upkeep.BUCKET).write.mode("append").partitionBy(upkeep.BUCKET).parquet(self.table_path)


def price_index_events(log: DataFrame, state_path: str) -> DataFrame:
    """Write the fixed membership log once under the stream's state folder and read it back."""
    spark = log.sparkSession
    path = f"{state_path.rstrip('/')}/log"
    log.write.mode("ignore").parquet(path)
    return spark.read.schema(schemas.STATUS_LOG).parquet(path)
