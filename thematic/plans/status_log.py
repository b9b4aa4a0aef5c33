"""The membership event log: one-shot build, safe replacement and incremental upkeep.

``build_status_log`` turns landed catalogue and symbols responses into the log
in one plan. Two ways keep a stored log current without doubling history:

* :func:`replace_status_log` writes a complete new version and then repoints a
  catalogue table at it in one metadata step, so readers see the old log or
  the new one, never a mix;
* :class:`IncrementalStatusLog` compares the landed responses with those that it
  has seen and replaces the rows of the themes that changed, in a job that runs
  now and then or for every micro-batch of a stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from thematic import schemas
from thematic.execution import stored
from thematic.operators.catalog import theme_entries
from thematic.operators.ingest import concept_quarantine, status_log, status_log_from
from thematic.sources import sinks, vendor
from thematic.streaming import runner, upkeep

ORDER = T.StructType([T.StructField("response_id", T.LongType())])


def build_status_log(responses: DataFrame, run_time) -> DataFrame:
    """The log for every catalogue theme; failed themes are rejected whole (see ``concept_quarantine``)."""
    return status_log(responses, run_time)


def replace_status_log(spark: SparkSession, log: DataFrame, table: str, root: str) -> str:
    """Replace the stored log behind catalogue table ``table`` with ``log``.

    The new version is written completely under ``root`` first; only then is the
    table pointed at it, in one catalogue operation. A failed write leaves the
    table untouched, and a rerun with the same inputs yields the same rows.
    Earlier versions stay on disk for the operator to expire. Returns the new
    version's path.
    """
    target = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    sinks.write_status_log(log, target, mode="errorifexists")
    name = ".".join(f"`{p}`" for p in table.split("."))
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=target, source="parquet", schema=schemas.STATUS_LOG)
    return target


class IncrementalStatusLog:
    """A status log kept equal to ``build_status_log`` over every response seen so far.

    ``table_path`` holds the log, in hash buckets of the theme name; size ``buckets`` so
    that one holds about 100 MB. ``state_path`` holds the rejected themes with their
    reasons and, for every catalogue entry, a checksum of its responses. Only themes whose
    entry or checksum changed have their payloads parsed and their rows replaced.
    """

    def __init__(self, spark: SparkSession, table_path: str, state_path: str, run_time, buckets: int = 64):
        self.spark = spark
        self.table_path = table_path
        self.state_path = state_path.rstrip("/")
        self.run_time = run_time
        self.buckets = buckets

    def read(self) -> DataFrame:
        """The current log."""
        return (upkeep.read_parts(self.spark, self.table_path, schemas.STATUS_LOG, "seq")
                .select(*schemas.STATUS_LOG.fieldNames()))

    def rejected(self) -> DataFrame:
        """The themes that are left out at present, with the reason."""
        return (upkeep.read_parts(self.spark, f"{self.state_path}/rejected", schemas.REJECTED, "reason")
                .select(*schemas.REJECTED.fieldNames()))

    def refresh(self, responses: DataFrame) -> bool:
        """Bring the log in line with all ``responses`` landed so far; whether anything had changed."""
        symbols = responses.filter(F.col("endpoint") == "symbols")
        entries = stored(theme_entries(vendor.catalog_scan(responses)), "catalogue-entries")
        landed = (symbols.select("concept_id", "response_id").distinct()
                  .groupBy("concept_id").agg(upkeep.checksum("response_id").alias("responses")))
        now = stored(landed.join(entries.withColumn("listed", F.lit(True)), F.col("concept_id").eqNullSafe(F.col("id")), "full")
                     .select(F.coalesce("concept_id", "id").alias("concept_id"), "name", "listed", "responses"), "theme-inputs")
        changed = stored(upkeep.differences(now, f"{self.state_path}/inputs"), "theme-changes")
        if changed.isEmpty():
            return False
        names = changed.filter("listed").select("name").distinct()
        ids = changed.select("concept_id").distinct()
        # A name's rows are numbered together, so all ids of a changed name are read.
        wanted = entries.join(names.toDF("changed_name"), F.col("name").eqNullSafe(F.col("changed_name")), "left_semi")
        read = ids.unionByName(wanted.select(F.col("id").alias("concept_id"))).distinct().toDF("changed_id")
        payloads = stored(vendor.symbol_payloads(
            symbols.join(read, F.col("concept_id").eqNullSafe(F.col("changed_id")), "left_semi")), "symbol_payloads")
        upkeep.replace_keys(status_log_from(payloads, wanted, self.run_time), names, schemas.STATUS_LOG, "concept", "seq",
                            self.buckets, self.table_path)
        verdicts = (concept_quarantine(payloads).filter(F.col("status") == "rejected")
                    .join(ids.toDF("changed_id"), F.col("concept_id").eqNullSafe(F.col("changed_id")), "left_semi"))
        upkeep.replace_keys(verdicts, ids, schemas.REJECTED, "concept_id", "reason", 1, f"{self.state_path}/rejected")
        now.write.mode("overwrite").parquet(f"{self.state_path}/inputs")
        return True

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of landed responses."""
        upkeep.land(batch, schemas.RESPONSES.fieldNames(), f"{self.state_path}/landed", batch_id)
        self.refresh(self.spark.read.schema(schemas.RESPONSES).parquet(f"{self.state_path}/landed"))

    def run_in_order(self, responses: DataFrame, batch_responses: int = 1000) -> None:
        """Take in ``responses`` by rising id, ``batch_responses`` at a time; a stopped run resumes.

        The ids that are new go in order to small files under ``state_path``. A stream reads
        one file per micro-batch, and its checkpoint knows which ones are done.
        """
        folder = f"{self.state_path}/order"
        last = upkeep.read_if_stored(self.spark, folder, ORDER).agg(F.max("response_id")).first()[0]
        ids = responses.select("response_id").distinct()
        if last is not None:
            ids = ids.filter(F.col("response_id") > last)
        if not ids.isEmpty():
            # One number per response passes this task; bodies don't.
            (ids.repartition(1).sortWithinPartitions("response_id").write.mode("append")
             .option("maxRecordsPerFile", batch_responses).parquet(folder))

        def fold(batch: DataFrame, batch_id: int) -> None:
            low, high = batch.agg(F.min("response_id"), F.max("response_id")).first()
            if low is not None:
                self.apply(responses.filter(F.col("response_id").between(low, high)), batch_id)

        runner.run_until_caught_up(runner.landing_stream(self.spark, folder, ORDER, files_per_batch=1), fold,
                                   f"{self.state_path}/checkpoint")
