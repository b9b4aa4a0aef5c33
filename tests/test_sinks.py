"""Stored tables: appends, date-level replacement, atomic log replacement and resumable upkeep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import day
from tests.test_ingest import body, landed, rec
from thematic.plans import maps
from thematic.plans.status_log import IncrementalStatusLog, build_status_log, replace_status_log

RUN1, RUN2 = "2025-01-06 00:00:00", "2025-01-07 00:00:00"


def responses(spark):
    catalog = body([{"id": "1", "name": "AI 眼镜"}, {"id": "2", "name": "Web4.0生态"}])
    return landed(spark, [
        (10, "concept_all", None, catalog),
        (11, "symbols", 1, body({"symbols": [rec("000001.SZ", 1, "2023-01-02"), rec("600002.SH", 1, "2023-01-03")]})),
        (12, "symbols", 2, body({"symbols": [rec("000001.SZ", 1, "2023-01-04")]})),
        (13, "symbols", 1, body({"symbols": [rec("000001.SZ", 0, None, "2023-01-09")]})),
    ])


def test_replacing_the_log_never_doubles_it(spark, scratch):
    resp = responses(spark)
    replace_status_log(spark, build_status_log(resp, RUN1), "log_under_test", scratch)
    replace_status_log(spark, build_status_log(resp, RUN2), "log_under_test", scratch)
    replace_status_log(spark, build_status_log(resp, RUN2), "log_under_test", scratch)
    rows = spark.table("log_under_test").collect()
    assert len(rows) == 4 and {r.updatetime for r in rows} == {dt.datetime(2025, 1, 7)}


def test_incremental_log_survives_stops(spark, scratch):
    class Stopping(IncrementalStatusLog):
        def apply(self, batch, batch_id):
            assert batch_id < 2, "stopped"
            super().apply(batch, batch_id)

    resp = responses(spark)
    with pytest.raises(Exception, match="stopped"):
        Stopping(spark, f"{scratch}/table", f"{scratch}/state", RUN1, buckets=4).run_in_order(resp, batch_responses=1)
    seen = sorted(r.response_id for r in spark.read.parquet(f"{scratch}/state/landed").collect())
    assert seen == [10, 11]
    # A restarted job goes on after the last finished batch; responses that land later follow.
    again = IncrementalStatusLog(spark, f"{scratch}/table", f"{scratch}/state", RUN1, buckets=4)
    again.run_in_order(resp, batch_responses=1)
    assert sorted(again.read().collect()) == sorted(build_status_log(resp, RUN1).collect())
    more = resp.unionByName(landed(spark, [(14, "symbols", 2, '{"flag": 3, "msg": "expired"}')]))
    again.run_in_order(more, batch_responses=1)
    assert sorted(again.read().collect()) == sorted(build_status_log(more, RUN1).collect())
    assert {r.concept for r in again.read().collect()} == {"AI 眼镜"}
    assert [tuple(r) for r in again.rejected().collect()] == [(2, "auth_error", 1)]


def test_only_changed_themes_are_read_again(spark, scratch):
    log = IncrementalStatusLog(spark, f"{scratch}/table", f"{scratch}/state", RUN1, buckets=1)
    resp = responses(spark)
    assert log.refresh(resp) and not log.refresh(resp)
    # From here on the first theme's body would fail, if it were parsed.
    damaged = resp.withColumn("body", F.when(F.col("response_id") == 11, F.raise_error(F.lit("parsed again")).cast("string")).otherwise(F.col("body")))
    later = landed(spark, [(15, "symbols", 2, body({"symbols": [rec("600002.SH", 1, "2023-01-05")]}))])
    assert log.refresh(damaged.unionByName(later))
    assert sorted(log.read().collect()) == sorted(build_status_log(resp.unionByName(later), RUN1).collect())


def test_failed_replacement_leaves_the_log_untouched(spark, scratch):
    resp = responses(spark)
    replace_status_log(spark, build_status_log(resp, RUN1), "log_kept_on_failure", scratch)
    broken = build_status_log(resp, RUN2).withColumn("sec_name", F.raise_error(F.lit("write interrupted")))
    with pytest.raises(Exception):
        replace_status_log(spark, broken, "log_kept_on_failure", scratch)
    rows = spark.table("log_kept_on_failure").collect()
    assert len(rows) == 4 and {r.updatetime for r in rows} == {dt.datetime(2025, 1, 6)}


def test_replaying_a_batch_changes_nothing(spark, scratch):
    resp = responses(spark)
    upkeep = IncrementalStatusLog(spark, f"{scratch}/table", f"{scratch}/state", RUN1, buckets=4)
    upkeep.apply(resp, 0)
    first = sorted(upkeep.read().collect())
    upkeep.apply(resp, 0)
    assert sorted(upkeep.read().collect()) == first == sorted(build_status_log(resp, RUN1).collect())
