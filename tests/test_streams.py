"""Streams folded batch by batch end equal to the one-shot jobs, whatever arrives late."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_ingest import body, landed
from tests.test_sinks import RUN1, responses
from thematic import schemas
from thematic.operators import news as nw
from thematic.plans import hot_index as hot
from thematic.plans import price_index as pix
from thematic.plans.status_log import IncrementalStatusLog, build_status_log
from thematic.streaming import jobs as sj, runner


def stage(df, folder, parts):
    """Write ``df`` as one file per group of ``parts`` (a column), in arrival order."""
    for i, value in enumerate(sorted(r[0] for r in df.select(parts).distinct().collect())):
        df.filter(F.col(parts) == value).drop(parts).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_status_log_stream_with_a_late_failing_page(spark, scratch):
    resp = responses(spark).unionByName(landed(spark, [(14, "symbols", 2, '{"flag": 3, "msg": "expired"}')]))
    stage(resp.withColumn("arrival", F.col("response_id") % 3), f"{scratch}/landing", "arrival")
    log = IncrementalStatusLog(spark, f"{scratch}/table", f"{scratch}/state", RUN1, buckets=4)
    source = runner.landing_stream(spark, f"{scratch}/landing/*", schemas.RESPONSES, files_per_batch=1)
    sj.stream_status_log(source, log, f"{scratch}/checkpoint")
    assert sorted(log.read().collect()) == sorted(build_status_log(resp, RUN1).collect())


def heat_body(start, values):
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range(len(values))]
    return body([{"date": d, "val1": str(v), "val2": ""} for d, v in zip(days, values)])


def test_hot_index_stream_revises_on_a_late_retry(spark, scratch):
    catalog = body([{"id": "1", "name": "AI 眼镜"}])
    t = dt.date(2023, 1, 1)
    values = [10.0, 12.0] * 10 + [30.0, 40.0]
    resp = landed(spark, [
        (1, "concept_all", None, catalog),
        (2, "heat", 1, heat_body(t, values[:11])),
        (3, "heat", 1, '{"status_code": 9, "status_msg": "busy"}'),
        (4, "heat", 1, heat_body(t + dt.timedelta(days=11), values[11:])),
    ])
    stage(resp.withColumn("arrival", F.col("response_id")), f"{scratch}/landing", "arrival")
    upkeep = sj.IncrementalHotIndex(spark, f"{scratch}/table", f"{scratch}/state", buckets=4)
    source = runner.landing_stream(spark, f"{scratch}/landing/*", schemas.RESPONSES, files_per_batch=1)
    runner.run_until_caught_up(source, upkeep.apply, f"{scratch}/checkpoint")
    got = sorted(upkeep.read().collect())
    assert got == sorted(hot.hot_index_all(resp).collect())
    assert [r.signal for r in sorted(got, key=lambda r: r.tradedate)][20] == 1


def test_price_index_stream_takes_corrections(spark, scratch):
    log = build_status_log(responses(spark), RUN1)
    rows = [(dt.date(2023, 1, d), code, float(d)) for d in (2, 3, 4, 5, 6, 9, 10) for code in ("000001.SZ", "600002.SH")]
    rows.append((dt.date(2023, 1, 3), "000001.SZ", 100.0))  # a conflicting row arriving last
    returns = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "DATETIME date, wind_code string, PCT_CHG double, i int")
    stage(returns.withColumn("arrival", F.when(F.col("i") == len(rows) - 1, 9).otherwise(F.col("i") % 3)).drop("i"),
          f"{scratch}/landing", "arrival")
    events = sj.price_index_events(log, f"{scratch}/state")
    upkeep = sj.IncrementalPriceIndex(spark, events, f"{scratch}/table", f"{scratch}/state")
    source = runner.landing_stream(spark, f"{scratch}/landing/*", schemas.RETURNS, files_per_batch=1)
    runner.run_until_caught_up(source, upkeep.apply, f"{scratch}/checkpoint")
    whole = pix.build_price_index(pix.IndexInputs.of(log, returns.drop("i")))
    def canon(rows):
        return sorted((r.concept, r.tradedate, round(r.weighted_return, 9)) for r in rows)
    assert canon(upkeep.read().collect()) == canon(whole.collect())


def test_news_stream_keeps_first_copy(spark, scratch):
    t = dt.datetime(2023, 5, 1, 9)
    # Made-up news rows: one item re-landed 200 days later and one tagged to two themes.
    rows = [
        (1, 10, t, " Title ", "body", None, "https://a.feed.example/1", t + dt.timedelta(minutes=5)),
        (2, 10, t, "Other", None, "src", "https://a.feed.example/2", t + dt.timedelta(minutes=6)),
        (2, 11, t, "Other", None, "src", "https://a.feed.example/2", t + dt.timedelta(minutes=6)),
        (1, 10, t, " Title ", "body", None, "https://a.feed.example/1", t + dt.timedelta(days=200)),
        (1, 10, t, " Title ", "body", None, "https://a.feed.example/1", t + dt.timedelta(minutes=5)),
    ]
    news = spark.createDataFrame(rows, schemas.NEWS)
    stage(news.withColumn("arrival", F.dayofyear("fetched_at")), f"{scratch}/landing", "arrival")
    upkeep = sj.NewsDedupStream(spark, f"{scratch}/table", buckets=4)
    source = runner.landing_stream(spark, f"{scratch}/landing/*", schemas.NEWS, files_per_batch=1)
    runner.run_until_caught_up(source, upkeep.apply, f"{scratch}/checkpoint")
    assert sorted(upkeep.read().collect()) == sorted(nw.news_dedup(news).collect())
    assert upkeep.read().count() == 3


def test_news_stream_resumes_from_its_checkpoint(spark, scratch):
    t = dt.datetime(2023, 5, 1, 9)
    # Made-up news rows landing in two runs; the second run brings a late copy and a new item.
    first = [(1, 10, t, "A", "x", "s", "https://a.feed.example/1", t),
             (2, 10, t, "B", "y", "s", "https://a.feed.example/2", t)]
    second = [(1, 10, t, "A", "x", "s", "https://a.feed.example/1", t + dt.timedelta(days=300)),
              (3, 12, t, "C", None, None, "https://a.feed.example/3", t + dt.timedelta(days=1))]
    landing = f"{scratch}/landing"
    spark.createDataFrame(first, schemas.NEWS).coalesce(1).write.parquet(f"{landing}/part000")
    upkeep = sj.NewsDedupStream(spark, f"{scratch}/table", buckets=4)
    source = runner.landing_stream(spark, f"{landing}/*", schemas.NEWS)
    runner.run_until_caught_up(source, upkeep.apply, f"{scratch}/checkpoint")
    assert upkeep.read().count() == 2
    spark.createDataFrame(second, schemas.NEWS).coalesce(1).write.parquet(f"{landing}/part001")
    source = runner.landing_stream(spark, f"{landing}/*", schemas.NEWS)
    runner.run_until_caught_up(source, upkeep.apply, f"{scratch}/checkpoint")
    rows = sorted((r.news_id, r.concept_id, r.fetched_at) for r in upkeep.read().collect())
    assert rows == [(1, 10, t), (2, 10, t), (3, 12, t + dt.timedelta(days=1))]
