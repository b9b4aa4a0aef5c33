"""Weighted returns on the worked example under both alignments and two range starts."""

import pytest

from tests.conftest import day
from thematic.operators import index as ix
from thematic.plans import price_index as pix

DAYS = [2, 3, 4, 5, 6, 9, 10, 11]


@pytest.fixture()
def returns(spark):
    level = {"A": 1.0, "B": 2.0, "C": 4.0}
    rows = [(day(d), code, value) for d in DAYS for code, value in level.items() if not (code == "B" and d == 6)]
    return spark.createDataFrame(rows, "DATETIME date, wind_code string, PCT_CHG double")


def series(g1_log, returns, alignment, start):
    inputs = pix.IndexInputs.of(g1_log, returns, day(start), day(11))
    out = {}
    for r in pix.build_price_index(inputs, alignment).collect():
        out.setdefault(r.concept, {})[r.tradedate.day] = round(r.weighted_return, 9)
    return out


def test_event_day_alignment_from_the_2nd(g1_log, returns):
    got = series(g1_log, returns, ix.EVENT_DAY, 2)
    assert got["AI"] == {2: 1, 3: 1.25, 4: 2, 5: 1.5, 6: 0.5, 9: 1.5, 10: 2.75, 11: 2.75}
    assert got["EV"] == {2: 0, 3: 2, 4: 2, 5: 2, 6: 0, 9: 2, 10: 2, 11: 2}
    assert got["5G"] == {d: 0 for d in DAYS}


def test_asof_alignment_from_the_2nd(g1_log, returns):
    got = series(g1_log, returns, ix.ASOF, 2)
    assert got["AI"] == {2: 1, 3: 1.25, 4: 2, 5: 1.5, 6: 0.5, 9: 2.75, 10: 2.75, 11: 2.75}
    assert got["EV"] == {2: 0, 3: 2, 4: 2, 5: 2, 6: 0, 9: 2, 10: 2, 11: 2}


def test_event_day_alignment_ignores_state_before_the_range(g1_log, returns):
    got = series(g1_log, returns, ix.EVENT_DAY, 6)
    assert got["AI"] == {6: 0, 9: 0, 10: 2.75, 11: 2.75}


def test_asof_alignment_uses_state_before_the_range(g1_log, returns):
    got = series(g1_log, returns, ix.ASOF, 6)
    assert got["AI"] == {6: 0.5, 9: 2.75, 10: 2.75, 11: 2.75}


def test_alignment_gap_reports_the_weekend_change(g1_log, returns):
    inputs = pix.IndexInputs.of(g1_log, returns, day(2), day(11))
    gap = ix.alignment_gap(pix.build_price_index(inputs, ix.EVENT_DAY), pix.build_price_index(inputs, ix.ASOF))
    assert [(r.concept, r.tradedate.day, round(r.event_day, 9), r.asof) for r in gap.collect()] == [("AI", 9, 1.5, 2.75)]


def test_shares_sum_to_one_and_ignore_scale(spark, g1_log, returns):
    from pyspark.sql import functions as F
    inputs = pix.IndexInputs.of(g1_log, returns, day(2), day(11))
    shares = ix.concept_weights(pix.aligned_weights(inputs),
                                ix.theme_totals(inputs.concepts, inputs.state, inputs.effective()))
    sums = shares.filter(F.col("share").isNotNull()).groupBy("concept", "tradedate").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-12 for r in sums.collect())
    scaled = g1_log.withColumn("similarity", F.col("similarity") * 3)
    a = {(r.concept, r.tradedate): r.weighted_return for r in pix.build_price_index(inputs).collect()}
    b = {(r.concept, r.tradedate): r.weighted_return
         for r in pix.build_price_index(pix.IndexInputs.of(scaled, returns, day(2), day(11))).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_repartitioning_changes_nothing(g1_log, returns):
    inputs = pix.IndexInputs.of(g1_log, returns, day(2), day(11))
    again = pix.IndexInputs.of(g1_log.repartition(7, "wind_code"), returns.repartition(5), day(2), day(11))
    a = sorted(pix.build_price_index(inputs).collect())
    b = sorted(pix.build_price_index(again).collect())
    assert a == b


def test_eligibility_counts_active_members(g1_log, returns):
    inputs = pix.IndexInputs.of(g1_log, returns, day(2), day(11))
    rows = {(r.concept, r.tradedate.day): r.active_members
            for r in ix.eligible_concepts(inputs.concepts, inputs.state, inputs.calendar, inputs.events_on, 1).collect()}
    # AI holds B, A (re-added on the 5th) and C (visible from the 10th).
    assert rows[("AI", 5)] == 2 and rows[("AI", 10)] == 3 and ("EV", 5) not in rows


def test_index_level_compounds_percent(spark):
    rows = spark.createDataFrame([("T", day(2), 10.0), ("T", day(3), -50.0), ("T", day(4), 0.0)],
                                 "concept string, tradedate date, weighted_return double")
    levels = [round(r.level, 9) for r in ix.index_level(rows).orderBy("tradedate").collect()]
    assert levels == [110.0, 55.0, 55.0]


def test_returns_quality_and_daily_means(spark):
    from thematic.operators.quality import returns_quality
    nan = float("nan")
    rows = [(day(2), "A", 1.0), (day(2), "A", 1.0), (day(2), "A", 3.0), (day(3), "A", None),
            (day(3), "A", nan), (day(3), "B", 2.0), (day(4), "B", 5.0), (day(4), "B", None)]
    rets = spark.createDataFrame(rows, "DATETIME date, wind_code string, PCT_CHG double")
    report = {(r.tradedate.day, r.wind_code): (r.row_count, r.distinct_values, r.unusable)
              for r in returns_quality(rets).collect()}
    assert report == {(2, "A"): (3, 2, 0), (3, "A"): (2, 0, 2), (4, "B"): (2, 1, 1)}
    means = {(r.tradedate.day, r.wind_code): r.pct_chg for r in ix.daily_returns(rets).collect()}
    assert means == {(2, "A"): 5.0 / 3, (3, "B"): 2.0, (4, "B"): 5.0}
    assert sorted(r.tradedate.day for r in ix.trading_calendar(rets).collect()) == [2, 3, 4]
