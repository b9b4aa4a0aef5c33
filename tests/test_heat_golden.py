"""Bands and breakout signals on hand-worked series, and range tokens."""

import datetime as dt

import pytest

from thematic.operators import heat as ht

ALT = [10.0 if i % 2 == 0 else 12.0 for i in range(20)]


def run(spark, values):
    start = dt.date(2023, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    heat = spark.createDataFrame(rows, "concept_id long, tradedate date, hot_index double")
    out = ht.shift_signal(ht.bollinger_band(heat)).orderBy("tradedate").collect()
    return [r.upper for r in out], [r.signal for r in out]


def test_breakout_after_warm_up(spark):
    upper, signal = run(spark, ALT + [30.0, 40.0])
    assert upper[18] is None
    assert upper[19] == pytest.approx(13.051957, abs=1e-6)
    assert upper[20] == pytest.approx(20.705715, abs=1e-6)
    assert upper[21] == pytest.approx(28.650884, abs=1e-6)
    assert signal == [0] * 20 + [1, 0]


def test_flat_series_equals_its_band_and_never_fires(spark):
    upper, signal = run(spark, [10.0] * 20 + [30.0])
    assert upper[19] == 10.0
    assert upper[20] == pytest.approx(19.944272, abs=1e-6)
    assert sum(signal) == 0


def test_no_signal_during_warm_up(spark):
    upper, signal = run(spark, ALT[:19] + [30.0, 10.0])
    assert upper[18] is None and upper[19] == pytest.approx(20.651541, abs=1e-6)
    assert sum(signal) == 0


def test_a_gap_blanks_the_band(spark):
    values = list(ALT)
    values[4] = None
    upper, signal = run(spark, values + [30.0])
    assert all(u is None for u in upper) and sum(signal) == 0


def test_no_two_consecutive_signals(spark):
    import random
    rng = random.Random(7)
    values = [rng.choice([10.0, 11.0, 12.0, 40.0, 80.0]) for _ in range(300)]
    _, signal = run(spark, values)
    assert not any(a == 1 and b == 1 for a, b in zip(signal, signal[1:]))


def test_forward_fill_keeps_leading_nulls(spark):
    rows = [(1, dt.date(2023, 1, d), v) for d, v in [(2, None), (3, 100.5), (4, None), (5, 101.0)]]
    heat = spark.createDataFrame(rows, "concept_id long, tradedate date, concept_index double")
    got = [r.f for r in heat.withColumn("f", ht.forward_fill(heat)).orderBy("tradedate").collect()]
    assert got == [None, 100.5, 100.5, 101.0]


@pytest.fixture()
def daily(spark):
    start = dt.date(2023, 1, 1)
    rows = [(c, start + dt.timedelta(days=i), float(i)) for c in (1, 2) for i in range(400)]
    return spark.createDataFrame(rows, "concept_id long, tradedate date, hot_index double")


def test_range_tokens(daily):
    a = dt.date(2023, 3, 31)
    def days(token):
        return sorted({r.tradedate for r in ht.heat_range(daily, token, a).collect()})
    week = days("1week")
    assert week[0] == dt.date(2023, 3, 25) and week[-1] == a and len(week) == 7
    month = days("1month")
    assert month[0] == dt.date(2023, 3, 1)
    clamped = sorted({r.tradedate for r in ht.heat_range(daily, "1month", dt.date(2023, 3, 31)).collect()})
    assert clamped[0] == dt.date(2023, 3, 1)  # 2023-02-28 is excluded: the bound is open below
    assert days("1year")[0] == dt.date(2023, 1, 1)
    explicit = days("2023-1-5~2023-01-07")
    assert explicit == [dt.date(2023, 1, 5), dt.date(2023, 1, 6), dt.date(2023, 1, 7)]
    assert len(ht.heat_range(daily, "all").collect()) == 800
    real = ht.heat_range(daily, "real").collect()
    assert {(r.concept_id, r.tradedate) for r in real} == {(1, dt.date(2024, 2, 4)), (2, dt.date(2024, 2, 4))}
    with pytest.raises(ValueError):
        ht.heat_range(daily, "2fortnight", a)


def test_hot_index_by_range_token_restarts_warm_up(spark):
    from tests.test_ingest import body, landed
    from thematic.operators.catalog import names_frame
    from thematic.plans import hot_index as hot
    start = dt.date(2023, 1, 1)
    values = ALT + [30.0, 40.0]
    days = [start + dt.timedelta(days=i) for i in range(len(values))]
    heat = body([{"date": d.isoformat(), "val1": str(v), "val2": ""} for d, v in zip(days, values)])
    resp = landed(spark, [(1, "concept_all", None, body([{"id": "5", "name": "AI 眼镜"}])), (2, "heat", 5, heat)])
    names = names_frame(spark, ["AI 眼镜"])
    whole = hot.build_hot_index(resp, names).orderBy("tradedate").collect()
    assert [r.signal for r in whole][20] == 1
    # The last week alone never completes a 20-row window, so nothing fires.
    week = hot.build_hot_index(resp, names, token="1week", anchor=days[-1]).collect()
    assert len(week) == 7 and sum(r.signal for r in week) == 0
