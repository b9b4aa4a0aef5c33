"""Small made-up tables with the rows that each report must give."""

import datetime as dt

import pytest

from tests.conftest import ADD, G1, REM, day, make_log
from thematic import schemas
from thematic.operators import heat as ht, index as ix, membership as mem, news as nw
from thematic.plans import price_index as pix
from thematic.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_status(spark):
    log = make_log(spark, [*G1, (11, "AI", None, 9, ADD, 0.1)])
    assert rows(mem.latest_status(mem.events_as_of(log, day(10)))) == rows(spark.createDataFrame([
        ("AI", "A", day(5), ADD, 0.2, 4), ("AI", "B", day(3), ADD, 0.2, 2), ("AI", "C", day(7), ADD, 0.4, 5),
        ("EV", "B", day(5), REM, 0.25, 8), ("5G", "C", day(10), REM, 0.5, 9)], "c string, w string, d date, s string, x double, n long"))


def test_theme_turnover(spark):
    february = dt.date(2023, 2, 1)
    log = make_log(spark, [(1, "T", "stays", 2, ADD, 1.0), (2, "T", "brief", 2, ADD, 1.0), (3, "T", "brief", 9, REM, 1.0),
                           (4, "T", "never", 2, REM, 1.0), (5, "T", "never", 3, ADD, 1.0), (6, "T", "leaves", 2, ADD, 1.0)])
    late = make_log(spark, [(7, "T", "leaves", 1, REM, 1.0)]).selectExpr(
        *[f"{c}" if c != "tradedate" else "date'2023-02-10' tradedate" for c in log.columns])
    assert rows(mem.theme_turnover(log.unionByName(late))) == [("T", day(1), 2, 0), ("T", february, 0, 1)]


@pytest.fixture(scope="module")
def index(spark):
    log = make_log(spark, [(1, "A", "x", 2, ADD, 0.5), (2, "A", "y", 2, ADD, 0.25), (3, "B", "x", 4, ADD, 1.0)])
    returns = [(day(2), "x", 2.0), (day(3), "x", 4.0), (day(3), "x", 6.0), (day(3), "y", None), (day(4), "y", 8.0), (day(4), "y", float("nan"))]
    return pix.IndexInputs.of(log, spark.createDataFrame(returns, schemas.RETURNS))


def test_return_contributions(index):
    assert rows(ix.return_contributions(pix.aligned_weights(index), index.daily)) == sorted([
        ("A", "x", day(2), 0.5, 2.0, 1.0), ("A", "y", day(2), 0.25, None, None), ("A", "x", day(3), 0.5, 5.0, 2.5),
        ("A", "y", day(3), 0.25, None, None), ("A", "x", day(4), 0.5, None, None), ("A", "y", day(4), 0.25, 8.0, 2.0),
        ("B", "x", day(4), 1.0, None, None)], key=str)


def test_index_slice(index):
    series = pix.build_price_index(index)
    assert rows(pix.index_slice(series, "A", day(3))) == [(day(3), pytest.approx(2.5 / 0.75)), (day(4), pytest.approx(2.0 / 0.75))]
    assert rows(pix.index_slice(series, "none", day(3))) == []


def test_returns_scan_keeps_rows_as_they_are(spark):
    kept = [(day(2), "x", None), (day(3), "x", 1.0), (day(3), "x", 1.0)]
    returns = spark.createDataFrame([(day(1), "x", 1.0), *kept, (day(4), "x", 1.0)], schemas.RETURNS)
    assert rows(tables.returns_scan(returns, day(2), day(3))) == sorted(kept, key=str)


T = dt.datetime(2023, 1, 2, 0, 0)
NEWS = [(1, 10, T, "late copy", "b", None, None, T + dt.timedelta(days=9)), (1, 10, T, "first", "b", None, None, T),
        (1, 11, T, "first", "b", None, None, T), (2, 10, T - dt.timedelta(seconds=1), "", None, "s", "u", T), (3, 10, T, None, None, None, None, T)]


def test_news_reports(spark):
    news = spark.createDataFrame(NEWS, schemas.NEWS)
    assert rows(tables.news_scan(news, 10)) == sorted((r for r in NEWS if r[1] == 10), key=str)
    assert rows(nw.news_attention(news)) == sorted([(10, day(2), 2), (11, day(2), 1), (10, day(1), 1)], key=str)
    signals = spark.createDataFrame([("A", 10, day(2)), ("A", 11, day(3))], "concept string, concept_id long, tradedate date")
    assert rows(nw.signal_news(signals, news)) == sorted([("A", day(2), 1, T, "first"), ("A", day(2), 3, T, None)], key=str)


def test_signal_points(spark):
    hot = spark.createDataFrame([(day(2), "A", None, 3.0, 1), (day(3), "A", 1.0, 9.0, 0), (day(3), "B", 2.0, 5.0, 1)], schemas.HOT_INDEX)
    assert rows(ht.signal_points(hot)) == [(day(2), "A", None, 3.0), (day(3), "B", 2.0, 5.0)]
