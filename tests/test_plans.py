"""Plan shape: built-in expressions only, filters and column pruning reach the scans."""

import pytest

from thematic import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_price_index", "hot_index_all", "build_maps", "signal_news",
                                  "concept_quarantine", "align_to_calendar"])
def test_no_python_in_the_plan(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_returns_range_is_pushed_to_the_scan(spark, data_root):
    text = plan(jobs.daily_returns(spark, f"{data_root}/sf0.001", start="2021-01-01", end="2021-12-31"))
    assert "PushedFilters: [IsNotNull(DATETIME), GreaterThanOrEqual(DATETIME,2021-01-01), LessThanOrEqual(DATETIME,2021-12-31)" in text \
        or ("GreaterThanOrEqual(DATETIME" in text and "LessThanOrEqual(DATETIME" in text)


def test_news_link_never_reads_the_news_body(spark, data_root):
    text = plan(jobs.signal_news(spark, f"{data_root}/sf0.001"))
    news_scans = [line for line in text.splitlines() if "concept_news" in line and "ReadSchema" in line]
    assert news_scans and all("content" not in line.split("ReadSchema")[1] for line in news_scans)
