"""Tables refreshed in steps equal those built at once, wherever the input is split."""

import datetime as dt

from tests.reference import canonical
from tests.test_ingest import body, landed, rec
from thematic import jobs, schemas
from thematic.plans.refresh import ThemeTables

RUN = "2025-01-06 00:00:00"


def assert_equal_to_new(tables, spark, responses, returns, start, end, scratch):
    """The tables hold what the one-shot jobs make of the same input."""
    folder = f"{scratch}/{start}-{end}-{responses.count()}"
    responses.write.parquet(f"{folder}/vendor_responses.parquet")
    returns.write.parquet(f"{folder}/stock_returns.parquet")
    for got, want in [(tables.log.read(), jobs.build_status_log(spark, folder, RUN)),
                      (tables.maps.read(), jobs.monthly_maps(spark, folder, start, end)),
                      (tables.returns.read(), jobs.build_price_index(spark, folder, start, end)),
                      (tables.heat.read(), jobs.hot_index_all(spark, folder, start, end))]:
        assert got.columns == want.columns and canonical(got.collect()) == canonical(want.collect())


def heat(days):
    return body([{"date": f"2023-{m:02d}-{d:02d}", "val1": str(v), "val2": i} for m, d, v, i in days])


def test_late_input_revises_every_table(spark, scratch):
    """Made-up landings: a renamed theme, a late page, a theme that fails after all, a corrected return."""
    first = landed(spark, [
        (1, "concept_all", None, body([{"id": "1", "name": "AI"}, {"id": "2", "name": "EV"}])),
        (2, "symbols", 1, body({"symbols": [rec("000001.SZ", 1, "2023-01-10"), rec("600002.SH", 1, "2023-02-07")]})),
        (3, "symbols", 2, body({"symbols": [rec("000001.SZ", 1, "2023-01-11")]})),
        (4, "heat", 1, heat([(1, d, 10 + d % 2, "") for d in range(2, 31)]))])
    second = first.unionByName(landed(spark, [
        (5, "symbols", 1, body({"symbols": [rec("600002.SH", 0, "2023-03-02")]})),
        (6, "symbols", 2, '{"flag": 3, "msg": "expired"}'),
        (7, "concept_all", None, body([{"id": "3", "name": "5G"}, {"id": "1", "name": "AI 2"}])),
        (8, "symbols", 3, body({"symbols": [rec("600002.SH", 1, "2023-03-03")]})),
        (9, "heat", 1, heat([(1, 31, 99, "7"), (2, 1, 12, "")]))]))
    rows = [(dt.date(2023, m, d), code, float(m + d)) for m in (1, 2, 3) for d in range(2, 20, 3) for code in ("000001.SZ", "600002.SH")]
    returns = spark.createDataFrame(rows, schemas.RETURNS)
    corrected = returns.unionByName(spark.createDataFrame([(dt.date(2023, 2, 8), "000001.SZ", -50.0)], schemas.RETURNS))
    tables = ThemeTables(spark, f"{scratch}/tables", RUN)
    start = "2023-01-01"
    assert tables.refresh(first, returns.filter("DATETIME < '2023-02-10'"), start, "2023-02-09") == ["status_log", "maps", "returns", "heat"]
    assert_equal_to_new(tables, spark, first, returns.filter("DATETIME < '2023-02-10'"), start, "2023-02-09", scratch)
    assert tables.refresh(second, returns, start, "2023-03-31") == ["status_log", "maps", "returns", "heat"]
    assert_equal_to_new(tables, spark, second, returns, start, "2023-03-31", scratch)
    assert [(r.concept_id, r.reason) for r in tables.log.rejected().collect()] == [(2, "auth_error")]
    assert tables.refresh(second, corrected, start, "2023-03-31") == ["returns"]
    assert_equal_to_new(tables, spark, second.limit(20), corrected, start, "2023-03-31", f"{scratch}/corrected")
    assert tables.refresh(second, corrected, start, "2023-03-31") == []
    # A shorter range takes the later months out again.
    tables.refresh(second, corrected, "2023-02-01", "2023-02-28")
    assert_equal_to_new(tables, spark, second, corrected, "2023-02-01", "2023-02-28", scratch)


def test_the_job_gives_what_one_run_gives(spark, data_root, scratch):
    root, start, end = f"{data_root}/sf0.001", jobs.REFRESH_START, jobs.REFRESH_END
    got = jobs.scheduled_refresh(spark, root, middle="2020-06-30", landed_by="2022-06-01 00:00:00", location=scratch)
    both = (jobs.build_price_index(spark, root, start, end).join(jobs.hot_index_all(spark, root, start, end), ["concept", "tradedate"], "full")
            .select(*got.columns))
    assert canonical(got.collect()) == canonical(both.collect())
