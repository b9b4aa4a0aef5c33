"""Envelope outcomes, record typing and whole-theme rejection on made-up landed bodies."""

import datetime as dt
import json

import pytest

from thematic import ADDED, REMOVED, schemas
from thematic.operators import ingest
from thematic.plans.status_log import build_status_log
from thematic.sources import vendor

T0 = dt.datetime(2025, 1, 3, 2, 0)


def body(data, **env):
    return json.dumps({"flag": 0, "status_code": 0, "status_msg": "success", "data": data, **env}, ensure_ascii=False)


def rec(code, isvalid, add=None, dele=None, sim="0.5", name="N"):
    return {"code": code, "name": name, "conceptSimilarity": sim, "isvalid": isvalid, "addDate": add, "delDate": dele}


def landed(spark, rows):
    """Landed responses from ``(response_id, endpoint, concept_id, body)``; all bodies are made up for the test."""
    full = [(rid, ep, cid, f"id={cid}", T0, b) for rid, ep, cid, b in rows]
    return spark.createDataFrame(full, schemas.RESPONSES)


def test_envelope_outcomes(spark):
    rows = [
        (1, "concept_all", None, '{"flag": 1, "msg": "x"}'),
        (2, "symbols", 7, '{"status_code": 5}'),
        (3, "symbols", 7, '{"data": []}'),
        (4, "symbols", 7, '{"status_code": 0, "data": []}'),
        (5, "symbols", 7, "this is not json"),
        (6, "symbols", 7, None),
        (7, "symbols", 7, '{"flag": 0, "status_code": 0, "data": null}'),
        (8, "symbols", 7, '[1, 2]'),
        (9, "symbols", 7, '{"flag": null, "status_code": 0}'),
        (10, "heat", 7, '{"flag": 0, "status_code": 0, "data": [{"d": 1}]'),
    ]
    out = {r.response_id: (r.outcome, r.message, r.data) for r in vendor.envelope_check(landed(spark, rows)).collect()}
    assert out[1] == ("auth_error", "x", None)
    assert out[2][0] == "status_error" and out[3][0] == "status_error"
    assert out[4] == ("ok", None, "[]")
    assert out[5][0] == "malformed" and out[6][0] == "malformed" and out[8][0] == "malformed"
    assert out[7] == ("ok", None, None)
    assert out[9][0] == "auth_error"
    assert out[10][0] == "malformed"


def test_identical_relanded_rows_count_once(spark):
    b = body({"symbols": [rec("600001.SH", 1, "2023-01-02")]})
    resp = landed(spark, [(1, "symbols", 7, b), (1, "symbols", 7, b)])
    assert vendor.symbols_scan(resp).count() == 1
    assert {r.responses for r in vendor.response_audit(resp).collect()} == {1}


def test_typing_rules(spark):
    records = [
        rec("600001.SH", 1, "2023-01-02", sim="0.8"),
        rec("600002.SH", 0, None, "2023-02-01", sim="n/a"),
        rec("600003.SH", 0, "2023-01-02", "2023-02-01"),
        rec(600004, "1", "2023-1-5", sim=None),
        rec("600005.SH", 2, "", "2023-02-01", sim=""),
        rec("000006.SZ", None, "2023-01-02", sim="1"),
    ]
    resp = landed(spark, [(1, "symbols", 7, body({"symbols": records}))])
    typed = ingest.normalize_status(vendor.symbols_scan(resp), spark.createDataFrame([(7, "T", 1)], "id long, name string, pos long"))
    got = {r.pos: (r.wind_code, r.status, r.tradedate, r.similarity, r.concept) for r in typed.collect()}
    assert got[0] == ("600001.SH", ADDED, dt.date(2023, 1, 2), 0.8, "T")
    assert got[1] == ("600002.SH", REMOVED, dt.date(2023, 2, 1), 0.0, "T")
    assert got[2][2] == dt.date(2023, 1, 2)  # a removal with both dates is dated at its add date
    assert got[3] == ("600004", ADDED, dt.date(2023, 1, 5), 0.0, "T")
    assert got[4][1:4] == ("2", None, 0.0)  # '' does not fall back to delDate
    assert got[5] == ("000006.SZ", None, dt.date(2023, 1, 2), 1.0, "T")


def test_quarantine_reasons_and_whole_theme_rejection(spark):
    catalog = body([{"id": str(i), "name": f"theme{i}"} for i in range(1, 7)])
    rows = [
        (100, "concept_all", None, catalog),
        (101, "symbols", 1, body({"symbols": [rec("600001.SH", 1, "2023-01-02")]})),
        (102, "symbols", 2, body({"symbols": [rec("600001.SH", 1, "2023-01-02"), rec("600002.SH", 1, "junk")]})),
        (103, "symbols", 3, body({"symbols": []})),
        (104, "symbols", 4, body({"symbols": [rec("600001.SH", 1, "2023-01-02")]})),
        (105, "symbols", 4, '{"flag": 1, "msg": "expired"}'),
        (106, "symbols", 5, body({"symbols": [rec("600001.SH", 1, "2023-02-30")]})),
        (107, "symbols", 6, body({"symbols": [rec("600001.SH", 1, "2023-01-02")]})),
        (108, "symbols", 6, body({"symbols": [rec("600002.SH", 0, None, "2023-01-09")]})),
    ]
    resp = landed(spark, rows)
    q = {r.concept_id: (r.status, r.reason, r.records) for r in ingest.concept_quarantine(vendor.symbol_payloads(resp)).collect()}
    assert q == {1: ("accepted", None, 1), 2: ("rejected", "bad_date", 2), 3: ("rejected", "no_symbols", 0),
                 4: ("rejected", "auth_error", 1), 5: ("rejected", "bad_date", 1), 6: ("accepted", None, 2)}
    log = build_status_log(resp, "2025-01-06 00:00:00").collect()
    assert {r.concept for r in log} == {"theme1", "theme6"}
    assert sorted((r.concept, r.seq, r.wind_code) for r in log if r.concept == "theme6") == [
        ("theme6", 1, "600001.SH"), ("theme6", 2, "600002.SH")]


def test_name_listed_under_two_ids_is_numbered_together(spark):
    catalog = body([{"id": "1", "name": "数据.要素"}, {"id": "2", "name": "数据.要素"}])
    rows = [
        (100, "concept_all", None, catalog),
        (201, "symbols", 2, body({"symbols": [rec("600009.SH", 1, "2023-01-02")]})),
        (101, "symbols", 1, body({"symbols": [rec("600001.SH", 1, "2023-01-02"), rec("600002.SH", 1, "2023-01-03")]})),
    ]
    log = build_status_log(landed(spark, rows), "2025-01-06 00:00:00")
    assert sorted((r.seq, r.wind_code) for r in log.collect()) == [
        (1, "600001.SH"), (2, "600002.SH"), (3, "600009.SH")]


def test_catalogue_positions_and_lookup(spark):
    from thematic.operators.catalog import concept_lookup, names_frame
    rows = [
        (5, "concept_all", None, body([{"id": "10", "name": "AI 眼镜"}, {"id": "x1", "name": "Bad id"}])),
        (9, "concept_all", None, body([{"id": "11", "name": "AI 眼镜"}])),
    ]
    entries = vendor.catalog_scan(landed(spark, rows))
    assert sorted((r.pos, r.id, r.name) for r in entries.collect()) == [
        (1, 10, "AI 眼镜"), (2, None, "Bad id"), (3, 11, "AI 眼镜")]
    found = {r.name: (r.id, r.found) for r in concept_lookup(entries, names_frame(spark, ["AI 眼镜", "AI眼镜", "AI 眼镜"])).collect()}
    assert found == {"AI 眼镜": (11, True), "AI眼镜": (None, False)}


@pytest.mark.parametrize("start,end,expected", [
    ("2023-01-15", "2023-03-05", ["2023-01-31", "2023-02-28", "2023-03-31"]),
    ("2023-01-15", "2023-03-04", ["2023-01-31", "2023-02-28"]),
    ("2024-02-01", "2024-02-01", ["2024-02-29"]),
    ("2023-03-01", "2023-02-01", []),
])
def test_month_ends_cursor_rule(spark, start, end, expected):
    from thematic.plans.maps import month_end_dates
    got = [str(r.month_end) for r in month_end_dates(spark, start, end).orderBy("month_end").collect()]
    assert got == expected


def test_clean_heat_picks_latest_fetch(spark):
    from thematic.operators import heat as ht
    early = body([{"date": "2021-3-5", "val1": "1.5", "val2": ""}, {"date": "2021-03-08", "val1": "x", "val2": "100.5"}])
    late = body([{"date": "2021-03-05", "val1": "2.5", "val2": "7"}, {"date": "2021-02-30", "val1": "9", "val2": "9"}])
    rows = [(1, "heat", 3, early), (2, "heat", 3, late)]
    full = [(rid, ep, cid, "", T0 + dt.timedelta(days=rid), b) for rid, ep, cid, b in rows]
    resp = spark.createDataFrame(full, schemas.RESPONSES)
    got = {r.tradedate.day: (r.hot_index, r.concept_index) for r in ht.clean_heat(vendor.heat_scan(resp)).collect()}
    assert got == {5: (2.5, 7.0), 8: (None, 100.5)}


def test_flat_catalogue_csv_round_trip(spark, scratch):
    from thematic.sources import tables
    # Made-up names with the hazards of real ones: Chinese text, a dot, a space,
    # a leading digit, full-width brackets and a trailing space.
    rows = [("数据.要素", 101), ("AI 眼镜", 102), ("3D视觉", 103), ("固态电池（半固态）", 104), ("尾 ", 105)]
    spark.createDataFrame(rows, "name string, id long").coalesce(1).write.option("header", "false") \
        .option("ignoreTrailingWhiteSpace", "false").option("ignoreLeadingWhiteSpace", "false").csv(f"{scratch}/cat")
    back = tables.read_catalog_csv(spark, f"{scratch}/cat")
    assert sorted(back.collect()) == sorted(rows)


def test_news_payloads_pass_through(spark):
    rows = [(1, "news", 7, body([{"title": "t1", "url": "https://x.feed.example/1"}, {"title": "t2"}])),
            (2, "news", 7, '{"flag": 2, "msg": "denied"}')]
    got = vendor.news_payload_scan(landed(spark, rows)).collect()
    assert [(r.pos, r.record["title"]) for r in sorted(got, key=lambda r: r.pos)] == [(0, "t1"), (1, "t2")]


def test_catalogue_reconciliation_issues(spark):
    from thematic.operators.catalog import catalog_reconcile
    flat = spark.createDataFrame([("AI 眼镜", 1), ("5G", 2), ("Web4.0生态", 3)], "name string, id long")
    api = landed(spark, [(7, "concept_all", None, body([
        {"id": "1", "name": "AI 眼镜"}, {"id": "2", "name": "5G通信"}, {"id": "2", "name": "5G"},
        {"id": "4", "name": "新主题"}]))])
    got = {r.id: (r.name_flat, r.names_api, r.issue)
           for r in catalog_reconcile(flat, vendor.catalog_scan(api)).collect()}
    assert got == {2: ("5G", "5G,5G通信", "name_differs"), 3: ("Web4.0生态", None, "missing_in_api"),
                   4: (None, "新主题", "missing_in_flat")}
