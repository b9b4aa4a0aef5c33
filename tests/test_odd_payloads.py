"""Odd response bodies, flat heat series and files that land later."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from thematic import jobs, schemas
from thematic.functions import finite_double
from thematic.operators import catalog, heat, ingest
from thematic.sources import vendor

OK = {"flag": 0, "msg": "", "status_code": 0, "status_msg": ""}


def responses(spark, bodies, endpoint="symbols"):
    """Made-up responses, one theme each."""
    at = dt.datetime(2024, 1, 1)
    rows = [dict(response_id=i, endpoint=endpoint, concept_id=i, request="", fetched_at=at, body=body) for i, body in enumerate(bodies)]
    return spark.createDataFrame([tuple(row[f] for f in schemas.RESPONSES.fieldNames()) for row in rows], schemas.RESPONSES)


def body(data):
    return json.dumps(OK | {"data": data})


def test_only_one_json_object_is_an_envelope(spark):
    bodies = ["", "  ", None, "[]", body([]) + " junk", body([]) + "," + body([]), body([]) + " "]
    got = {r.response_id: r.outcome for r in vendor.envelope_check(responses(spark, bodies)).collect()}
    assert [got[i] for i in range(7)] == ["malformed"] * 6 + ["ok"]


def test_payload_is_kept_as_json_text(spark):
    data = ["x", "5", 5, None, True, {"a": "b"}, ["c"]]
    got = vendor.envelope_check(responses(spark, [body(d) for d in data])).orderBy("response_id").collect()
    assert [r.data and json.loads(r.data) for r in got] == data


@pytest.mark.parametrize("data", [[], "x", 5, None, {}, {"symbols": {}}, {"symbols": "x"}, {"symbols": []}])
def test_payload_without_symbols_is_no_symbols(spark, data):
    payloads = vendor.symbol_payloads(responses(spark, [body(data)]))
    assert [(r.reason, r.records) for r in ingest.concept_quarantine(payloads).collect()] == [("no_symbols", 0)]


def test_an_odd_element_spares_its_neighbours(spark):
    symbols = vendor.symbols_scan(responses(spark, [body({"symbols": [{"code": "a", "conceptSimilarity": 0.5}, 7]})]))
    assert [(r.pos, r.code, r.conceptSimilarity) for r in symbols.orderBy("pos").collect()] == [(0, "a", "0.5"), (1, None, None)]
    entries = vendor.catalog_scan(responses(spark, [body([7, {"id": "3", "name": "n"}])], "concept_all"))
    assert [(r.pos, r.id) for r in entries.orderBy("pos").collect()] == [(1, None), (2, 3)]
    days = vendor.heat_scan(responses(spark, [body([{"date": "2024-01-02", "val1": "1"}, "x"])], "heat"))
    assert [(r.pos, r.val1) for r in days.orderBy("pos").collect()] == [(0, "1"), (1, None)]


def test_listed_name_without_number_is_found(spark):
    entries = vendor.catalog_scan(responses(spark, [body([{"id": "x1", "name": "n"}])], "concept_all"))
    got = catalog.concept_lookup(entries, catalog.names_frame(spark, ["n", "n", "other"]))
    assert {(r.name, r.id, r.found) for r in got.collect()} == {("n", None, True), ("other", None, False)}


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["0.5d", "1f", "0x1p3", "NaN", "inf", "", "1e999", " 1.5 ", "-2", ".5", "3.", "1e2"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(finite_double(F.col("t"))).collect()
    assert [r[0] for r in got] == [None] * 7 + [1.5, -2.0, 0.5, 3.0, 100.0]


@pytest.mark.parametrize("value", [0.1, 1234.56])
def test_flat_series_has_no_band_to_cross(spark, value):
    days = [(1, dt.date(2024, 1, 1) + dt.timedelta(i), value if i < 20 else 9999.0) for i in range(21)]
    frame = spark.createDataFrame(days, "concept_id long, tradedate date, hot_index double")
    rows = heat.shift_signal(heat.bollinger_band(frame)).orderBy("tradedate").collect()
    assert (rows[19].mean, rows[19].std, rows[19].upper) == (value, 0.0, value)
    assert [r.signal for r in rows] == [0] * 21


def test_later_files_are_seen_in_the_same_session(spark, scratch):
    catalogue = responses(spark, [body([{"id": "0", "name": "a"}, {"id": "1", "name": "b"}])], "concept_all").withColumn("response_id", F.lit(100).cast("long"))
    record = body({"symbols": [{"code": "1.SH", "isvalid": 1, "addDate": "2024-01-02"}]})
    both = responses(spark, [record, record])
    path = f"{scratch}/vendor_responses.parquet"
    catalogue.unionByName(both.where("concept_id = 0")).write.parquet(path)
    held = len(spark.sparkContext._jsc.getPersistentRDDs())
    location = f"{scratch}/tables"
    assert jobs.build_status_log(spark, scratch, location=location).count() == 1
    both.where("concept_id = 1").write.parquet(f"{scratch}/new")
    files = spark.read.parquet(f"{scratch}/new").inputFiles()
    for file in files:
        name = file.removeprefix("file://")
        with open(name, "rb") as source, open(f"{path}/later-{name.rsplit('/', 1)[-1]}", "wb") as target:
            target.write(source.read())
    assert jobs.build_status_log(spark, scratch, location=location).count() == 1 + 2
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == held
