"""The index on unusual input: odd theme names, extreme similarities, days that need no comparison."""

import pytest

from tests.conftest import ADD, REM, day, make_log
from tests.test_index_bruteforce import random_case
from thematic import jobs, schemas
from thematic.operators import index as ix
from thematic.plans import price_index as pix


def returns_of(spark, rows):
    return spark.createDataFrame([(day(d), code, value) for d, code, value in rows],
                                 "DATETIME date, wind_code string, PCT_CHG double")


def values(index):
    return {(r.concept, r.tradedate.day): r.weighted_return for r in index.collect()}


def test_theme_names_that_clash_survive_the_wide_table(spark, scratch):
    names = ["5G", "5g", "DATETIME", "DATETIME_", "datetime", "a.b `c`"]
    log = make_log(spark, [(i, name, "A", 2, ADD, 0.5) for i, name in enumerate(names)])
    index = pix.build_price_index(pix.IndexInputs.of(log, returns_of(spark, [(2, "A", 1.5), (3, "A", -2.0)])))
    pix.store_price_index_wide(index, f"{scratch}/wide")
    back = values(pix.read_price_index_wide(spark, f"{scratch}/wide"))
    assert back == {(name, d): v for name in names for d, v in [(2, 1.5), (3, -2.0)]}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("similarity", [1e25, 1e-19, 1e300, 1e-12])
def test_extreme_similarities(spark, similarity):
    log = make_log(spark, [(1, "X", "A", 2, ADD, similarity), (2, "X", "B", 4, ADD, 0.5),
                           (3, "X", "A", 5, REM, similarity), (4, "Y", "B", 2, ADD, 0.5)])
    rets = returns_of(spark, [(d, code, v) for d in (2, 3, 4, 5) for code, v in (("A", 3.0), ("B", 1.0))])
    got = values(pix.build_price_index(pix.IndexInputs.of(log, rets)))
    assert got["X", 2] == pytest.approx(3.0) and got["X", 3] == pytest.approx(3.0)
    assert got["X", 4] == pytest.approx(3.0 if similarity > 1 else 1.0)
    assert got["X", 5] == pytest.approx(1.0)
    assert {got["Y", d] for d in (2, 3, 4, 5)} == {1.0}


def test_gap_and_eligible_rows_match_the_full_indices(spark):
    events, returns = random_case(3)
    # Events on Mondays and at weekends only, so that most days use an earlier day's membership.
    events = [e for e in events if e[2].weekday() in (0, 5, 6)]
    log = spark.createDataFrame(events, schemas.STATUS_LOG)
    inputs = pix.IndexInputs.of(log, spark.createDataFrame(returns, "DATETIME date, wind_code string, PCT_CHG double"))
    full = {name: {(r.concept, r.tradedate): r.weighted_return for r in pix.build_price_index(inputs, name).collect()}
            for name in (ix.EVENT_DAY, ix.ASOF)}
    gap = {(r.concept, r.tradedate): (r.event_day, r.asof) for r in pix.alignment_gap(inputs).collect()}
    want = {k: (v, full[ix.ASOF][k]) for k, v in full[ix.EVENT_DAY].items() if abs(v - full[ix.ASOF][k]) > 1e-6}
    assert want and gap.keys() == want.keys()
    assert all(gap[k] == pytest.approx(want[k]) for k in want)

    members = ix.eligible_concepts(inputs.concepts, inputs.state, inputs.calendar, inputs.events_on, 2)
    keys = {(r.concept, r.tradedate) for r in members.collect()}
    some = {(r.concept, r.tradedate): r.weighted_return for r in pix.eligible_price_index(inputs, 2).collect()}
    assert keys and some == pytest.approx({k: full[ix.EVENT_DAY][k] for k in keys})


def test_price_index_stream_resumes_in_its_location(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    first = jobs.price_index_stream(spark, root, location=scratch).collect()
    assert sorted(jobs.price_index_stream(spark, root, location=scratch).collect()) == sorted(first)
