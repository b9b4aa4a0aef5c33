"""Membership operators against direct computations on random logs with ties, repeats and odd statuses."""

import datetime as dt
import random

import pytest

from tests.conftest import ADD, REM
from thematic import schemas
from thematic.operators import membership as mem
from thematic.plans import maps

D0 = dt.date(2022, 1, 1)


def random_log(seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, 81):
        rows.append((rng.choice([f"00000{i}.SZ" for i in range(6)] + [None]), "S",
                     rng.choice([D0 + dt.timedelta(days=rng.randrange(0, 120)), None]),
                     rng.choice([0.0, 0.3, 0.7]), f"T{rng.randrange(4)}",
                     rng.choice([ADD, ADD, REM, "2", None]), dt.datetime(2025, 1, 6), seq))
    return rows


def direct_maps(rows, as_of):
    ev = [r for r in rows if r[2] is not None and r[2] <= as_of]
    themes = {}
    for code, _, d, _, c, status, _, seq in ev:
        t = themes.setdefault(c, {"add": set(), "rem": set()})
        if code is not None and status == ADD:
            t["add"].add(code)
        if code is not None and status == REM:
            t["rem"].add(code)
    theme_rows = {c: ",".join(sorted(t["add"] - t["rem"])) for c, t in themes.items()}
    latest = {}
    for code, _, d, _, c, status, _, seq in ev:
        if code is None:
            continue
        if (c, code) not in latest or (d, seq) > latest[(c, code)][0]:
            latest[(c, code)] = ((d, seq), status)
    stocks = {}
    for (c, code), (_, status) in latest.items():
        if status == ADD:
            stocks.setdefault(code, []).append(c)
    stock_rows = {code: ",".join(sorted(cs)) for code, cs in stocks.items()}
    return theme_rows, stock_rows


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_maps_match_direct_computation(spark, seed):
    rows = random_log(seed)
    log = spark.createDataFrame(rows, schemas.STATUS_LOG)
    as_of = D0 + dt.timedelta(days=60)
    themes, stocks = direct_maps(rows, as_of)
    ev = mem.events_as_of(log, as_of)
    assert {r.concept: r.stocks for r in mem.concept_stocks(ev).collect()} == themes
    assert {r.wind_code: r.concepts for r in mem.stock_concepts(ev).collect()} == stocks


@pytest.mark.parametrize("seed", [3, 6])
def test_monthly_maps_equal_one_snapshot_per_month_end(spark, seed):
    rows = random_log(seed)
    log = spark.createDataFrame(rows, schemas.STATUS_LOG)
    got = {(r.kind, r.map_key, r.record_date): (r.members, r["count"])
           for r in maps.monthly_maps(log, "2021-12-15", "2022-04-03").collect()}
    want = {}
    # The cursor reaches 2022-04-02, on or before the end, so April is the last month.
    for month_end in [dt.date(2021, 12, 31), dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31),
                      dt.date(2022, 4, 30)]:
        themes, stocks = direct_maps(rows, month_end)
        for c, members in themes.items():
            want[("concept", c, month_end)] = (members, len([m for m in members.split(",") if m]))
        for code, cs in stocks.items():
            want[("stock", code, month_end)] = (cs, len(cs.split(",")))
    assert got == want
