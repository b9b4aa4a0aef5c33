"""The index against a direct, row-by-row computation on random logs that cross year ends."""

import datetime as dt
import random

import pytest

from tests.conftest import ADD, REM
from thematic import schemas
from thematic.operators import index as ix
from thematic.plans import price_index as pix

START = dt.date(2021, 12, 1)


def random_case(seed):
    rng = random.Random(seed)
    events = []
    for seq in range(1, 41):
        d = START + dt.timedelta(days=rng.randrange(0, 430))
        status = rng.choice([ADD, ADD, REM, "2"])
        events.append((f"W{rng.randrange(5)}", "S", d, rng.choice([0.0, 0.25, 0.5, 1.0]),
                       f"T{rng.randrange(3)}", status, dt.datetime(2025, 1, 6), seq))
    returns = []
    for k in range(450):
        d = START + dt.timedelta(days=k)
        if d.weekday() >= 5:
            continue
        for w in range(5):
            if rng.random() < 0.8:
                returns.append((d, f"W{w}", round(rng.uniform(-5, 5), 3)))
            if rng.random() < 0.05:
                returns.append((d, f"W{w}", None))
    return events, returns


def direct(events, returns, start, end, alignment):
    days = sorted({d for d, _, v in returns if v is not None and start <= d <= end})
    sums = {}
    for d, w, v in returns:
        if v is not None and start <= d <= end:
            sums.setdefault((d, w), []).append(v)
    ret = {k: sum(v) / len(v) for k, v in sums.items()}
    changes = {}
    for w, _, d, sim, c, status, _, _ in events:
        sign = 1 if status == ADD else -1 if status == REM else 0
        changes.setdefault((c, w), {}).setdefault(d, []).append((sign, sim))
    event_days = {d for _, _, d, *_ in events}

    def weight(c, w, x):
        running, value = 0, None
        for day in sorted(changes[(c, w)]):
            if day > x:
                break
            running += sum(s for s, _ in changes[(c, w)][day])
            sims = [m for _, m in changes[(c, w)][day]]
            value = (sum(sims) / len(sims)) if running > 0 else 0.0
        return value or 0.0

    out = {}
    concepts = {c for (c, _) in changes}
    for d in days:
        if alignment == ix.EVENT_DAY:
            prior = [t for t in days if t <= d and t in event_days]
            x = max(prior) if prior else None
        else:
            x = d
        for c in concepts:
            if x is None:
                out[(c, d)] = 0.0
                continue
            ws = {w: weight(c, w, x) for (cc, w) in changes if cc == c}
            den = sum(ws.values())
            num = sum(wt * ret.get((d, w), 0.0) for w, wt in ws.items())
            out[(c, d)] = 0.0 if den == 0 else num / den
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("alignment", [ix.EVENT_DAY, ix.ASOF])
def test_index_matches_direct_computation(spark, seed, alignment):
    events, returns = random_case(seed)
    start, end = dt.date(2022, 1, 10), dt.date(2023, 1, 31)
    log = spark.createDataFrame(events, schemas.STATUS_LOG)
    rets = spark.createDataFrame(returns, "DATETIME date, wind_code string, PCT_CHG double")
    got = {(r.concept, r.tradedate): r.weighted_return
           for r in pix.build_price_index(pix.IndexInputs.of(log, rets, start, end), alignment).collect()}
    want = direct(events, returns, start, end, alignment)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
