"""What was known when, lasting heat levels and theme lineage, against plain computations."""

import datetime as dt
import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import ADD, REM, day, make_log
from tests.test_ingest import body, landed, rec
from thematic import jobs, schemas
from thematic.operators import ingest
from thematic.operators.levels import level_shifts, segment_starts
from thematic.operators.lineage import best_links, theme_lineage
from thematic.plans.status_log import build_status_log


def test_known_log_equals_the_log_of_each_moment(spark):
    """Made-up landings: repeats, a name under two ids, a late catalogue entry, failures."""
    one = rec("000001.SZ", 1, "2023-01-02")
    rows = [(1, "symbols", 1, body({"symbols": [one, one, rec("600002.SH", 0, None, "2023-01-03")]})),
            (2, "concept_all", None, body([{"id": "1", "name": "AI"}, {"id": "2", "name": "AI"}])),
            (3, "symbols", 2, body({"symbols": [one]})),
            (4, "symbols", 3, body({"symbols": [one]})),
            (5, "concept_all", None, body([{"id": "3", "name": None}, {"id": "4", "name": "EV"}])),
            (6, "symbols", 1, '{"flag": 3, "msg": "expired"}'),
            (7, "symbols", 4, '{"status_code": 9}'),
            (8, "symbols", 4, body({"symbols": [one]})),
            (9, "symbols", 2, body({"symbols": [rec("000001.SZ", 1, "2023-02-30")]}))]
    at = {i: dt.datetime(2023, 3, 1) + dt.timedelta(hours=min(i, 8)) for i, *_ in rows}
    times = F.create_map(*[F.lit(v) for i in at for v in (i, at[i])])
    responses = landed(spark, rows).withColumn("fetched_at", times[F.col("response_id")].cast("timestamp_ntz"))
    responses = responses.unionByName(responses.limit(1))
    columns = ["concept", "wind_code", "sec_name", "tradedate", "similarity", "status"]
    known = ingest.log_as_known(responses).collect()
    for moment in sorted({dt.datetime(2023, 3, 1), *at.values()}):
        seen = responses.filter(F.col("fetched_at") <= F.lit(moment))
        want = Counter(tuple(r) for r in build_status_log(seen, jobs.RUN_TIME).select(*columns).collect())
        got = Counter()
        for r in known:
            if r.known_from <= moment and (r.known_to is None or moment < r.known_to):
                got[tuple(r)[:6]] += r.copies
        assert got == want, moment
    periods = sorted((tuple(r)[:6], r.known_from, r.known_to) for r in known if r.concept)
    for (a, _, end), (b, start, _) in itertools.pairwise(periods):
        assert a != b or end <= start


def test_pruned_search_finds_the_best_division():
    rng = np.random.default_rng(1)
    for trial in range(30):
        levels = np.repeat(rng.normal(0, 3, 6), rng.integers(15, 60, 6))
        values = levels + rng.normal(0, 1, len(levels)) * (trial % 3)
        starts = segment_starts(values)
        assert starts == segment_starts(values, prune=False) == segment_starts(values * 1000)
        assert (np.diff([*starts, len(values)]) >= 20).all()
    # On short series, every division can be tried.
    for _ in range(20):
        values = np.concatenate([rng.normal(0, 1, 10), rng.normal(3, 1, 12), rng.normal(0, 1, 8)])
        cost = 2 * np.log(30) * values.var(ddof=1)
        def total(cuts):
            parts = np.split(values, cuts)
            return sum(((p - p.mean())**2).sum() for p in parts) + cost * len(parts)
        every = [cuts for k in range(6) for cuts in itertools.combinations(range(5, 26), k)
                 if (np.diff([0, *cuts, 30]) >= 5).all()]
        assert segment_starts(values, 5)[1:] == list(min(every, key=total))


def test_level_shifts_per_theme(spark):
    t = dt.date(2023, 1, 1)
    rows = [(1, t + dt.timedelta(days=i), None, 5.0 if i < 25 else 50.0) for i in range(60)]
    rows += [(1, t + dt.timedelta(days=99), None, None)] + [(2, t + dt.timedelta(days=i), None, 1.0 * i) for i in range(39)] + [(3, t, None, None)]
    got = sorted(tuple(r) for r in level_shifts(spark.createDataFrame(rows, schemas.CLEAN_HEAT)).collect())
    assert got == [(1, t, t + dt.timedelta(days=24), 25, 5.0), (1, t + dt.timedelta(days=25), t + dt.timedelta(days=59), 35, 50.0),
                   (2, t, t + dt.timedelta(days=38), 39, 19.0)]


def test_links_equal_the_best_of_all_assignments():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows, columns = rng.integers(1, 6, 2)
        weights = rng.choice([0, 0, 0.25, 0.5, 1.0], (rows, columns)) * rng.choice([1.0, rng.random()])
        found = best_links(weights)
        linked = np.flatnonzero(found >= 0)
        assert len(set(found[linked])) == len(linked) and (weights[linked, found[linked]] > 0).all()
        wide = np.concatenate([weights, np.zeros((rows, rows))], axis=1)
        most = max(sum(wide[i, c] for i, c in enumerate(pick)) for pick in itertools.permutations(range(rows + columns), int(rows)))
        assert abs(weights[linked, found[linked]].sum() - most) < 1e-9


def test_links_take_memory_by_the_pairs_with_a_similarity():
    # Every row has its own column and the next one; the last row's second column is the first.
    size = 20_000
    columns = [np.array([i, (i + 1) % size]) for i in range(size)]
    weights = [np.array([0.5, 0.75 if i % 2 else 0.25]) for i in range(size)]
    tracemalloc.start()
    found = best_links(weights, columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found) == list(range(size)) and peak < 50_000_000
    assert (found == np.arange(size)).all() or (found == (np.arange(size) + 1) % size).all()


def test_equal_names_decide_between_equal_sums(spark):
    # "whole" holds the stocks that "part" held, but both names can go on with the same sum.
    changes = [(1, "part", "a", "2023-01-05", ADD), (2, "part", "b", "2023-01-05", ADD), (3, "whole", "a", "2023-01-05", ADD),
               (4, "part", "a", "2023-02-05", REM), (5, "whole", "b", "2023-02-05", ADD), (6, "still", "b", "2023-01-05", ADD)]
    log = make_log(spark, [(seq, theme, code, 5, status, 1.0) for seq, theme, code, _, status in changes])
    dates = F.create_map(*[F.lit(v) for seq, *_, on, _ in changes for v in (seq, on)])
    log = log.withColumn("tradedate", dates[F.col("seq").cast("int")].cast("date"))
    got = {r.concept: (r.predecessor, r.jaccard) for r in theme_lineage(log, day(1), "2023-02-28").collect()}
    assert got == {"part": ("part", 0.5), "whole": ("whole", 0.5), "still": ("still", 1.0)}


def test_renamed_and_split_themes_are_followed(spark):
    first = [("old", "abc"), ("both", "defghi"), ("same", "xy"), ("twin", "xy"), ("ends", "q")]
    events, seq = [], 0
    def add(theme, codes, d, status=ADD):
        nonlocal seq
        for code in codes:
            seq += 1
            events.append((seq, theme, code, d, status, 1.0))
    for theme, codes in first:
        add(theme, codes, 5)
        if theme not in ("same", "twin"):
            add(theme, codes, 36, REM)
    for theme, codes in [("new", "abcd"), ("part 1", "defg"), ("part 2", "hi"), ("fresh", "z")]:
        add(theme, codes, 35)
    log = make_log(spark, [(s, c, w, min(d, 31), st, x) for s, c, w, d, st, x in events])
    log = log.withColumn("tradedate", F.when(F.col("seq").isin([e[0] for e in events if e[3] > 31]), F.lit("2023-02-10").cast("date")).otherwise(F.col("tradedate")))
    got = {r.concept: (r.record_date, r.predecessor, r.jaccard) for r in theme_lineage(log, day(1), "2023-02-28").collect()}
    end = dt.date(2023, 2, 28)
    assert got == {"new": (end, "old", 0.75), "part 1": (end, "both", 4 / 6), "part 2": (end, None, None), "fresh": (end, None, None),
                   "same": (end, "same", 1.0), "twin": (end, "twin", 1.0)}


def test_jobs_run_over_the_landed_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    for job in (jobs.log_as_known, jobs.heat_level_shifts, jobs.theme_lineage):
        assert job(spark, root).count() > 0, job.__name__
