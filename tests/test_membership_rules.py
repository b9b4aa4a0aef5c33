"""The three membership rules on the worked example, and their laws."""

from pyspark.sql import functions as F

from tests.conftest import ADD, REM, day, make_log
from thematic.operators import membership as mem


def as_of(log, d):
    return mem.events_as_of(log, day(d))


def test_set_difference_map(g1_log):
    rows = {r.concept: (r.stocks, r["count"]) for r in mem.concept_stocks(as_of(g1_log, 11)).collect()}
    assert rows == {"5G": ("", 0), "AI": ("B,C", 2), "EV": ("", 0)}


def test_latest_event_map(g1_log):
    rows = {r.wind_code: (r.concepts, r["count"]) for r in mem.stock_concepts(as_of(g1_log, 11)).collect()}
    assert rows == {"A": ("AI", 1), "B": ("AI", 1), "C": ("5G,AI", 2)}


def test_net_count_active_pairs(g1_log):
    state = mem.running_membership(mem.daily_pair_changes(as_of(g1_log, 11)))
    last = (state.groupBy("concept", "wind_code").agg(F.max_by("active", "tradedate").alias("active"))
            .filter("active").collect())
    assert {(r.concept, r.wind_code) for r in last} == {("AI", "A"), ("AI", "B"), ("AI", "C"), ("EV", "B")}


def test_similarity_state_values(g1_log):
    state = mem.similarity_state(mem.daily_pair_changes(g1_log)).collect()
    got = {(r.concept, r.wind_code, r.valid_from.day): round(r.weight, 9) for r in state}
    assert got == {
        ("AI", "A", 2): 0.6, ("AI", "A", 4): 0.0, ("AI", "A", 5): 0.2,
        ("AI", "B", 3): 0.2, ("AI", "C", 7): 0.4,
        ("EV", "B", 3): 0.75, ("EV", "B", 5): 0.25,
        ("5G", "C", 10): 0.0, ("5G", "C", 11): 0.0,
    }
    to = {(r.concept, r.wind_code, r.valid_from.day): r.valid_to for r in state}
    assert to[("AI", "A", 2)] == day(4) and to[("AI", "A", 5)] is None


def test_members_except_matches_theme_map(g1_log):
    ev = as_of(g1_log, 11)
    pairs = {(r.concept, r.wind_code) for r in mem.members_except(ev).collect()}
    from_map = {(r.concept, s) for r in mem.concept_stocks(ev).collect() for s in r.stocks.split(",") if s}
    assert pairs == from_map


def test_rule_disagreement_flags(g1_log):
    rows = {(r.concept, r.wind_code): (r.in_set, r.in_latest, r.in_net)
            for r in mem.rule_disagreement(as_of(g1_log, 11)).collect()}
    assert rows == {
        ("AI", "A"): (False, True, True),
        ("EV", "B"): (False, False, True),
        ("5G", "C"): (False, True, False),
    }


def test_rules_agree_on_add_only_logs(spark):
    adds = [(i, "T", code, d, ADD, 0.5) for i, (code, d) in enumerate([("A", 2), ("B", 3), ("A", 5)], start=1)]
    log = make_log(spark, adds)
    assert mem.rule_disagreement(mem.events_as_of(log, day(31))).count() == 0


def test_membership_changes_between_dates(g1_log):
    rows = {(r.concept, r.wind_code, r.change) for r in mem.membership_changes(g1_log, day(3), day(11)).collect()}
    # On the 3rd AI held A and B, EV held B; on the 11th AI holds B and C.
    assert rows == {("AI", "A", "left"), ("AI", "C", "joined"), ("EV", "B", "left")}


def test_unknown_statuses_count_zero(spark):
    log = make_log(spark, [(1, "T", "A", 2, ADD, 0.5), (2, "T", "A", 3, "2", 0.5), (3, "T", "A", 4, REM, 0.5)])
    net = {r.tradedate.day: r.net for r in mem.daily_pair_changes(log).collect()}
    assert net == {2: 1, 3: 0, 4: -1}


def test_removal_first_never_negative_member(spark):
    log = make_log(spark, [(1, "T", "A", 2, REM, 0.5), (2, "T", "A", 3, ADD, 0.5)])
    state = mem.running_membership(mem.daily_pair_changes(log)).orderBy("tradedate").collect()
    assert [r.active for r in state] == [False, False]
