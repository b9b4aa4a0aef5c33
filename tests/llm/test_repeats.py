"""Repeated words, bytes and lines against brute force on small random texts."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from thematic.llm.automaton import SuffixAutomaton
from thematic.llm.lines import remove_repeated_lines
from thematic.llm.repeats import COVERED, EDGE, OPEN, deal_runs
from thematic.llm.substrings import _byte_rule, doubled_ranks, remove_repeated_bytes, remove_repeated_words


def corpus(seed, join):
    """Texts over a small vocabulary with passages that several texts share; made up for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["é", "日本"]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 30))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 20))]
        texts.append(join.join(parts))
    texts += [texts[3], texts[3], "", None, "same " * 50, "\n\n \t"]
    return [(i * 7 % 101, text, "clash") for i, text in enumerate(texts)]


def gone_symbols(rows, split, span, within):
    """For each id, the symbols and which of them lie in a window that starts earlier."""
    first, found = {}, {}
    for key, text, _ in sorted(rows, key=lambda row: row[0]):
        symbols = split(text)
        gone, new = [False] * len(symbols), []
        for i in range(len(symbols) - span + 1):
            window = tuple(symbols[i:i + span])
            if window in first:
                gone[i:i + span] = [True] * span
            elif within:
                first[window] = key
            new.append(window)
        for window in new:
            first.setdefault(window, key)
        found[key] = (symbols, gone)
    return found


@pytest.mark.parametrize("crowd", [1, 1000])
def test_words_match_brute_force(spark, crowd):
    rows = corpus(1, " ")
    got = {r.doc_id: r for r in remove_repeated_words(
        spark.createDataFrame(rows, "doc_id long, text string, id string"), span=6, crowd=crowd).collect()}
    for key, (words, gone) in gone_symbols(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or ""), 6, False).items():
        assert (got[key].n_words, got[key].n_removed) == (len(words), sum(gone))
        assert got[key].kept == " ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("crowd", [1, 1000])
def test_bytes_match_brute_force(spark, crowd):
    rows = corpus(2, " ")
    got = {r.doc_id: r for r in remove_repeated_bytes(
        spark.createDataFrame(rows, "doc_id long, text string, places string"), span=20, crowd=crowd).collect()}
    for key, (data, gone) in gone_symbols(rows, lambda t: (t or "").encode(), 20, True).items():
        assert (got[key].n_bytes, got[key].n_removed) == (len(data), sum(gone))
        assert bytes(got[key].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert got[key].n_spans == len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("crowd", [1, 1000])
def test_lines_match_brute_force(spark, crowd):
    rows = corpus(3, "\n")
    got = {r.doc_id: r for r in remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string, others string"), run=3, crowd=crowd).collect()}
    for key, (lines, gone) in gone_symbols(rows, lambda t: [x for x in (t or "").split("\n") if x.strip()], 3, False).items():
        assert (got[key].lines, got[key].lines_removed) == (len(lines), sum(gone))
        assert [x for x in (got[key].text or "").split("\n") if x.strip()] == [x for x, g in zip(lines, gone) if not g]
        assert got[key].others == "clash"


def test_short_runs_of_lines_count_by_their_words(spark):
    def line(name, n):
        return " ".join(f"{name}{i}" for i in range(n))
    long, half, rest, brief = line("a", 60), line("b", 30), line("c", 20), line("d", 49)
    rows = [(1, f"{long}\n{line('e', 5)}\n{half}\n{rest}\nown\n{brief}"), (2, long), (3, f"new\n {half}\n\n{rest}\nlast"),
            (4, f"{half}\nbetween\n{rest}"), (5, brief), (6, f"{long}\n{line('e', 5)}\nnew")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in
           remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 1), 3: ("new\n\nlast", 2), 4: (rows[3][1], 0), 5: (brief, 0), 6: ("new", 2)}


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes, remove_repeated_lines])
def test_empty_table_null_and_repeated_ids(spark, remove):
    kind = "doc_id long, text string"
    assert remove(spark.createDataFrame([], kind)).count() == 0
    long = "\n".join(f"line number {i} of a longer text" for i in range(80))
    rows = [(None, long), (5, long), (5, long), (5, None), (None, None)]
    got = [r.asDict() for r in remove(spark.createDataFrame(rows, kind)).collect()]
    removed = sorted((str(r["doc_id"]), r.get("n_removed", r.get("lines_removed")) > 0) for r in got)
    assert removed == [("5", False), ("5", True), ("5", True), ("None", False), ("None", False)]


def test_a_frequent_gram_keeps_two_runs_in_each_batch():
    # One gram with 1,000 surroundings, every second of them also in a later document; one gram that document 3 has alone.
    gram = np.full(1500, 7, np.uint64)
    whole = np.concatenate([np.arange(1000), np.arange(0, 1000, 2)]).astype(np.uint64)
    ids = np.arange(1500)
    key, carried, ids, place, state = deal_runs(np.append(gram, [9, 9]).astype(np.uint64), np.append(whole, [1, 2]).astype(np.uint64),
                                                np.append(ids, [3, 3]), np.arange(1502))
    assert sorted(key[state == OPEN].tolist()) == [7, 7, 9, 9]
    assert len(set(ids[(state == OPEN) & (key == 7)].tolist())) == 2
    assert (state == COVERED).sum() == 500 and ids[state == COVERED].min() == 1000
    assert (state == EDGE).sum() == 998 and set(carried[state == EDGE].tolist()) == {7}
    assert len(np.unique(key[state != OPEN])) == 1498
    assert sorted(place.tolist()) == list(range(1502))


def test_automaton_gives_matching_statistics():
    rng = random.Random(4)
    added = [[rng.randint(0, 2) for _ in range(rng.randint(0, 30))] for _ in range(12)]
    automaton = SuffixAutomaton()
    for sequence in added:
        automaton.add(sequence)
    known = {tuple(s[i:j]) for s in added for i in range(len(s)) for j in range(i, len(s) + 1)}
    query = [rng.randint(0, 3) for _ in range(200)]
    for end, length in enumerate(automaton.matching_lengths(query), 1):
        assert tuple(query[end - length:end]) in known
        assert length == end or tuple(query[end - length - 1:end]) not in known


@pytest.mark.parametrize("span", [1, 2, 3, 5, 8, 13])
def test_doubled_ranks_tell_strings_apart(span):
    data = np.frombuffer(bytes(random.Random(5).choices(b"ab", k=300)), np.uint8)
    ranks = doubled_ranks(data, span)[:len(data) - span + 1].tolist()
    strings = [data[i:i + span].tobytes() for i in range(len(ranks))]
    assert len(set(zip(ranks, strings))) == len(set(ranks)) == len(set(strings))


@pytest.mark.parametrize("part", [50, 1 << 20])
def test_a_text_compared_with_itself_in_parts(part):
    rng = random.Random(4)
    passages = [bytes(rng.choices(b"abcdefgh ", k=rng.randint(10, 60))) for _ in range(12)]
    mixed = b"".join(rng.choice(passages)[rng.randint(0, 5):] for _ in range(80))
    for text in (mixed, b"a" * 400, b"ab" * 90 + mixed + b"ba" * 90, b"short", b""):
        rule = replace(_byte_rule(20, 1000), part=part, block=700)
        seen, expected = set(), []
        for i in range(len(text) - 19):
            expected.append(text[i:i + 20] in seen)
            seen.add(text[i:i + 20])
        again, (_, _, first, count) = rule.runs(np.frombuffer(text, np.uint8))
        assert again.tolist() == expected
        # The runs that are left hold every window that is new.
        left = {at + i for at, n in zip(first.tolist(), count.tolist()) for i in range(n)}
        assert left >= {i for i, known in enumerate(expected) if not known}
