"""Spelling variants, ranked search and toxicity, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from thematic.llm import jobs
from thematic.llm.search import PostingBlocks, rank_documents
from thematic.llm.spelling import spelling_variants
from thematic.llm.toxicity import fit, score_toxicity, train

KIND = "doc_id long, text string, word string, n int, id string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 1, "clash") for i, text in enumerate(texts)], KIND)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(1)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abcé×", k=rng.randint(4, 8)))
        words += [word] * rng.randint(1, 40)
        for _ in range(4):
            at = rng.randrange(len(word))
            typo = word[:at] + rng.choice(["", "d", "Z", word[at] * 2]) + word[at + 1:]
            words += [typo] * rng.randint(1, 12)
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n", "Ā"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "x" * 3]
    counts = Counter(w for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
                     if len(w := run.encode().lower().decode()) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    want = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= 2 * n else None
        want[word] = [form, None, n, len(near), counts[form] if form else None]
    for word in want:
        root = word
        while want[root][0]:
            root = want[root][0]
        want[word][1] = root
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling_variants(table(spark, texts)).collect()}
    assert got == want and any(w[0] and w[0] != w[1] for w in want.values())
    assert spelling_variants(table(spark, ["none", None]).limit(0)).count() == 0


def best_documents(texts, queries, size):
    """The ranking computed plainly, from the definition of the score."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    held = [Counter(terms(text)) for text in texts]
    docs, words = sum(bool(c) for c in held), sum(c.total() for c in held)
    holders = Counter(term for c in held for term in c)
    want = []
    for key, query in queries:
        found = []
        for i, own in enumerate(held):
            m = 10 + 90 * own.total() * docs // words
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(terms(query)) if own[t])
            if score:
                found.append((-score, i))
        want += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:size], 1)]
    return want


def test_search_matches_the_plain_ranking(spark):
    rng = random.Random(2)
    vocabulary = ["the", "Of", "a1", "日本", "é", *[f"w{i}" for i in range(200)]]
    shares = [100, 80, 20, 5, 5, *[1 + i % 7 for i in range(200)]]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, shares, k=rng.randint(1, 60))) for _ in range(400)]
    texts += texts[:30] + [None, "", "!?", " ".join(rng.choices(vocabulary, k=30_000))]
    queries = [(i, " ".join(rng.choices(vocabulary, shares, k=rng.randint(1, 25)))) for i in range(30)] + [(90, None), (91, "unheard"), (92, "THE!")]
    asked = spark.createDataFrame([(key, text, 0) for key, text in queries], "item_id long, text string, rank int")
    got = sorted(tuple(r) for r in rank_documents(table(spark, texts), asked, 7).collect())
    assert got == sorted(best_documents(texts, queries, 7))
    assert rank_documents(table(spark, texts).limit(0), asked).count() == 0
    assert rank_documents(table(spark, texts), asked.limit(0)).count() == 0


def test_blocks_are_skipped_without_losing_a_document():
    # 40 groups of 25 documents share a frequent term; each group has five terms of its own.
    rng = np.random.default_rng(3)
    group = rng.permutation(np.repeat(np.arange(40), 25))
    impacts = np.where((np.arange(201) - 1) // 5 == group[:, None], rng.integers(50, 100, (1000, 201)), 0)
    impacts[:, 0] = rng.integers(1, 50, 1000)
    blocks, read = PostingBlocks(impacts), []
    for own in range(40):
        terms = np.array([0, *range(5 * own + 1, 5 * own + 6)])
        scores = impacts[:, terms].sum(axis=1)
        want = sorted(zip((-scores).tolist(), range(1000)))[:10]
        assert blocks.improve(terms, np.arange(1000), [], 10) == want
        rows, starts, summaries = blocks.of(0)
        sizes = np.diff(starts, append=len(rows))
        assert (impacts[rows] <= np.repeat(summaries, sizes, axis=0)).all()
        read.append(sizes[summaries[:, terms].sum(axis=1) >= -want[-1][0]].sum() / len(rows))
    assert np.mean(read) < 0.5


def test_the_machine_learns_what_only_pairs_tell():
    # Toxic is an insult (0) together with a group (1); each of them alone is not.
    rng = np.random.default_rng(4)
    rows = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(2000)]
    marked = np.array([float(0 in row and 1 in row) for row in rows])
    bias, weights, factors = fit(rows, marked, 6)

    def score(*own):
        own = list(own)
        return bias + weights[own].sum() + sum(factors[a] @ factors[b] for a in own for b in own if a < b)
    assert score(0, 1) > 0 and score(0, 1, 3) > 0 and max(score(0), score(1), score(2, 3), score(0, 4), score(1, 5)) < 0


def test_toxic_words_are_found_in_long_texts(spark):
    rng = random.Random(5)
    def clean(n):
        return " ".join(f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(n))
    texts = [clean(30) + (" blockhead nitwit" if i % 4 == 0 else "") for i in range(400)]
    asked = texts + [clean(30_000) + " blockhead " + clean(9) + " Nitwit!", clean(30_000), None, "", "12 !"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, asked), train(table(spark, texts), labels)).collect()}
    assert [got[i] >= 0.5 for i in range(405)] == [i % 4 == 0 for i in range(400)] + [True, False, False, False, False]
    empty = train(table(spark, texts).limit(0), labels)
    assert {r.score for r in score_toxicity(table(spark, ["x", None]), empty).collect()} == {0.5}


def test_held_out_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = jobs.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted for r in got if r.toxic) >= 0.8 * sum(r.toxic for r in got)
    assert sum(r.predicted for r in got if not r.toxic) <= 0.02 * len(got)
