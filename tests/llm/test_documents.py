"""Encoding, packing, sharding, fingerprints, links, languages and quality rules on small texts."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from thematic.llm import jobs, similarity
from thematic.llm.components import components
from thematic.llm.encoding import encode_pieces
from thematic.llm.fingerprints import WeightedSampler, fingerprints_with_edits
from thematic.llm.hashing import stretch_values, word_bounds
from thematic.llm.language import identify, least_likelihood, part_of, train
from thematic.llm.lines import remove_repeated_lines
from thematic.llm.packing import multiway_differencing, pack_sequences
from thematic.llm.quality import certified_rules, rejects_few, strictest_cutoff
from thematic.llm.sharding import balanced_shards
from thematic.llm.similarity import block_count, jaccard_join
from thematic.llm.vocab import BytePairEncoder

KIND = "doc_id long, text string, id string, part int"
ODD = ["", None, " ", "  two  spaces ", "a\n \n b", "tab\tend ", "<s> <|endoftext|> ▁x", "zero\0byte", "日本語 text 😀", "x" * 5000,
       "plain words here", "plain words here"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(ODD)], KIND)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(odd):
    import sentencepiece

    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in encode_pieces(odd, model).collect():
        ids = library.encode(ODD[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_packing_places_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    rows = pack_sequences(odd, vocabulary, length=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        texts[row.doc_id].append((row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(ODD):
        at, ids = 0, []
        for start, piece in sorted(texts[i]):
            assert start == len(ids)
            ids += piece
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_added_tokens_get_the_ids_of_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    for text in ["<|endoftext|>", "one  <|endoftext|><|endoftext|>  two\n<|endoftext|", "a \x1c<|endoftext|>\0 b", "<|endoftext|>'s"]:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and 50256 in ids


def test_differencing_balances():
    sizes = random.Random(1).choices(range(1, 100), k=200)
    sums = np.bincount(multiway_differencing(sizes, 7), sizes, 7)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 5


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(2)
    rows = [(i * 3, "é" * rng.randint(0, 50), "clash", 1) for i in range(500)] + [(None, None, "clash", 1)]
    got = sorted(balanced_shards(spark.createDataFrame(rows, KIND), 8).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in got) / 8) <= 101


def test_sampler_estimates_weighted_jaccard():
    rng = np.random.default_rng(3)
    terms = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    sampler = WeightedSampler(samples=2000)
    near = (sampler.signature(terms[:200], a[:200]) == sampler.signature(terms[100:], b[100:])).mean()
    least, most = np.minimum(a[100:200], b[100:200]).sum(), np.maximum(a[100:200], b[100:200]).sum()
    assert abs(near - least / (most + a[:100].sum() + b[200:].sum())) < 0.04


def test_word_hashes_do_not_depend_on_the_passages_they_are_made_in():
    rng = random.Random(4)
    data = " ".join("x" * rng.randint(1, 40) + rng.choice("abc") for _ in range(300)).encode()
    starts, ends = word_bounds(data)
    whole = stretch_values(data, starts, ends)
    assert len(set(whole.tolist())) == len(set(data.split()))
    for size in (1, 30, 500):
        assert stretch_values(data, starts, ends, size).tolist() == whole.tolist()
    assert len(stretch_values(b"", *word_bounds(b""))) == 0


def test_fingerprints_of_empty_tables_and_single_or_repeated_ids(spark):
    assert fingerprints_with_edits(spark.createDataFrame([], KIND)).count() == 0
    alone = fingerprints_with_edits(spark.createDataFrame([(7, "one two", "clash", 1)], KIND)).collect()
    assert [(r.doc_id, r.edited) for r in alone] == [(7, "one one")]
    rows = [(5, "aaaa", "clash", 1), (5, "bbbb", "clash", 1), (None, "cccc", "clash", 1), (9, "dddd", "clash", 1)]
    got = {r.edited for r in fingerprints_with_edits(spark.createDataFrame(rows, KIND)).collect()}
    assert got == {"ccaa", "aabb", "bbdd", "ddcc"}


def test_fingerprints_use_the_next_document(spark, odd):
    got = {r.doc_id: r for r in fingerprints_with_edits(odd).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        text, following = text or "", ODD[(i + 1) % len(ODD)] or ""
        half = len(text) // 2
        assert got[i].edited == text[:len(text) - half] + following[:half]
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_next == 1.0


def test_links_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"t{rng.randint(0, 500)}" for _ in range(80)]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(80)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += [texts[0], "short", "short", "", None]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    grams = []
    for text in texts:
        words = (text or "").split()
        grams.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    got = {r.doc_id: r for r in jaccard_join(spark.createDataFrame(rows, KIND), recall=0.999999).collect()}
    for i, own in enumerate(grams):
        linked = [j for j, other in enumerate(grams) if j != i and own and len(own & other) >= 0.8 * len(own | other)]
        assert got[i].n_links == len(linked)
        assert all(got[j].class_id == got[i].class_id <= i for j in linked)
        assert linked or got[i].class_id == i


def test_links_of_a_template_with_many_variants(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MOST_GRAMS", 50_000)
    rng = random.Random(6)
    texts = []
    for i in range(700):
        words = [f"t{j}" for j in range(150)]
        for place in rng.sample(range(150), rng.randint(1, 2)):
            words[place] = f"own{i}"
        texts.append(words)
    places = {}
    held = np.zeros((len(texts), 20_000), np.float32)
    for i, words in enumerate(texts):
        for j in range(146):
            held[i, places.setdefault(tuple(words[j:j + 5]), len(places))] = 1
    shared = held @ held.T
    size = held.sum(axis=1)
    links = (shared >= 0.8 * (size[:, None] + size - shared) - 1e-6).sum(axis=1) - 1
    assert len(set(links.tolist())) > 10  # not all are linked
    rows = [(i, " ".join(words), "clash", 1) for i, words in enumerate(texts)]
    got = {r.doc_id: (r.n_links, r.class_id) for r in jaccard_join(spark.createDataFrame(rows, KIND), recall=1 - 1e-9).collect()}
    assert got == {i: (n, 0) for i, n in enumerate(links.tolist())}


def test_large_buckets_copy_each_member_a_few_times(spark):
    sizes = spark.createDataFrame([(2, 100), (1000, 10**5), (3000, 10**5), (10**5, 10**7), (10, 10**7)], "members long, grams long")
    assert [r[0] for r in sizes.select(block_count(sizes.members, sizes.grams)).collect()] == [1, 1, 3, 23, 5]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_mixed_text_gets_both_languages(spark):
    rng = random.Random(6)
    vocabulary = {"aa": ["bada", "gabo", "dobag", "abad"], "bb": ["kilsi", "silki", "tikes", "esik"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=40)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, rows[0][1]), (2, rows[1][1]), (3, f"{rows[0][1]} {rows[1][1]} {rows[2][1]}"), (4, None), (5, "12 !"), (6, ""), (7, "½ ² Ⅷ 12")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "aa", "und", "und", "und", "und"]
    assert got[3].score == pytest.approx(2 / 3, abs=0.02) and len(got[3].languages) == 2


def test_every_labelled_text_counts(spark):
    rng = random.Random(8)
    rows = [("aa", " ".join(rng.choices(["bada", "gabo", "dobag", "abad"], k=rng.randint(2, 9)))) for _ in range(9000)]
    rows += [("bb", f"kilsi {i}") for i in range(20)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = train(labelled)
    # One n-gram begins at each byte of the text and of the blanks around it, but for the last three.
    assert model.names == ["aa", "bb"]
    assert model.totals.tolist() == [sum(len(text) + 1 for lang, text in rows if lang == name) for name in model.names]
    reached = sorted(model.fit(text, lang)[1] for lang, text in rows)
    for missed in (0, 0.001, 0.5):
        assert least_likelihood(labelled, model, missed) == reached[int(missed * len(rows))]
    assert least_likelihood(labelled.where("text = ''"), model) == float("-inf")


def test_a_sample_of_very_many_is_not_empty(spark):
    texts = spark.range(200_000).selectExpr("string(id) text")
    assert texts.where(part_of(0, 10**10)).count() == 0
    # As of ten billion documents, 4,000 in 200,000 is a fiftieth.
    assert 3600 < texts.where(part_of(2 * 10**8, 10**10)).count() < 4400
    # A share below one in a million still tells hashes apart.
    least = min(r.h for r in texts.selectExpr("xxhash64(text) / double(18446744073709551616) + 0.5 h").collect())
    assert texts.where(part_of(int(least * 10**18) + 10**9, 10**18)).count() >= 1


def test_lines_whatever_other_columns_say(spark):
    rows = [(i, "one\ntwo\nthree\nfour " + "x" * i, "a", "b") for i in range(3)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, LINES string, lines_removed string")).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, *rows[0][1:]), *[(i, "four " + "x" * i, "a", "b") for i in (1, 2)]]


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.predicted_languages(spark, folder).where("held_out")
    truth = jobs.documents(spark, folder).select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in got.join(truth, "doc_id").collect()]
    assert sum(right) / len(right) > 0.98


def test_binomial_cutoffs():
    # With no rejection among 100, a rate of 3% is ruled out at 5% (0.97**100 = 0.048), 2.9% is not.
    assert rejects_few(0, 100, 0.03, 0.05) and not rejects_few(0, 100, 0.029, 0.05)
    assert strictest_cutoff({5: 990, 50: 5, 400: 1}, 0.01, 0.05) in range(51, 401)
    assert strictest_cutoff({5: 10}, 0.01, 0.05) is None


def test_the_bound_is_the_exact_binomial_one():
    for total, rejected, rate in [(50, 0, 0.05), (300, 2, 0.02), (1000, 11, 0.02), (1000, 30, 0.02), (4000, 61, 0.02), (5, 5, 0.9)]:
        seen = sum(math.comb(total, i) * rate**i * (1 - rate)**(total - i) for i in range(rejected + 1))
        for error in (0.9 * seen, 1.1 * seen):
            if error < 0.4:
                assert rejects_few(rejected, total, rate, error) == (seen <= error)
    # A hundred million labels are certified at once.
    assert strictest_cutoff({0: 98_500_000, **{v: 1500 for v in range(1, 1001)}}, 0.02, 0.01) == 1


def test_few_labels_in_each_of_four_languages_certify_the_rules(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{'#' * 5 * (i >= 1200)}{rng.randint(0, 10**6)}" for _ in range(60)), f"l{i % 4}") for i in range(1220)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1200)], "doc_id long, quality int, toxic int")
    got = certified_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept for r in got if r.doc_id < 1200) and not any(r.kept for r in got if r.doc_id >= 1200)


def test_quality_rules_keep_good_documents(spark):
    rng = random.Random(7)
    def text(marks):
        return " ".join(f"{'#' * marks}{rng.randint(0, 10**6)}" for _ in range(60))
    rows = [(i, text(0), "en", "c") for i in range(1500)] + [(i, text(5), "en", "c") for i in range(1500, 1510)]
    rows += [(2000, None, None, "c"), (2001, "one two", "en", "c"), (2002, "a b c " * 40, "en", "c")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1500)] + [(2001, None, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    got = {r.doc_id: r for r in certified_rules(docs, labels).collect()}
    assert all(got[i].kept for i in range(1500)) and not any(got[i].kept for i in range(1500, 1510))
    assert [got[i].base_failed for i in (2000, 2001, 2002)] == [True] * 3
    assert (got[2002].n_words, got[2002].n_repeat_words, got[1500].n_symbols) == (120, 120, 300)
    assert certified_rules(docs.limit(0), labels).count() == 0
