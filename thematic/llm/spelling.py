"""Spelling variants: words one edit apart, grouped under the commonest of them."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.llm.frames import map_rows
from thematic.llm.hashing import mix, passages

# Letters of Latin-1 in lower case, every other character as a space.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256))
_HELD_WORDS = 300_000


def letter_runs(text: str) -> list[bytes]:
    """The text's runs of letters up to U+00FF, one byte per letter, with A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, n)``: every run of ``shortest`` or more letters and how often the texts hold it."""
    def count(rows):
        held: Counter[bytes] = Counter()
        for (text,) in rows:
            for passage in passages(text or ""):
                held.update(letter_runs(passage))
                if len(held) > _HELD_WORDS:
                    yield from words_of(held)
                    held.clear()
        yield from words_of(held)

    def words_of(held):
        return ((word.decode("latin-1"), n) for word, n in held.items() if len(word) >= shortest)

    return (map_rows(docs.select(F.col(f"`{text_col}`").cast("string")), count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@cache
def _element(letter: str, nth: int, parts: int) -> tuple[int, int]:
    """The part of a word's ``nth`` such letter, and its 64-bit hash."""
    return (ord(letter) + 3 * nth) % parts, int(mix(np.array([64 * ord(letter) + nth], np.uint64))[0])


def signatures(word: str, parts: int) -> tuple[list[int], list[int], list[int]]:
    """The word's signatures for words of its own length, for longer and for shorter ones.

    A word is a binary vector: does it hold letter x at least i times? One
    replaced letter changes two places of the vector, an inserted or deleted one
    a single place. The places are dealt to ``parts``; leaving out every two parts (or
    every one) leaves some signature on which two such words agree.
    """
    sums, seen = [0] * parts, Counter()
    for letter in word:
        seen[letter] += 1
        part, value = _element(letter, seen[letter], parts)
        sums[part] += value
    whole, size = sum(sums), len(word)

    def sign(rest: int, left_out: int, length: int) -> int:
        return hash((rest & (2**64 - 1), left_out, length))

    return ([sign(whole - sums[i] - sums[j], parts * i + j, size) for i, j in combinations(range(parts), 2)],
            [sign(whole - sums[i], parts * parts + i, size) for i in range(parts)],
            [sign(whole - sums[i], parts * parts + i, size - 1) for i in range(parts)])


def near_words(words: DataFrame, parts: int = 6) -> DataFrame:
    """``(word, n, near, near_n)`` for all ordered pairs of ``words(word, n)`` one edit apart.

    Words meet on their ``signatures`` in an equi-join, and each meeting is verified
    by edit distance inside the join. No pair is missed.
    """
    def sign(rows):
        for word, n in rows:
            yield word, n, *signatures(word, parts)

    signed = stored(map_rows(words.select("word", "n"), sign,
                             "word string, n long, same array<long>, longer array<long>, shorter array<long>"), "word-signatures")
    one = signed.select(F.explode(F.concat("same", "longer")).alias("signature"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    two = signed.select(F.explode(F.concat("same", "shorter")).alias("signature"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = stored(one.join(two, "signature").where(once & (F.levenshtein("a", "b", 1) == 1))
                   .select("a", "a_n", "b", "b_n").distinct(), "near-words")
    return pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every row of ``forms(word, form)``: where its chain of forms ends.

    Every round doubles the steps that a word has taken along its chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.toDF("root", "next")
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, text_col: str = "text") -> DataFrame:
    """Find the usual spelling of every word that the texts hold ``fewest`` times or more.

    Returns one row per word: ``word, form, root, n, n_near, form_n``. A word is a
    run of ``shortest`` or more letters up to U+00FF, with A to Z in lower case; ``n`` counts it over all
    texts and ``n_near`` the words one edit away. Its ``form`` is the commonest of
    these (of equals, the first in code-point order) if it is at least twice as common as the
    word, else null. ``root`` is where the chain of forms ends, the word itself without one.

    Null and empty texts hold no words, repeated rows count each time, and an
    empty table gives no rows. Other columns of ``docs`` are not looked at.
    """
    words = stored(count_words(docs, shortest, text_col).where(F.col("n") >= fewest), "words")
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    known = stored(words.join(near, "word", "left").withColumn("best_n", -F.col("best.less"))
                   .withColumn("usual", F.col("best_n") >= 2 * F.col("n"))
                   .select("word", F.when(F.col("usual"), F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), F.col("best_n")).alias("form_n")),
                   "word-forms")
    roots = _last_forms(known.where("form is not null"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
