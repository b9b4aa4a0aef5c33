"""Toxicity of texts, by a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.llm.frames import map_rows, real_id, texts
from thematic.llm.hashing import Stretches, byte_values, passages

_BITS = 20
_STEM = 5
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct hashes, below 2**20, of the text's lower-cased words and of their first five bytes."""
    found = []
    for passage in passages(text or ""):
        data = passage.lower().encode("utf-8", "replace")
        edges = np.diff(_LETTER[np.frombuffer(data, np.uint8)].astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        stretch = Stretches(byte_values(data))
        stems = starts[ends - starts > _STEM]
        found.append(np.unique(np.concatenate([stretch(starts, ends), stretch(stems, stems + _STEM)]) >> np.uint64(64 - _BITS)))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


@dataclass(frozen=True)
class FactorizationMachine:
    """Scores sets of features: a bias, a weight per feature, and a weight per pair of features.

    A pair's weight is the inner product of the two features' ``factors``. ``place`` gives
    a hashed term's feature, or -1 for a term that says nothing.
    """

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, terms: np.ndarray) -> np.ndarray:
        found = self.place[terms]
        return np.unique(found[found >= 0])

    def probability(self, text: str | None) -> float:
        own = self.features(hashed_terms(text))
        factors = self.factors[own]
        pairs = (factors.sum(axis=0)**2 - (factors**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[own].sum() + pairs, -30, 30))))


def fit(rows: list[np.ndarray], marked: np.ndarray, features: int, rank: int = 4, rounds: int = 300,
        decay: float = 1e-3, step: float = 0.05, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that predict ``marked`` from sets of features, by gradient descent (Adam)."""
    random = np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    feature = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    # Column 0 holds a feature's weight, the others its factors; the last row is the bias.
    values = np.zeros((features + 1, rank + 1))
    values[:-1, 1:] = random.normal(0, 0.05, (features, rank))
    mean, spread = np.zeros_like(values), np.zeros_like(values)

    def total(index, columns, size):
        return np.stack([np.bincount(index, column, size) for column in columns.T], axis=1)

    # Both classes weigh the same in sum, however rare one of them is.
    share = marked.mean() if len(rows) else 0.5
    balance = np.where(marked == 1, 1 - share, share) if 0 < share < 1 else np.ones(len(rows))
    balance = balance / max(balance.sum(), 1e-12)

    for t in range(1, rounds + 1):
        own = values[feature]
        sums = total(owner, own, len(rows))
        squares = total(owner, own[:, 1:]**2, len(rows)).sum(axis=1)
        score = values[-1, 0] + sums[:, 0] + ((sums[:, 1:]**2).sum(axis=1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - marked) * balance
        slope = np.concatenate([np.ones((len(own), 1)), sums[owner, 1:] - own[:, 1:]], axis=1) * error[owner, None]
        gradient = np.zeros_like(values)
        gradient[:-1] = total(feature, slope, features) + decay * values[:-1] / max(1, features)**0.5
        gradient[-1, 0] = error.sum()
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        values -= step * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return float(values[-1, 0]), values[:-1, 0], values[:-1, 1:]


def train(docs: DataFrame, labels: DataFrame, per_class: int = 8000, features: int = 4096, least: float = 5.0,
          id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Learn from about ``per_class`` labelled documents each with ``toxic`` 1 and 0 in ``labels(doc_id, toxic)``.

    Documents are picked by a hash of their id, and all are if a class has fewer. The up to ``features``
    hashed terms count whose share of toxic documents stands out by ``least`` standard errors or
    more. Null labels are unused, and of a repeated id the higher label holds. Without any label every score is 0.5.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    known = known.join(texts(docs, id_col, text_col).select("id").distinct(), "id", "left_semi")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    share = F.when(F.col("toxic") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    # At most about twice per_class rows, so every task can hold them.
    picked = texts(docs, id_col, text_col).join(F.broadcast(known.where(place < share)), "id")

    def split(rows):
        for toxic, text in rows:
            yield toxic, hashed_terms(text).tolist()

    held = stored(map_rows(picked.select("toxic", "text"), split, "toxic int, terms array<int>"), "labelled-terms")
    total = {row["toxic"]: row["count"] for row in held.groupBy("toxic").count().collect()}
    toxic, clean = (max(1, total.get(value, 0)) for value in (1, 0))
    counts = (held.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a + b >= 3"))
    both = (F.col("a") + F.col("b")) / (toxic + clean)
    telling = F.abs(F.col("a") / toxic - F.col("b") / clean) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / clean) + 1e-12)
    terms = [row["term"] for row in counts.select("term", telling.alias("telling")).where(F.col("telling") > least)
             .orderBy(F.col("telling").desc(), "term").limit(features).collect()]

    places = np.full(1 << _BITS, -1, np.int32)
    places[terms] = np.arange(len(terms))
    machine = FactorizationMachine(places, 0.0, np.zeros(len(terms)), np.zeros((len(terms), 1)))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def place_terms(rows):
        for toxic, found in rows:
            yield toxic, shared.value.features(np.array(found, np.int64)).tolist()

    known_rows = sorted(tuple(row) for row in map_rows(held, place_terms, "toxic int, features array<int>").collect())
    return FactorizationMachine(places, *fit([np.array(row[1], np.int64) for row in known_rows],
                                             np.array([row[0] for row in known_rows], np.float64), len(terms)))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1.

    The score depends on which terms a text holds, not on their number or order, so clean
    passages don't hide a toxic one. Null and empty texts get the score of a text
    without a telling term; repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(rows):
        for key, text in rows:
            yield key, shared.value.probability(text)

    return map_rows(texts(docs, id_col, text_col), score, "id long, score double").select(real_id().alias("doc_id"), "score")
