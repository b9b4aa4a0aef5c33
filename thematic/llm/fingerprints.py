"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from thematic.llm.frames import map_rows, real_id, texts
from thematic.llm.hashing import mix, shingles

SAMPLES = 64
_ROWS = 1 << 14


class WeightedSampler:
    """Signatures whose share of equal slots estimates the generalised Jaccard similarity.

    For each slot, a term ``g`` of weight ``w`` draws ``r`` and ``c`` from
    Gamma(2, 1) and ``b`` from the unit interval, sets ``t = floor(ln w / r + b)`` and
    competes with ``ln c - r (t + 1 - b)``; the least value puts ``(g, t)`` in the slot.
    The draws depend on the term and the slot alone. They come from two seeded
    tables that the halves of the term's hash index, so nothing is kept per term.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        random = np.random.default_rng(seed)
        shape = (samples, _ROWS)
        self._r = random.gamma(2, 1, shape).astype(np.float32)
        self._log_c = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self._b = random.random(shape, np.float32)
        self._single = self._r * (1 - self._b)
        self._samples = np.arange(samples)

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 16-bit slot per sample, for distinct term hashes and their weights."""
        best = np.full(len(self._samples), np.inf, np.float32)
        slots = np.zeros(len(self._samples), np.uint64)
        for at in range(0, len(terms), 4096):
            term, weight = terms[at:at + 4096], weights[at:at + 4096]
            one, two = (term & np.uint64(_ROWS - 1)).astype(np.int64), (term >> np.uint64(50)).astype(np.int64)
            value = self._log_c.take(two, 1) - self._single.take(one, 1)
            heavy = np.flatnonzero(weight > 1)
            level = np.zeros(value.shape if len(heavy) else (len(value), 1), np.uint64)
            if len(heavy):
                r, b = self._r.take(one[heavy], 1), self._b.take(one[heavy], 1)
                t = np.floor(np.log(weight[heavy]).astype(np.float32) / r + b)
                value[:, heavy] = self._log_c.take(two[heavy], 1) - r * (t + 1 - b)
                level[:, heavy] = t.astype(np.uint64)
            least = value.argmin(axis=1)
            low = value[self._samples, least]
            better = low < best
            best[better] = low[better]
            picked = mix(term[least] + level[self._samples, least if len(heavy) else 0])
            slots[better] = picked[better]
        return (slots >> np.uint64(48)).astype(np.uint16)

    def of_text(self, text: str, words: int = 5) -> np.ndarray:
        """The signature of a text's runs of ``words`` words, weighted by their number."""
        terms, weights = np.unique(shingles(text.encode("utf-8", "replace"), words), return_counts=True)
        return self.signature(terms, weights)


def _next_in_order(docs: DataFrame) -> DataFrame:
    """``(block, ahead, id, text)``: blocks of consecutive ids, each with the row that follows it.

    Blocks are the partitions of a range partitioning of the ids alone; the driver
    holds the first id of each. The first row behind a block is sent to it
    as well, marked ``ahead``; behind the last block comes the first row of all.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.select("id").repartitionByRange(parts, "id").withColumn("part", F.spark_partition_id())
    firsts = placed.groupBy("part").agg(F.min("id").alias("low")).collect()
    starts = np.array(sorted(row.low for row in firsts), np.int64)

    def homes_of(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy()
        block = np.searchsorted(starts, ids, "right") - 1
        before = np.where(starts[block] == ids, (block - 1) % max(1, len(starts)), -1)
        return pd.Series([[2 * own] if other < 0 else [2 * own, 2 * other + 1]
                          for own, other in zip(block.tolist(), before.tolist())], dtype=object)

    homes = F.pandas_udf(homes_of, "array<long>")
    return (docs.select(F.explode(homes("id")).alias("home"), "id", "text")
            .select(F.expr("home div 2").alias("block"), (F.col("home") % 2).alias("ahead"), "id", "text"))


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and the same document with its second half overwritten.

    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``. In the edited text, the last half of the characters (rounded
    down) gives way to as many characters, or all, from the start of the next
    document in ascending id; after the last document comes the first. The last
    two columns are the share of slots in which two fingerprints agree: with
    the edited text, and with the next document.

    Documents travel once, in blocks of neighbouring ids, and each is
    fingerprinted as it passes. A null text is empty, a text of fewer than five
    words is one term, and texts without words share a fingerprint. Rows with
    equal ids follow each other in the order of their texts.
    """
    placed = _next_in_order(texts(docs, id_col, text_col).select("id", F.coalesce("text", F.lit("")).alias("text")))
    order = ["block", "ahead", "id", "text"]

    def sign(rows):
        sampler = WeightedSampler()

        def result(held, text, slots):
            key, own, own_slots = held
            half = len(own) // 2
            edited = own[:len(own) - half] + text[:half]
            edited_slots = sampler.of_text(edited)
            return (key, len(own), edited, own_slots.tobytes().hex(), edited_slots.tobytes().hex(),
                    float((own_slots == edited_slots).mean()), float((own_slots == slots).mean()))

        held = None
        for _, ahead, key, text in rows:
            if ahead and held is None:
                continue
            slots = sampler.of_text(text)
            if held is not None:
                yield result(held, text, slots)
            held = None if ahead else (key, text, slots)

    return (map_rows(placed.repartition("block").sortWithinPartitions(*order), sign,
                     "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double")
            .select(real_id().alias("doc_id"), "n_chars", "edited", "fingerprint", "edited_fingerprint",
                    "near_edited", "near_next"))
