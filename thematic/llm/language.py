"""The languages of a text, as a mixture inferred from n-gram likelihoods."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from thematic.execution import stored
from thematic.llm.frames import map_columns, map_rows, real_id, texts
from thematic.llm.hashing import word_bounds

UNKNOWN = "und"
_BUCKETS = 1 << 16


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the four-byte grams of the lower-cased words, and where each word's grams begin."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").split()) + b"   "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    packed = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    starts, _ = word_bounds(data)
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(16), starts - 1


@dataclass(frozen=True)
class LanguageModel:
    """Log likelihoods of n-gram buckets, one column per language in ``names``."""

    names: list[str]
    logs: np.ndarray
    totals: np.ndarray

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The text's languages with their shares, largest first; empty without a letter."""
        return self.fit(text)[0]

    def fit(self, text: str | None, learned_as: str | None = None) -> tuple[list[tuple[str, float]], float]:
        """The text's ``mixture`` and its log likelihood per n-gram under it.

        With ``learned_as``, the text's own n-grams are first taken out of that
        language's counts, as if it had not been learned from.
        """
        if not self.names or not _has_letter(text):
            return [], -np.inf
        grams, starts = _grams(text)
        logs = self.logs[grams]
        if learned_as is not None:
            column = self.names.index(learned_as)
            used, place, own = np.unique(grams, return_inverse=True, return_counts=True)
            total = self.totals[column] + 0.5 * _BUCKETS
            rest = np.maximum(np.exp(self.logs[used, column].astype(np.float64)) * total - own, 0.5)
            logs[:, column] = np.log(rest / max(total - len(grams), 0.5 * _BUCKETS))[place]
        words = np.add.reduceat(logs, starts, axis=0).astype(np.float64)
        top = words.max(axis=1)
        likely = np.exp(np.maximum(words - top[:, None], -60))
        penalty = 0.5 * np.log(len(words) + 1)

        def fit(columns):
            """Expectation-maximisation of the shares of these languages; their log likelihood."""
            part = likely[:, columns]
            share = np.full(len(columns), 1 / len(columns))
            for _ in range(30):
                joint = part * share
                new = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
                done = np.abs(new - share).max() < 1e-3
                share = new
                if done:
                    break
            return share, float(np.log(part @ share).sum())

        # Every further language costs a free share and the choice of its name.
        cost = penalty + np.log(len(self.names)) + 2
        order = list(range(len(self.names)))
        share, everything = fit(order)
        order = np.argsort(-share, kind="stable").tolist()
        single = int(words.sum(axis=0).argmax())
        chosen, shares, best = [single], np.ones(1), float(np.log(likely[:, single]).sum())
        likelihood = best
        for size in range(2, len(order) + 1):
            if everything - (size - 1) * cost <= best:
                break
            share, fitted = fit(order[:size])
            if fitted - (size - 1) * cost > best:
                chosen, shares, best = order[:size], share, fitted - (size - 1) * cost
                likelihood = fitted
        found = sorted(zip(shares.tolist(), (self.names[i] for i in chosen)), key=lambda x: (-x[0], x[1]))
        return [(name, min(1.0, part)) for part, name in found], (likelihood + float(top.sum())) / len(grams)


def part_of(wanted: int, size: int) -> Column:
    """Whether a ``text`` belongs to about ``wanted`` of ``size``, picked by its hash, however many there are."""
    return F.xxhash64("text") / F.lit(2.0**64) + 0.5 < wanted / size


def _learned(labelled: DataFrame, per_language: int | None, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, text)`` of every labelled document, or of about ``per_language`` documents of each language."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    if per_language is None:
        return rows
    picked = F.lit(False)
    for name, size in rows.groupBy("lang").count().collect():
        picked = picked | ((F.col("lang") == name) & ((per_language >= size) | part_of(per_language, size)))
    return rows.where(picked)


def train(labelled: DataFrame, per_language: int | None = None, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit n-gram likelihoods on every labelled document.

    With ``per_language``, about that many documents of each language are used,
    picked by a hash of their text; a language with fewer is used whole. Rows with a
    null label or text are unused. One table of n-gram counts per language, of
    fixed size, comes back to the driver.
    """
    def count(batch):
        held: dict[str, np.ndarray] = {}
        for lang, text in batch:
            counts = held.setdefault(lang, np.zeros(_BUCKETS, np.int64))
            counts += np.bincount(_grams(text)[0], minlength=_BUCKETS)
        for lang, counts in held.items():
            used = np.flatnonzero(counts)
            yield [lang] * len(used), used, counts[used]

    found = {}
    rows = _learned(labelled, per_language, lang_col, text_col)
    table = map_columns(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    for row in table.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).toLocalIterator():
        found[row["lang"]] = np.array(row["buckets"]), np.array(row["counts"])
    names = sorted(found)
    counts = np.zeros((_BUCKETS, len(names)))
    for i, name in enumerate(names):
        buckets, counts[buckets, i] = found[name]
    totals = counts.sum(axis=0)
    return LanguageModel(names, np.log((counts + 0.5) / (totals + 0.5 * _BUCKETS)).astype(np.float32), totals)


def _value_at(values: DataFrame, share: float) -> float:
    """The ``value`` that this share of the rows come before in ascending order; minus infinity without rows.

    Rows are counted by thousandths first, so that only the values within one of them are told apart.
    """
    rank, value = int(share * values.count()), -np.inf
    for part in (F.floor(F.col("value") * 1000), F.col("value")):
        for value, size in sorted(map(tuple, values.groupBy(part).count().collect())):
            if rank < size:
                break
            rank -= size
        values = values.where(part == value)
    return value


def least_likelihood(labelled: DataFrame, model: LanguageModel, missed: float = 0.001, per_language: int | None = None,
                     lang_col: str = "lang", text_col: str = "text") -> float:
    """The log likelihood per n-gram that all but a share ``missed`` of the labelled texts reach.

    ``labelled`` and ``per_language`` are those of ``train``; every text that it learned from
    is judged as if the model had not seen it.
    """
    if not model.names:
        return -np.inf
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def judge(rows):
        for lang, text in rows:
            found, likelihood = shared.value.fit(text, lang)
            if found:
                yield (likelihood,)

    judged = map_rows(_learned(labelled, per_language, lang_col, text_col), judge, "value double")
    return _value_at(stored(judged, "likelihoods"), missed)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``doc_id, lang_pred, score, languages``: every text's languages and their shares.

    A text is a mixture of languages, word by word. The set of languages is the
    one with the best likelihood after a penalty for each further language;
    ``lang_pred`` is the largest of them and ``score`` its share. Null texts and texts without
    a letter get ``und`` with score 0, as does every text when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(rows):
        for key, text in rows:
            found = shared.value.mixture(text)
            yield key, *(found[0] if found else (UNKNOWN, 0.0)), found

    return (map_rows(texts(docs, id_col, text_col), predict,
                     "id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>")
            .select(real_id().alias("doc_id"), "lang_pred", "score", "languages"))


def of_known_language(docs: DataFrame, model: LanguageModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in languages that ``model`` has learned.

    Its log likelihood per n-gram under its mixture is ``least`` or more. When
    nothing was learned, every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def is_known(text):
        if not shared.value.names:
            return _has_letter(text)
        found, likelihood = shared.value.fit(text)
        return bool(found) and likelihood >= least

    def keep(batches):
        for batch in batches:
            known = [is_known(text.as_py()) for text in batch.column(place)]
            yield batch.filter(pa.array(known, pa.bool_()))

    # Plain names inside: a column's name may hold a dot.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)
