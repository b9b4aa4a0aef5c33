"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.llm.frames import map_rows, real_id
from thematic.llm.hashing import Stretches, word_values

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANKS = " \t\n\v\f\r"

# Each rule's value as a percentage of its usual limit for prose; large values are
# bad. The limits are one markup character in ten words, 30% repeated lines, 20%
# repeated words, and words of ten or of three characters on average. One cutoff
# for all rules, moved from TOP down to LIMIT, makes them stricter together.
TOP, LIMIT = 1000, 100
RULES = {
    "symbols": "1000 * n_symbols / n_words",
    "repeated_lines": "1000 * n_dup_lines / (3 * n_lines)",
    "repeated_words": "500 * n_repeat_words / n_words",
    "long_words": "10 * word_chars / n_words",
    "short_words": "300 * n_words / word_chars",
}


def text_measures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and counts over each whole text; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, markup
    characters; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an
    earlier line; ``n_repeat_words``, words in a run of three that the text has twice.
    """
    def measure(rows):
        for *kept, text in rows:
            text = text or ""
            data = text.encode("utf-8", "replace")
            words = word_values(data)
            again = np.zeros(len(words) + 1, np.int64)
            if len(words) > 2:
                _, group, count = np.unique(Stretches(words).windows(3), return_inverse=True, return_counts=True)
                first = np.flatnonzero(count[group] > 1)
                again[first] += 1
                np.add.at(again, np.minimum(first + 3, len(words)), -1)
            lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
            yield (*kept, len(words), len(text) - sum(map(text.count, _BLANKS)),
                   int(_SYMBOLS[np.frombuffer(data, np.uint8)].sum()), len(lines), len(lines) - len(set(lines)),
                   int((np.cumsum(again)[:-1] > 0).sum()))

    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return map_rows(docs.select(*keep, F.col(text_col).cast("string")), measure,
                    f"{kinds}, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def rejects_few(rejected: int, total: int, rate: float, error: float) -> bool:
    """Whether a true rejection rate above ``rate`` is ruled out, but for a chance of ``error``.

    The exact binomial test: with that rate, at most ``rejected`` of ``total``
    would be seen with probability ``error`` or less.
    """
    # From the expected number on, at most that many are seen about half the time or more.
    if not total or rejected >= total * rate:
        return error >= 1
    top = (math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
           + rejected * math.log(rate) + (total - rejected) * math.log1p(-rate))
    # The terms shrink from the last one down; the sum stops where they no longer count.
    whole, term = 1.0, 1.0
    for i in range(rejected, 0, -1):
        term *= i * (1 - rate) / ((total - i + 1) * rate)
        whole += term
        if term < 1e-17:
            break
    return top + math.log(whole) <= math.log(error)


def strictest_cutoff(counts: dict[int, int], rate: float, error: float, least: int = 1) -> int | None:
    """The lowest value to reject from, ``least`` or more, given the number of good documents by value.

    Cutoffs are tested from the mildest to the strictest and the first failure
    ends the search, so one error budget covers the whole sequence. None if even
    the mildest fails, as with too few labels.
    """
    total, rejected, found = sum(counts.values()), 0, None
    for value in range(TOP, least - 1, -1):
        more = counts.get(value, 0)
        rejected += more
        if (found is None or more) and not rejects_few(rejected, total, rate, error):
            break
        found = value
    return found


def certified_rules(docs: DataFrame, labels: DataFrame, rate: float = 0.02, error: float = 0.05,
                    stratum_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply rules that reject at most ``rate`` of the good documents of every stratum.

    Returns one row per document: ``doc_id``, the counts of ``text_measures``,
    ``base_failed`` (fewer than 50 words, or over half of them repeated) and ``kept``.

    ``labels(doc_id, quality, toxic)`` marks good documents with quality 1 and
    toxic 0. A document's score is its worst rule's value. Per stratum, the strictest
    cutoff is taken whose exact binomial bound on labelled good documents holds
    ``rate`` for all rules together; the chance ``error`` that any promise fails is
    split over the strata (Bonferroni). Texts within every usual limit always stay.
    A stratum with too few labels gets no cutoff. Null strata form one stratum.
    Documents without words fail the base rule; labels with null values are unused.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                         F.col(text_col).alias("text"))
    measured = stored(text_measures(source, ["id", "stratum"]), "text-measures")
    values = [F.coalesce(F.floor(F.expr(f"try_divide({top}, {bottom})")), F.lit(0))
              for top, bottom in (rule.split(" / ") for rule in RULES.values())]
    score = F.least(F.lit(TOP), F.greatest(*values)).cast("int")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    good = (labels.where("quality = 1 and coalesce(toxic, 0) = 0")
            .select(F.col("doc_id").cast("long").alias("id")).distinct())
    counted = (measured.where(~base).join(good, "id", "left_semi")
               .groupBy("stratum", score.alias("score")).count().collect())
    seen: dict[str | None, dict[int, int]] = {}
    for row in counted:
        seen.setdefault(row["stratum"], {})[row["score"]] = row["count"]
    cutoffs = {stratum: cut for stratum, counts in seen.items()
               if (cut := strictest_cutoff(counts, rate, error / len(seen), LIMIT)) is not None}

    rejected = F.lit(False)
    for stratum, cut in sorted(cutoffs.items(), key=str):
        rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (score >= cut))
    return measured.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base.alias("base_failed"), (~base & ~rejected).alias("kept"))
