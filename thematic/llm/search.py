"""Ranked search: the best documents for every query text, by rare shared terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from thematic.execution import stored
from thematic.llm.frames import map_rows, real_id, texts
from thematic.llm.hashing import passages

# Digits and letters stay, A to Z in lower case, as does every byte of a character beyond ASCII.
_TERMS = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))
# Queries are answered in groups of about this many different terms, so that what tasks share stays small.
GROUP_TERMS = 10_000
# A task holds document vectors in batches of this many numbers.
_BATCH_CELLS = 8_000_000
# A posting list is cut into blocks of about this many documents.
_BLOCK = 32


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TERMS).split()


def _query_groups(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of every query, in groups of bounded size. Rows that share an id are one query."""
    def split(rows):
        for key, text in rows:
            for passage in passages(text or ""):
                for term in set(terms_of(passage)):
                    yield key, term

    group, terms = {}, set()
    found = map_rows(queries, split, "id long, term binary").groupBy("id").agg(F.collect_set("term").alias("terms"))
    for row in found.toLocalIterator():
        group[row["id"]] = {bytes(term) for term in row["terms"]}
        terms |= group[row["id"]]
        if len(terms) > GROUP_TERMS:
            yield group
            group, terms = {}, set()
    if group:
        yield group


class PostingBlocks:
    """The posting lists of a batch of documents, each cut into blocks of similar documents.

    ``impacts`` holds what each term adds to each document's score. A list's documents
    gather around every 32nd of them, each at the one that it is most like. A block's
    summary is the largest impact of every term in it, so no document of the block
    can score more on a query than the summary does.
    """

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts
        self.most = impacts.max(axis=0)
        self._scaled = impacts.astype(np.float32)
        self._scaled /= np.sqrt((self._scaled**2).sum(axis=1, keepdims=True)) + 1
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with ``term`` by block, where each block starts, and the blocks' summaries."""
        if term not in self._blocks:
            rows = np.flatnonzero(self.impacts[:, term])
            nearest = (self._scaled[rows] @ self._scaled[rows[::_BLOCK]].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            rows = rows[order]
            self._blocks[term] = rows, starts, np.maximum.reduceat(self.impacts[rows], starts)
        return self._blocks[term]

    def improve(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
        """``best``, the ``(-score, id)`` of up to ``size`` documents, with the better ones of this batch.

        Lists are read from the term with the largest impact on. Reading ends when
        the terms that are left can't lift a document into ``best``, and a block is skipped when its summary can't.
        """
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        seen = np.zeros(len(ids), bool)
        for term, reach in zip(terms.tolist(), left.tolist()):
            least = -best[-1][0] if len(best) == size else 1
            if reach < least:
                break
            if not self.most[term]:
                continue
            rows, starts, summaries = self.of(term)
            good = summaries[:, terms].sum(axis=1) >= least
            rows = rows[np.repeat(good, np.diff(starts, append=len(rows)))]
            rows = rows[~seen[rows]]
            if len(rows):
                seen[rows] = True
                scores = self.impacts[np.ix_(rows, terms)].sum(axis=1)
                good = scores >= least
                best = sorted(best + list(zip((-scores[good]).tolist(), ids[rows[good]].tolist())))[:size]
        return best


def _answer(vectors: DataFrame, group: dict[int, set[bytes]], vocabulary: dict[bytes, int], best: int) -> DataFrame:
    """``(item, id, score)``: the best documents of every task for every query of the group."""
    total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("terms")).first()
    found = {row["term"]: row["count"] for row in
             vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in found.items():
        weights[term] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * holders + 1)))
    wanted = {key: np.array(sorted(vocabulary[term] for term in terms), np.int64) for key, terms in group.items()}
    shared = vectors.sparkSession.sparkContext.broadcast((weights, wanted))

    def search(rows):
        weights, wanted = shared.value
        answers: dict[int, list[tuple[int, int]]] = {key: [] for key in wanted}
        held = []

        def settle():
            impacts = np.zeros((len(held), len(weights)), np.int64)
            for i, (_, n, terms, counts) in enumerate(held):
                length = 10 + 90 * n * total["docs"] // total["terms"]
                count = np.array(counts, np.int64)
                impacts[i, terms] = weights[terms] * (1_000_000_000 * count // (1000 * count + 8 * length))
            blocks, ids = PostingBlocks(impacts), np.array([row[0] for row in held], np.int64)
            for key, terms in wanted.items():
                answers[key] = blocks.improve(terms, ids, answers[key], best)

        for row in rows:
            if row[2]:
                held.append(row)
                if len(held) * len(weights) >= _BATCH_CELLS:
                    settle()
                    held.clear()
        if held:
            settle()
        for key, found in answers.items():
            for score, doc in found:
                yield key, doc, -score

    return map_rows(vectors, search, "item long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for every query: ``item_id, rank, doc_id, score``.

    A term is a run of letters, digits and characters beyond ASCII, with A to Z in lower case.
    A document scores for every different term that it shares with the query:
    more for a rare term, for one that it repeats, and if it is short. All
    arithmetic is on whole numbers, so results are the same on any cluster. Equal scores rank by ascending id.

    The documents are read once per group of queries and kept as short vectors over
    the queries' terms. Each task cuts its posting lists into blocks of similar
    documents and skips the blocks whose summary rules them out (``PostingBlocks``); only
    its best documents leave the task. Nothing is approximated.

    Null and empty texts match nothing, and a query without a match has no rows.
    Rows that share a query id are one query; rows that share a document id
    rank each for itself. A null id sorts first.
    """
    results = []
    for group in _query_groups(texts(queries, query_id_col, query_text_col)):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*group.values())))}
        shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def read(rows, shared=shared):
            known = shared.value
            for key, text in rows:
                n, counts = 0, Counter()
                for passage in passages(text or ""):
                    terms = terms_of(passage)
                    n += len(terms)
                    counts.update([known[term] for term in terms if term in known])
                yield key, n, list(counts), list(counts.values())

        vectors = stored(map_rows(texts(docs, id_col, text_col), read, "id long, n long, terms array<int>, counts array<long>"),
                         "term-vectors")
        results.append(stored(_answer(vectors, group, vocabulary, best), "search-results"))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select(real_id("item").alias("item_id"), "rank", real_id().alias("doc_id"), "score"))
