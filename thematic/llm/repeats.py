"""Stretches of text that other documents repeat, found without comparing documents.

A text is a sequence of symbols (bytes, words or lines). A window is a stretch of
``span`` symbols; the question is which windows of a document also occur in a
document with a smaller id. Every window picks the run of ``gram`` symbols with
the smallest hash inside it, so equal windows pick equal grams, and neighbouring
windows mostly pick the same one. One row stands for such a run of windows:

* runs meet by their gram; a gram that one document has alone ends there;
* runs that are equal as a whole are settled by the smallest id that has them;
* of a frequent gram, each batch of documents sends two runs to the meeting, which is
  enough to tell the others that the gram is shared; the rest are dealt by their whole
  text, so that no task receives all runs of a gram;
* the rest, the edges of repeated stretches, go as short pieces of text to a
  resolver, which compares them symbol by symbol in groups of bounded size;
* grams with very many different surroundings are compared window by window
  with hashes of 128 bits, in an ordinary aggregation.

Nothing is sampled or capped, and no group of pieces outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from thematic.execution import broadcast_if_small, stored
from thematic.llm.frames import map_columns, map_rows
from thematic.llm.hashing import Stretches, mix, sliding_min

OPEN, COVERED, EDGE, CROWDED = -1, 0, 1, 2
# Added to packed window counts: a stretch shorter than a window has fewer than one.
_SHORTER = 4096

# Pieces, in ascending id: for each, which of its windows a smaller id also has.
Resolver = Callable[[list[int], list[int], list[np.ndarray]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: ``span`` symbols, compared by ``resolve``.

    ``symbols`` turns a text into an array of symbols, ``values`` gives each
    symbol's 64-bit hash. With ``within``, windows that start earlier in the same
    text count as well, not only those of other documents. A text is hashed
    ``part`` windows at a time, so that a very long one needs little memory. A resolver gets about
    ``block`` symbols at once and at most ``crowd`` different pieces with one
    gram, which must fit in a block; grams with more are compared window by window.

    ``short`` gives a text's stretches of fewer than ``span`` symbols that count as
    well: first symbols, lengths and two hashes of each.
    """

    span: int
    gram: int
    symbols: Callable[[str | None], np.ndarray]
    values: Callable[[np.ndarray], np.ndarray]
    resolve: Resolver
    block: int
    crowd: int
    within: bool = False
    part: int = 1 << 20
    short: Callable[[str | None], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] | None = None

    def runs(self, symbols: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Which windows start earlier in the text, and the runs of the others.

        A run has a gram hash, a hash of its whole stretch, a first window and a number of windows.
        """
        again = np.zeros(max(0, len(symbols) - self.span + 1), bool)
        found = []
        for at in range(0, len(again), self.part):
            gram, whole, first, count = self._runs(self.values(symbols[at:at + self.part + self.span - 1]))
            found.append(self._new_runs(again, gram, whole, first + at, count))
        if not found:
            return again, (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        runs = tuple(np.concatenate(column) for column in zip(*found))
        ordered = np.sort(runs[0])
        if self.within and (ordered[1:] == ordered[:-1]).any():
            if len(found) > 1:
                runs = self._new_runs(again, *runs)
            settled = self._compare_within(symbols, again, *runs)
            runs = tuple(column[~settled] for column in runs)
        return again, runs

    def _runs(self, values: np.ndarray):
        sums = Stretches(values)
        grams = sums.windows(self.gram)
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        picked = (sliding_min(order, self.span - self.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(picked, prepend=-1))
        count = np.diff(first, append=len(picked))
        return grams[picked[first]], sums(first, first + count - 1 + self.span), first, count

    def _new_runs(self, again, gram, whole, first, count):
        """The runs without those equal to an earlier one, whose windows are marked in ``again``."""
        ordered = np.sort(whole)
        if not self.within or not (ordered[1:] == ordered[:-1]).any():
            return gram, whole, first, count
        order = np.lexsort((gram, whole))
        equal = (gram[order][1:] == gram[order][:-1]) & (whole[order][1:] == whole[order][:-1])
        known = np.zeros(len(gram), bool)
        known[order[1:][equal]] = True
        for some in np.array_split(np.flatnonzero(known), 1 + known.sum() // 30_000):
            n = count[some]
            again[np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())] = True
        return gram[~known], whole[~known], first[~known], count[~known]

    def _compare_within(self, symbols, again, gram, whole, first, count) -> np.ndarray:
        """Compare the runs that share a gram, mark their repeated windows, and tell which runs have no other."""
        settled = np.zeros(len(gram), bool)
        _, group, holders = np.unique(gram, return_inverse=True, return_counts=True)
        shared = np.argsort(group, kind="stable")
        shared = shared[holders[group[shared]] > 1]
        if not len(shared):
            return settled
        # Blocks of whole groups: a group belongs to the block in which it starts.
        size = np.cumsum(count[shared] + self.span - 1)
        new = np.append(True, np.diff(group[shared]) != 0)
        block = (size // self.block)[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        for some in np.split(shared, np.flatnonzero(np.diff(block)) + 1):
            some = np.sort(some)
            starts = first[some].tolist()
            pieces = [symbols[at:at + n - 1 + self.span] for at, n in zip(starts, count[some].tolist())]
            for run, at, mask in zip(some.tolist(), starts, self.resolve(starts, gram[some].tolist(), pieces)):
                again[at:at + len(mask)] |= mask
                settled[run] = mask.all()
        return settled

    def version(self, symbols: np.ndarray) -> int:
        """A short hash of a text, to tell apart those that share an id."""
        total = sum(int(self.values(symbols[at:at + self.part]).sum(dtype=np.uint64)) for at in range(0, len(symbols), self.part))
        return int(mix(np.array([total & (2**64 - 1)], np.uint64))[0]) & 0xFFFF

    def covered(self, places: list[int] | None, symbols: np.ndarray) -> np.ndarray:
        """Which symbols of a text lie in a repeated window."""
        mask = np.zeros(len(symbols), bool)
        first, count = unpack(np.array(places or [], np.int64), self.version(symbols))
        if len(first):
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate((first + count - 1 + self.span)[order])
            apart = np.flatnonzero(first[1:] > end[:-1])
            for start, stop in zip(first[np.append(0, apart + 1)].tolist(), end[np.append(apart, len(end) - 1)].tolist()):
                mask[start:stop] = True
        return mask


def pack(first: np.ndarray, count: np.ndarray, version: int) -> np.ndarray:
    """A run of windows in one number; ``version`` tells apart texts that share an id."""
    return (first.astype(np.int64) << 32) | ((count.astype(np.int64) + _SHORTER) << 16) | version


def unpack(places: np.ndarray, version: int) -> tuple[np.ndarray, np.ndarray]:
    places = places[(places & 0xFFFF) == version]
    return places >> 32, ((places >> 16) & 0xFFFF) - _SHORTER


def _runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every stretch of true values, cut to lengths below 2**16."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    first, count = edges[::2], edges[1::2] - edges[::2]
    parts = -(-count // 60_000)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(first, parts) + 60_000 * step, np.minimum(np.repeat(count, parts) - 60_000 * step, 60_000)


def deal_runs(key: np.ndarray, whole: np.ndarray, ids: np.ndarray, place: np.ndarray):
    """Where a batch's runs go: ``(key, whole, id, place, state)``, with runs of one key meeting in a task.

    Of equal runs only those of the smallest id stay undecided. A gram with different
    runs in different documents is an edge wherever it occurs; two of its runs keep it
    as their key and show that to the other batches. The rest take a key of their own
    text and carry the gram in ``whole``.
    """
    order = np.lexsort((ids, whole, key))
    key, whole, ids, place = key[order], whole[order], ids[order], place[order]
    at = np.arange(len(key))
    new_gram = np.append(True, key[1:] != key[:-1])
    new = new_gram | np.append(True, whole[1:] != whole[:-1])
    known = ids > ids[np.maximum.accumulate(np.where(new, at, 0))]
    # The first run of a gram, and the first undecided one of another document.
    first = np.flatnonzero(new_gram)
    gram = np.cumsum(new_gram) - 1
    second = np.minimum.reduceat(np.where(known | (ids == ids[first][gram]), len(key), at), first)[gram]
    edge = ~known & (second < len(key)) & ~new_gram & (at != second)
    state = np.where(known, COVERED, np.where(edge, EDGE, OPEN)).astype(np.int8)
    spread = np.where(edge, mix(key ^ mix(whole)), np.where(known, mix(place.view(np.uint64) ^ mix(ids.view(np.uint64))), key))
    return spread.view(np.int64), np.where(edge, key, whole).view(np.int64), ids, place, state


def repeated_places(docs: DataFrame, rule: Repeats) -> DataFrame:
    """``(id, places)`` for the documents of ``docs(id, text)`` with repeated windows.

    ``rule.covered`` turns ``places`` into a mask over the text's symbols. Rows with
    the same id count as one document and never repeat each other.
    """
    def scan(rows):
        held, size = [], 0

        def flush():
            return deal_runs(*(np.concatenate(column) for column in zip(*held)))

        for key, text in rows:
            if size > 200_000:
                yield flush()
                held, size = [], 0
            symbols = rule.symbols(text)
            version = rule.version(symbols)
            if rule.short:
                first, length, one, other = rule.short(text)
                if len(first):
                    held.append((one, other, np.full(len(first), key), pack(first, length - rule.span + 1, version)))
                    size += len(first)
            again, (grams, whole, first, count) = rule.runs(symbols)
            if again.any():
                first_again, count_again = _runs_of(again)
                spread = mix(first_again.astype(np.uint64) ^ rule.values(symbols[:1])[0])
                yield (spread.view(np.int64), np.zeros(len(first_again), np.int64), np.full(len(first_again), key),
                       pack(first_again, count_again, version), np.full(len(first_again), COVERED, np.int8))
            if len(grams):
                held.append((grams, whole, np.full(len(grams), key), pack(first, count, version)))
                size += len(grams)
        if size:
            yield flush()

    runs = map_columns(docs, scan, "gram long, whole long, id long, place long, state byte").repartition("gram")
    same, equal = Window.partitionBy("gram"), Window.partitionBy("gram", "whole")
    settled = (runs.withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same),
                                 "one": F.min("whole").over(same), "other": F.max("whole").over(same),
                                 "first": F.min("id").over(equal)})
               .select("id", "place", F.when(F.col("state") == EDGE, F.col("whole")).otherwise(F.col("gram")).alias("gram"),
                       F.when((F.col("state") == COVERED) | (F.col("first") < F.col("id")), COVERED)
                       .when((F.col("state") == EDGE) | (F.col("low") < F.col("high")) & (F.col("one") < F.col("other")), EDGE)
                       .alias("state"))
               .where("state is not null"))
    settled = stored(settled, "repeat-runs")
    edges = settled.where(F.col("state") == EDGE)
    crowds = broadcast_if_small(edges.groupBy("gram").agg(F.count("*").alias("pieces")).where(F.col("pieces") > rule.crowd),
                                "repeat-crowds")

    def cut(rows):
        for key, text, edges in rows:
            symbols = rule.symbols(text)
            version = rule.version(symbols)
            place, gram, state = np.array(edges, np.int64).reshape(-1, 3).T
            keep = (place & 0xFFFF) == version
            first, count = unpack(place, version)
            for at, n, g, s in zip(first.tolist(), count.tolist(), gram[keep].tolist(), state[keep].tolist()):
                if s == EDGE:
                    yield g, 0, key, int(pack(np.array(at), np.array(n), version)), symbols[at:at + n - 1 + rule.span].tobytes()
                    continue
                sums, starts = Stretches(rule.values(symbols[at:at + n - 1 + rule.span])), np.arange(n)
                a = sums(starts, starts + rule.span)
                half = rule.span // 2
                b = mix(sums(starts, starts + half) ^ (sums(starts + half, starts + rule.span) << np.uint64(1)))
                for one in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(),
                               pack(at + starts, np.ones(n, np.int64), version).tolist()):
                    yield one[0], one[1], key, one[2], None

    state = F.when(F.col("pieces").isNull(), EDGE).otherwise(CROWDED).cast("long")
    edges = (edges.join(crowds, "gram", "left").groupBy("id")
             .agg(F.flatten(F.collect_list(F.array("place", "gram", state))).alias("edges")))
    pieces = stored(map_rows(docs.join(edges, "id").select("id", "text", "edges"), cut,
                             "gram long, second long, id long, place long, content binary"), "repeat-edges")
    kind = rule.symbols("").dtype

    def resolve(rows):
        block, size, group, since = [], 0, None, 0

        def settle(block):
            block.sort(key=lambda row: row[1])
            content = [np.frombuffer(row[3], kind) for row in block]
            for row, mask in zip(block, rule.resolve([row[1] for row in block], [row[0] for row in block], content)):
                first, count = _runs_of(mask)
                for place in pack(first + (row[2] >> 32), count, row[2] & 0xFFFF).tolist():
                    yield row[1], place

        for row in rows:
            if row[0] != group and size > rule.block:
                yield from settle(block)
                block, size = [], 0
            group = row[0]
            block.append(row)
            size += len(row[3]) // kind.itemsize
        if block:
            yield from settle(block)

    grouped = (pieces.where("content is not null").select("gram", "id", "place", "content")
               .repartition("gram").sortWithinPartitions("gram"))
    compared = map_rows(grouped, resolve, "id long, place long")
    single = pieces.where("content is null").select("gram", "second", "id", "place")
    crowded = (single.join(single.groupBy("gram", "second").agg(F.min("id").alias("first")), ["gram", "second"])
               .where("first < id").select("id", "place"))
    return (settled.where(F.col("state") == COVERED).select("id", "place").unionByName(compared).unionByName(crowded)
            .groupBy("id").agg(F.collect_list("place").alias("places")))
