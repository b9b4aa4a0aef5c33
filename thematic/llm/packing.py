"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from thematic.llm.frames import map_rows, real_id, texts
from thematic.llm.vocab import BytePairEncoder

# Pieces are balanced together until they would fill this many sequences.
BLOCK_SEQUENCES = 256


def multiway_differencing(sizes: list[int], ways: int) -> np.ndarray:
    """The part, 0 to ``ways - 1``, of each size, by Karmarkar-Karp differencing.

    Every size starts as a partial partition of its own. The two partial
    partitions with the largest imbalance are merged, the fullest part of one
    with the emptiest of the other, until one partition is left.
    """
    # A node is a partition's part sums in falling order; ``joined`` remembers
    # which two nodes made it and where their parts went.
    heap, joined = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(ways, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    node = len(sizes)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        joined.append((left, right, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), node, sums))
        node += 1
    part_of = {node - 1: np.arange(ways)}
    for at in range(len(joined) - 1, -1, -1):
        left, right, order = joined[at]
        parts = np.empty(ways, np.int64)
        parts[order] = part_of.pop(len(sizes) + at)
        part_of[left], part_of[right] = parts, parts[::-1]
    return np.array([part_of[i][0] for i in range(len(sizes))], np.int64)


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """A window for each size: near-equal windows, one more whenever one overflows."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        part = multiway_differencing(sizes, ways)
        if np.bincount(part, sizes, ways).max() <= capacity:
            return part
        ways += 1


def pack_sequences(docs: DataFrame, vocabulary_json: str, length: int = 1024, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids into pieces and place them in sequences of at most ``length`` ids.

    Returns one row per piece: ``doc_id, start`` (ids of the document before it),
    ``length, token_ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset`` (its place in the sequence, without gaps from 0).

    A document is its text's ids by ``vocabulary_json`` and then ``separator``,
    so a null or empty text is one id. Full sequences are cut off first. The
    rest is cut into pieces of at most a quarter sequence, and blocks of such
    pieces are dealt to near-equal windows by multiway differencing. Tasks pack
    what they read: nothing is shuffled, and each task leaves one partly
    filled block at most. The same input partition always gives the same
    sequences, so a task that is run again changes nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    most = max(1, length // 4)

    def pack(rows):
        encoder = BytePairEncoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        end = np.array([separator], "<u4").tobytes()
        block, held = [], 0

        def deal():
            nonlocal sequence
            part = fill_windows([len(piece[2]) // 4 for piece in block], length)
            filled: dict[int, int] = {}
            for (key, start, data, total), window in zip(block, part.tolist()):
                offset = filled.get(window, 0)
                filled[window] = offset + len(data) // 4
                yield key, start, len(data) // 4, data, total, sequence + window, offset
            sequence += int(part.max()) + 1

        for key, text in rows:
            data = encoder.encode(text or "").tobytes() + end
            total = len(data) // 4
            full = total - total % length
            for start in range(0, full, length):
                yield key, start, length, data[4 * start:4 * (start + length)], total, sequence, 0
                sequence += 1
            for start in range(full, total, most):
                piece = data[4 * start:4 * min(start + most, total)]
                block.append((key, start, piece, total))
                held += len(piece) // 4
            if held >= BLOCK_SEQUENCES * length:
                yield from deal()
                block, held = [], 0
        if block:
            yield from deal()

    return (map_rows(texts(docs, id_col, text_col), pack,
                     "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
            .select(real_id().alias("doc_id"), "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"))
