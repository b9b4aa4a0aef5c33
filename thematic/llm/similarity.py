"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.llm.components import components
from thematic.llm.frames import map_rows, real_id, texts
from thematic.llm.hashing import Stretches, shingles

# A bucket with more members is cut into blocks, and every two blocks are a group of their own.
BLOCK_MEMBERS = 1000
# No block has more members or n-grams than about these, so that two blocks fit in a task.
_MOST_MEMBERS, _MOST_GRAMS = 8000, 2_000_000
# A task looks at this many members of a group at a time, against all others.
_TILE = 500


def band_plan(threshold: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """``(bands, rows)`` so that a pair at ``threshold`` shares a band with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows


def block_count(members, grams):
    """Into how many blocks a bucket is cut, as a column.

    A member is copied once per block. Beyond five blocks their number grows with the root of
    the members only, as long as blocks fit in a task.
    """
    some = F.least(members / BLOCK_MEMBERS, F.sqrt(5 * members / BLOCK_MEMBERS))
    return F.ceil(F.greatest(some, members / _MOST_MEMBERS, grams / _MOST_GRAMS)).cast("int")


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def set_hash(grams: np.ndarray) -> int:
    """One number for a set of n-gram hashes, whatever their order."""
    return int((grams.sum(dtype=np.uint64) ^ np.uint64(len(grams))).view(np.int64))


def _group_rows(rows, width: int):
    """Consecutive rows that agree in their first ``width`` values, as ``(key, rows)``."""
    held, key = [], None
    for row in rows:
        if row[:width] != key:
            if held:
                yield key, held
            held, key = [], row[:width]
        held.append(row)
    if held:
        yield key, held


def _classes(docs: DataFrame, threshold: float, words: int, recall: float) -> DataFrame:
    """``(id, mark, component, class_id, n_links)`` for every row of ``docs(id, mark, text)``.

    A node is a set of n-grams, named by its hash, so that texts which share an id
    stay apart. Texts without words have no component.
    """
    bands, rows = band_plan(threshold, recall)
    factors = np.random.default_rng(5).integers(0, 2**32, (2, bands * rows, 1), dtype=np.uint32)
    factors[0] |= 1
    cuts = np.arange(0, bands * rows, rows)

    def sign(batch):
        for key, mark, text in batch:
            grams = np.unique(shingles((text or "").encode("utf-8", "replace"), words))
            if not len(grams):
                yield key, mark, None, None, None
                continue
            short = (grams >> np.uint64(32)).astype(np.uint32)
            low = np.full(bands * rows, 2**32 - 1, np.uint32)
            for at in range(0, len(short), 4096):
                low = np.minimum(low, (factors[0] * short[at:at + 4096] + factors[1]).min(axis=1))
            band = Stretches(np.append(low.astype(np.uint64), np.arange(bands, dtype=np.uint64)))(cuts, cuts + rows)
            yield key, mark, set_hash(grams), len(grams), _signed(band)

    signed = stored(map_rows(docs.select("id", "mark", "text"), sign,
                             "id long, mark long, node long, grams long, bands array<long>"), "signatures")
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    # One row per node: copies of a row may repeat an id, so the row is picked, not joined for.
    first = (signed.join(nodes, "node").where("id = first").dropDuplicates(["node"])
             .select("node", "copies", "grams", "bands"))
    members = first.select("node", "copies", "grams", "bands", F.posexplode("bands").alias("band", "bucket"))
    crowds = members.groupBy("band", "bucket").agg(F.count("*").alias("size"), F.sum("grams").alias("total"))
    crowds = crowds.where("size > 1").select("band", "bucket", block_count(F.col("size"), F.col("total")).alias("blocks"))
    met = (members.join(crowds, ["band", "bucket"])
           .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "block", "node", "copies", "grams", "bands"))
    group = ["band", "bucket", "low", "high"]

    def pairs_here(key, held):
        """Which members of a group each one is compared with, some members at a time, as ``(first, mask)``.

        A pair is compared in its first shared band and its own pair of blocks, if the sizes allow a match.
        """
        block, size = (np.array([row[i] for row in held]) for i in (4, 7))
        band = np.array([row[8] for row in held])
        for at in range(0, len(held), _TILE):
            some = slice(at, at + _TILE)
            here = np.minimum(size[some, None], size) >= threshold * np.maximum(size[some, None], size) - 1e-9
            for earlier in range(key[0]):
                here &= band[some, None, earlier] != band[:, earlier]
            if key[2] != key[3]:
                here &= block[some, None] != block
            here[np.arange(len(here)), at + np.arange(len(here))] = False
            yield at, here

    def needed(batch):
        for key, held in _group_rows(batch, 4):
            for at, here in pairs_here(key, held):
                for i in np.flatnonzero(here.any(axis=1)).tolist():
                    yield held[at + i]

    kind = "band int, bucket long, low int, high int, block int, node long, copies long, grams long, bands array<long>"
    wanted = stored(map_rows(met.repartition(*group).sortWithinPartitions(*group), needed, kind), "candidates")

    def gather(batch):
        for key, text in batch:
            grams = np.unique(shingles((text or "").encode("utf-8", "replace"), words))
            yield set_hash(grams), grams.tobytes()

    holders = nodes.join(wanted.select("node").distinct(), "node").select(F.col("first").alias("id"))
    sets = (map_rows(docs.join(holders, "id", "left_semi").select("id", "text"), gather, "node long, content binary")
            .dropDuplicates(["node"]))

    def verify(batch):
        for key, held in _group_rows(batch, 4):
            content = [np.frombuffer(row[9], np.uint64) for row in held]
            sizes = np.array([len(c) for c in content])
            starts = np.cumsum(sizes) - sizes
            terms, place = np.unique(np.concatenate(content), return_inverse=True)
            copies = np.array([row[6] for row in held])
            node = np.array([row[5] for row in held])
            root = node.copy()
            mark = np.zeros(len(terms), np.int32)
            wanted_here = ((at + i, here[i]) for at, here in pairs_here(key, held) for i in np.flatnonzero(here.any(axis=1)).tolist())
            for i, others in wanted_here:
                own = place[starts[i]:starts[i] + sizes[i]]
                mark[own] = 1
                shared = np.add.reduceat(mark[place], starts)
                mark[own] = 0
                linked = others & (shared >= threshold * (sizes + sizes[i] - shared) - 1e-9)
                if linked.any():
                    # Joining the groups of all linked members keeps what is returned to a row per member.
                    joined = np.unique(np.append(root[linked], root[i]))
                    root[np.isin(root, joined)] = joined[0]
                    yield int(node[i]), int(node[i]), int(copies[linked].sum())
            for i in np.flatnonzero(root != node).tolist():
                yield int(node[i]), int(root[i]), 0

    found = stored(map_rows(wanted.join(sets, "node").select(*wanted.columns, "content")
                            .repartition(*group).sortWithinPartitions(*group), verify,
                            "node long, other long, linked long"), "links")
    groups = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    lowest = nodes.join(groups, "node").groupBy("component").agg(F.min("first").alias("class_id"))
    known = (nodes.join(counts, "node", "left").join(groups.join(lowest, "component"), "node", "left")
             .select("node", F.coalesce("component", "node").alias("component"), F.coalesce("class_id", "first").alias("class_id"),
                     (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Texts without words have no hash and skip the join, so that they don't meet in one task.
    alone = signed.where("node is null").select(
        "id", "mark", F.lit(None).cast("long").alias("component"), F.col("id").alias("class_id"),
        F.lit(0).cast("long").alias("n_links"))
    return (signed.select("id", "mark", "node").where("node is not null").join(known, "node")
            .select("id", "mark", "component", "class_id", "n_links").unionByName(alone))


def jaccard_join(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: ``doc_id``; ``class_id``, the smallest id among
    the documents reachable over links; ``n_links``, the number of documents
    linked to it directly.

    Documents with equal n-gram sets form one node, so copies are never paired
    with each other. Nodes meet on the hashes of MinHash bands, sized for
    ``recall`` at the threshold, and each pair is verified once, on the full
    sets, in the first band that it shares. Large buckets are cut into blocks
    and every pair of blocks is a group of its own, so no task holds a hot
    bucket; pairs stay inside the tasks, which return counts and a spanning set
    of links. A text shorter than ``words`` is one n-gram; texts without words
    (null, empty, white space) link to nothing. Rows with the same id are
    documents of their own; a null id sorts first. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col).withColumn("mark", F.lit(0).cast("long"))
    return (_classes(rows, threshold, words, recall)
            .select(real_id().alias("doc_id"), real_id("class_id").alias("class_id"), "n_links"))


def one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every class of ``jaccard_join``, one with the smallest id.

    Texts without words are no copies of each other and stay, but of rows that
    repeat both id and text, one stays.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    classes = _classes(texts(docs, id_col, text_col).withColumn("mark", F.xxhash64("text")), threshold, words, recall)
    first = classes.where("component is not null").groupBy("component").agg(F.min(F.struct("id", "mark")).alias("one"))
    kept = first.select("one.*").unionByName(classes.where("component is null").select("id", "mark").distinct())
    rows = docs.select(row, F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2**63))).alias("id"),
                       F.xxhash64(F.col(f"`{text_col}`").cast("string")).alias("mark"))
    return rows.join(kept, ["id", "mark"], "left_semi").dropDuplicates(["id", "mark"]).select("row.*")
