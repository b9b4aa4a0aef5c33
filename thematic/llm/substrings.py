"""Removing text that an earlier document already has, byte by byte or word by word."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from thematic.llm.automaton import SuffixAutomaton
from thematic.llm.frames import map_rows, real_id, rewrite_texts, texts
from thematic.llm.hashing import _BYTES, word_bounds, word_values
from thematic.llm.repeats import Repeats, repeated_places


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


# --- Words: suffix automata of reference shards -------------------------------

def _match_words(span: int):
    def resolve(ids, grams, pieces):
        """Stream pieces in ascending id past the automaton of all pieces before them."""
        automaton, waiting = SuffixAutomaton(), []
        for at, (key, words) in enumerate(zip(ids, pieces)):
            if at and key != ids[at - 1]:
                for piece in waiting:
                    automaton.add(piece)
                waiting = []
            words = words.tolist()
            found = automaton.matching_lengths(words)
            mask = np.array(found[span - 1:]) >= span
            # A piece that is known as a whole adds nothing to the reference.
            if not mask.all():
                waiting.append(words)
            yield mask
    return resolve


def remove_repeated_words(docs: DataFrame, span: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = 500) -> DataFrame:
    """Remove every run of ``span`` or more words that a document with a smaller id also has.

    Returns ``doc_id, n_words, n_removed, kept``: the kept words joined by one
    space. Words are runs of characters other than ASCII white space and are
    compared as they are. All windows are judged on the input, so text that
    is itself removed still removes its later copies.

    The reference text for a document is the whole corpus before it. It is dealt
    to shards by content; each shard's suffix automaton gives the matching
    statistics of the passages that stream past it, and only passages that could
    match visit a shard. Null and blank texts have no words; rows with
    the same id never remove each other's words.
    """
    rule = Repeats(span, max(1, span // 5), symbols=lambda text: word_values(_utf8(text)), values=lambda words: words,
                   resolve=_match_words(span), block=60_000, crowd=crowd)
    docs = texts(docs, id_col, text_col)

    def apply(rows):
        for key, text, places in rows:
            data = _utf8(text)
            starts, ends = word_bounds(data)
            words = data.split()
            gone = np.zeros(len(starts), bool)
            if places:
                gone = rule.covered(places, word_values(data))
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            yield key, len(starts), int(gone.sum()), b" ".join(words).decode()

    joined = docs.join(repeated_places(docs, rule), "id", "left")
    return (map_rows(joined.select("id", "text", "places"), apply, "id long, n_words long, n_removed long, kept string")
            .select(real_id().alias("doc_id"), "n_words", "n_removed", "kept"))


# --- Bytes: prefix doubling ---------------------------------------------------

def doubled_ranks(data: np.ndarray, span: int) -> np.ndarray:
    """Rank of the ``span`` bytes from every position, by prefix doubling.

    Positions with equal ranks start equal strings. Ranks of strings twice as
    long come from sorting the pairs of a position's rank and the rank one length
    further on; the last step overlaps to end at ``span`` exactly. It stops early
    when every rank is unique. Strings are taken to go on with zeros at the end.
    """
    rank, length = data.astype(np.uint64), 1
    while length < span:
        step = min(length, span - length)
        further = np.zeros_like(rank)
        further[:-step] = rank[step:]
        if length <= 4:  # up to eight bytes are their own rank
            rank = (rank << np.uint64(8 * length)) | further
        else:
            if length == 8:
                rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
                further[:-step] = rank[step:]
            values, rank = np.unique((rank << np.uint64(32)) | further, return_inverse=True)
            if len(values) == len(rank):
                break
            rank = rank.astype(np.uint64)
        length += step
    return rank


def _match_bytes(span: int):
    def resolve(ids, grams, pieces):
        """Rank the windows of all pieces together; the smallest id of a rank has it first."""
        rank = doubled_ranks(np.concatenate(pieces), span)
        sizes = np.array([len(piece) for piece in pieces])
        counts = sizes - span + 1
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        rank = rank[np.repeat(np.cumsum(sizes) - sizes, counts) + offset]
        owner = np.repeat(np.array(ids), counts)
        _, first, group = np.unique(rank, return_index=True, return_inverse=True)
        return np.split(owner > owner[first][group], np.cumsum(counts)[:-1])
    return resolve


def _byte_rule(span: int, crowd: int) -> Repeats:
    return Repeats(span, max(1, span * 3 // 8), symbols=lambda text: np.frombuffer(_utf8(text), np.uint8),
                   values=lambda data: _BYTES[data], resolve=_match_bytes(span), within=True,
                   block=250_000, crowd=crowd)


def remove_repeated_bytes(docs: DataFrame, span: int = 100, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = 10_000) -> DataFrame:
    """Remove every byte of a ``span``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    document; overlapping occurrences count. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and ``kept``, the remaining
    UTF-8 bytes, which may start or end inside a character.

    Strings are told apart by prefix doubling: position and rank pairs are sorted
    at growing offsets until all ranks are unique or the strings are ``span`` bytes
    long. Only positions that can repeat take part, and positions that could be
    equal are sorted together. A null text is empty; rows with the same
    id are one document each and never remove each other's bytes.
    """
    docs, rule = texts(docs, id_col, text_col), _byte_rule(span, crowd)

    def apply(rows):
        for key, text, places in rows:
            data = _utf8(text)
            if not places:
                yield key, len(data), 0, 0, data
                continue
            symbols = np.frombuffer(data, np.uint8)
            gone = rule.covered(places, symbols)
            runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            yield key, len(data), int(gone.sum()), runs, symbols[~gone].tobytes()

    joined = docs.join(repeated_places(docs, rule), "id", "left")
    return (map_rows(joined.select("id", "text", "places"), apply,
                     "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(real_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def cut_repeated_passages(docs: DataFrame, span: int = 100, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = 10_000) -> DataFrame:
    """``docs``, all its columns, without the strings that ``remove_repeated_bytes`` removes.

    A character that a cut runs through goes whole. Documents of which only white
    space is left go; those without a repeat stay as they are, null texts included.
    """
    rule = _byte_rule(span, crowd)

    def rewrite(text, places):
        if not places:
            return (text,)
        symbols = np.frombuffer(_utf8(text), np.uint8)
        gone = rule.covered(places, symbols)
        left = symbols[~gone].tobytes().decode("utf-8", "ignore")
        return (left,) if left.strip() or not gone.any() else None

    return rewrite_texts(docs, repeated_places(texts(docs, id_col, text_col), rule), rewrite, [],
                         id_col, text_col)
