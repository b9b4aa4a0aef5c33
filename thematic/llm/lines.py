"""Removing runs of lines that an earlier document already has."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame

from thematic.llm.frames import rewrite_texts, texts
from thematic.llm.hashing import Stretches, stretch_values
from thematic.llm.repeats import Repeats, repeated_places

_BLANKS = b" \t\n\v\f\r"


def _lines(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """A text's lines with their ends, and which of them hold more than white space."""
    lines = (text or "").encode("utf-8", "replace").splitlines(keepends=True) if text else []
    return lines, np.array([bool(line.strip(_BLANKS)) for line in lines], bool)


def _bare_lines(text: str | None) -> list[bytes]:
    """The lines with content, without the white space at their ends."""
    return [bare for line in _lines(text)[0] if (bare := line.strip(_BLANKS))]


def _line_values(text: str | None) -> np.ndarray:
    """One hash for each line with content, white space at its ends aside."""
    bare = _bare_lines(text)
    ends = np.cumsum([len(line) for line in bare], dtype=np.int64)
    return stretch_values(b"".join(bare), np.append(0, ends)[:-1], ends)


def _wordy_runs(run: int, words: int):
    """Finds a text's runs of fewer than ``run`` lines that hold ``words`` or more words."""
    def find(text):
        bare = _bare_lines(text)
        before = np.cumsum([0, *[len(line.split()) for line in bare]])
        first, length = [], []
        for size in range(1, min(run - 1, len(bare)) + 1):
            starts = np.flatnonzero(before[size:] - before[:-size] >= words)
            first += starts.tolist()
            length += [size] * len(starts)
        digests = b"".join([blake2b(b"\n".join(bare[i:i + n]), digest_size=16).digest() for i, n in zip(first, length)])
        one, other = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        return np.array(first, np.int64), np.array(length, np.int64), one, other
    return find


def _extend_matches(span: int):
    def resolve(ids, grams, pieces):
        """Align pieces at the fingerprint that they share and extend the match both ways."""
        earlier: dict[int, list[tuple[int, list[int], int]]] = {}
        for key, gram, piece in zip(ids, grams, pieces):
            lines = piece.tolist()
            anchor = Stretches(piece).windows(1).view(np.int64).tolist().index(gram)
            mask = np.zeros(len(lines) - span + 1, bool)
            known = earlier.setdefault(gram, [])
            for other, theirs, there in known:
                if other == key:
                    continue
                low = 0
                while low < min(anchor, there) and lines[anchor - low - 1] == theirs[there - low - 1]:
                    low += 1
                high = 0
                while high < min(len(lines) - anchor, len(theirs) - there) and lines[anchor + high] == theirs[there + high]:
                    high += 1
                if low + high >= span:
                    mask[anchor - low:anchor + high - span + 1] = True
            known.append((key, lines, anchor))
            yield mask
    return resolve


def remove_repeated_lines(docs: DataFrame, run: int = 3, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = 200, keep_emptied: bool = True, words: int = 50) -> DataFrame:
    """Remove every run of lines that a document with a smaller id also has.

    A run counts with ``run`` or more lines, or with ``words`` or more words.

    Returns all columns of ``docs`` with the text replaced, and ``lines`` and
    ``lines_removed`` beside them when no column has these names already. Lines
    are compared without the white space at their ends; blank lines are skipped
    over and stay. The text's other bytes do not change. Without ``keep_emptied``,
    documents that lose all their lines go.

    Line hashes are winnowed: the smallest hash of every ``run`` lines is a
    fingerprint, so two equal runs always share one. Positions with the same
    fingerprint meet, and their match is extended both ways. Shorter runs with
    enough words meet by a hash of the whole run. Null texts stay null,
    and rows with the same id never remove each other's lines.
    """
    rule = Repeats(run, 1, symbols=_line_values, values=lambda lines: lines, resolve=_extend_matches(run),
                   block=100_000, crowd=crowd, short=_wordy_runs(run, words))

    def rewrite(text, places):
        lines, full = _lines(text)
        if not places:
            return text, int(full.sum()), 0
        gone = np.zeros(len(lines), bool)
        gone[full] = rule.covered(places, _line_values(text))
        if not keep_emptied and (gone == full).all() and gone.any():
            return None
        left = b"".join([lines[i] for i in np.flatnonzero(~gone).tolist()])
        return left.decode(), int(full.sum()), int(gone.sum())

    return rewrite_texts(docs, repeated_places(texts(docs, id_col, text_col), rule), rewrite, ["lines", "lines_removed"],
                         id_col, text_col)
