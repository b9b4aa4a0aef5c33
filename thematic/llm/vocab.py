"""Exact tokenisation through a table of distinct chunks.

A chunk is a stretch of text that no token can cross: a run of white space
markers with the word behind it. Every distinct chunk is segmented once by the
tokenizer library and kept in a table; a text's ids are the chunks' ids joined
in order. Tables live inside one task, hold at most ``MAX_CHUNKS`` entries and
start afresh when full, so memory is bounded whatever the corpus holds.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np

MAX_CHUNKS = 400_000
# A longer chunk is segmented each time it occurs, so no entry is large.
MAX_CHUNK_CHARS = 200

# The split of a byte-level BPE text into stretches that are merged on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a run of white space is no boundary of the split above; the
# control characters are white space to Python and not to the tokenizer.
_INNER_SPACE = re.compile(r"\s \s|[\x1c-\x1f]")


class _Table(dict):
    """Chunk -> encoded value, filled by ``encode`` on first sight."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk):
        value = self._encode(chunk)
        if len(chunk) <= MAX_CHUNK_CHARS:
            self[chunk] = value
        return value

    def trim(self):
        if len(self) > MAX_CHUNKS:
            self.clear()


class BytePairEncoder:
    """Ids of a byte-level BPE vocabulary, given as the JSON text of a ``tokenizers`` file.

    The string of an added token gets that token's id wherever it stands, and the
    stretches of text between such strings are encoded on their own.
    """

    def __init__(self, vocabulary_json: str):
        import tiktoken

        model = json.loads(vocabulary_json)
        added = model.get("added_tokens", [])
        if any(token.get(flag) for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self._added = {token["content"]: np.array([token["id"]], "<u4") for token in added}
        # Of two that start at one place, the longer counts.
        self._split = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))) if added else None
        to_byte = _byte_alphabet()
        ranks = {bytes(to_byte[c] for c in piece): rank
                 for piece, rank in model["model"]["vocab"].items() if piece not in self._added}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        ordinary = self._encoding.encode_ordinary
        self._table = _Table(lambda chunk: array("I", ordinary(chunk)).tobytes())

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not any(content in text for content in self._added):
            return self._encode_stretch(text)
        ids, at = [], 0
        for found in self._split.finditer(text):
            ids += [self._encode_stretch(text[at:found.start()]), self._added[found[0]]]
            at = found.end()
        return np.concatenate([*ids, self._encode_stretch(text[at:])])

    def _encode_stretch(self, text: str) -> np.ndarray:
        if _INNER_SPACE.search(text):
            return np.array(self._encoding.encode_ordinary(text), "<u4")
        self._table.trim()
        chunks = text.replace(" ", "\0 ").split("\0") if "\0" not in text else re.split("(?= )", text)
        return np.frombuffer(b"".join(map(self._table.__getitem__, chunks)), "<u4")


class PieceEncoder:
    """Ids and decoded text of a serialised SentencePiece model, as the library gives them.

    White space becomes a marker character before encoding, and one marker
    stands before the text. Where no piece of the vocabulary holds a marker
    behind another character, no piece crosses from a word into the next
    marker, so marked words are segmented on their own. Otherwise, and for
    texts that hold the marker or a zero character themselves, the library
    encodes the whole text.
    """

    MARKER = "\u2581"

    def __init__(self, model: bytes):
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        self._separable = not any(self.MARKER in piece.lstrip(self.MARKER) for piece in pieces)
        # The library puts a marker before what it encodes; the table's chunks come without their first one.
        self._table = _Table(self._segment)
        self._changed: dict[str, str] = {}

    def _segment(self, chunk: str) -> bytes:
        ids = self._library.encode(chunk) if chunk else [self._library.piece_to_id(self.MARKER)]
        if (decoded := self._library.decode(ids)) != chunk:
            self._changed[chunk] = decoded
        return array("i", ids).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """The text's ids and what they decode to."""
        if not text or not self._separable or self.MARKER in text or "\0" in text:
            ids = self._library.encode(text)
            return np.array(ids, "<i4"), self._library.decode(ids)
        if len(self._table) > MAX_CHUNKS:
            self._table.clear()
            self._changed.clear()
        if "  " in text or text[0] == " ":
            chunks = [chunk[1:] for chunk in re.findall(" +[^ ]*", " " + text)]
        else:
            chunks = text.split(" ")
        ids = np.frombuffer(b"".join(map(self._table.__getitem__, chunks)), "<i4")
        if self._changed and not self._changed.keys().isdisjoint(chunks):
            text = " ".join([self._changed.get(chunk, chunk) for chunk in chunks])
        return ids, text


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in of every byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    ascending order, take the code points from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
