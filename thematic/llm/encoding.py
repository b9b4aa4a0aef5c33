"""SentencePiece encoding and decoding of document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thematic.llm.frames import map_columns, real_id, texts
from thematic.llm.vocab import PieceEncoder


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``doc_id, ids, decoded``: every text's piece ids and the text they decode to.

    ``model`` is the content of a SentencePiece model file; no begin or end ids
    are added. Each task keeps a bounded table of distinct marked words: a word
    is segmented once and its ids are joined back by position. A null or empty
    text has no ids and decodes to the empty text; repeated rows give repeated
    rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(rows):
        encoder = PieceEncoder(shared.value)
        keys, ids, decoded, size = [], [], [], 0
        for key, text in rows:
            found, back = encoder.encode(text or "")
            keys.append(key)
            ids.append(found)
            decoded.append(back)
            size += len(back) + found.nbytes
            if size > 4_000_000:
                yield keys, ids, decoded
                keys, ids, decoded, size = [], [], [], 0
        if keys:
            yield keys, ids, decoded

    return (map_columns(texts(docs, id_col, text_col), encode, "id long, ids array<int>, decoded string")
            .select(real_id().alias("doc_id"), "ids", "decoded"))
