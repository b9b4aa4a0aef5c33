"""Helpers shared by the corpus operators: Arrow-batched maps and document columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, _parse_datatype_string

# Rows leave a task in batches of about this many bytes, so that one batch of
# long texts never fills a worker.
BATCH_BYTES = 8_000_000


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """``rows`` over each partition: it takes and yields tuples, moved in Arrow batches."""
    kind: StructType = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)

    def run(batches):
        out = to_arrow_schema(kind)

        def batch(kept):
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*kept), out)], schema=out)

        def inputs():
            for taken in batches:
                for at in range(0, taken.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in taken.slice(at, 256).columns))

        kept, size = [], 0
        for row in rows(inputs()):
            kept.append(row)
            size += 64 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if size > BATCH_BYTES:
                yield batch(kept)
                kept, size = [], 0
        if kept:
            yield batch(kept)

    return df.mapInArrow(run, kind)


def map_columns(df: DataFrame, columns: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """As ``map_rows``, but ``columns`` yields tuples of whole columns (NumPy arrays or lists)."""
    kind: StructType = _parse_datatype_string(schema)

    def run(batches):
        out = to_arrow_schema(kind)

        def inputs():
            for taken in batches:
                for at in range(0, taken.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in taken.slice(at, 256).columns))

        for made in columns(inputs()):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(made, out)], schema=out)

    return df.mapInArrow(run, kind)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` of a document table, whatever other columns it has.

    A null id sorts before every other id; a null text stays null.
    """
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
                       F.col(text_col).cast("string").alias("text"))


def rewrite_texts(docs: DataFrame, places: DataFrame, rewrite: Callable[[str | None, list[int] | None], tuple | None],
                  counts: list[str], id_col: str, text_col: str) -> DataFrame:
    """``docs`` with every text replaced by what ``rewrite(text, places)`` makes of it.

    ``places(id, places)`` holds what is known of some documents. ``rewrite`` returns
    the new text and one whole number for each of ``counts``, or None to leave the
    row out. The numbers become columns where the table has none of that name in any letter case.
    """
    # Plain names inside, so that no column of the table can clash.
    others = [name for name in docs.columns if name != text_col]
    inner = (docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2**63))).alias("id"),
                         F.struct(F.col(f"`{text_col}`").cast("string").alias("text"),
                                  *[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(others)]).alias("row"))
             .join(places, "id", "left").select("places", "row.*"))

    def apply(rows):
        for known, text, *kept in rows:
            made = rewrite(text, known)
            if made is not None:
                yield *made, *kept

    kind = StructType([StructField("text", StringType()), *[StructField(f"n{i}", LongType()) for i in range(len(counts))],
                       *[StructField(f"c{i}", docs.schema[name].dataType) for i, name in enumerate(others)]])
    place = {text_col: "text"} | {name: f"c{i}" for i, name in enumerate(others)}
    return map_rows(inner, apply, kind).select(
        *[F.col(place[name]).alias(name) for name in docs.columns],
        *[F.col(f"n{i}").alias(name) for i, name in enumerate(counts) if name.lower() not in map(str.lower, docs.columns)])


def real_id(column: str = "id"):
    """The document id as it was given, null included."""
    return F.when(F.col(column) != -(2**63), F.col(column))
