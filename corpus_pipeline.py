"""From raw documents to training sequences, one stored table per stage.

Every stage takes ``(spark, docs, folder)`` and returns what it keeps, with the
columns of ``docs``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from thematic.execution import stored
from thematic.llm.jobs import documents
from thematic.llm.language import least_likelihood, of_known_language, train
from thematic.llm.lines import remove_repeated_lines
from thematic.llm.packing import pack_sequences
from thematic.llm.similarity import one_of_each
from thematic.llm.substrings import cut_repeated_passages


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the right text length, if it has a column for that."""
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return docs


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in the labelled languages; texts in others or without a letter go."""
    model = train(docs)
    return of_known_language(docs, model, least_likelihood(docs, model))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated runs of lines; a document with nothing else left goes."""
    return _measured(remove_repeated_lines(docs, keep_emptied=False).select(*[f"`{name}`" for name in docs.columns]))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    return one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated strings of 100 bytes; a document with nothing else left goes."""
    return _measured(cut_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of 1024 ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return pack_sequences(docs, file.read())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("passages", new_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result for the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
