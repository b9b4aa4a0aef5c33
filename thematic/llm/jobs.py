"""The corpus jobs: each reads a folder's document table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from thematic.llm.encoding import encode_pieces
from thematic.llm.fingerprints import fingerprints_with_edits
from thematic.llm.language import identify, train
from thematic.llm.lines import remove_repeated_lines
from thematic.llm.packing import pack_sequences
from thematic.llm.quality import certified_rules
from thematic.llm.search import rank_documents
from thematic.llm.sharding import balanced_shards
from thematic.llm.similarity import jaccard_join
from thematic.llm.substrings import remove_repeated_bytes, remove_repeated_words
from thematic.llm.toxicity import score_toxicity, train as train_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 ids."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        pieces = pack_sequences(documents(spark, folder), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def shards_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal byte size."""
    return (balanced_shards(documents(spark, folder), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def piece_encoding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and decoded text, as counts and digests."""
    with open(_tokenizer("piece_bpe_32k.model", tokenizers), "rb") as file:
        encoded = encode_pieces(documents(spark, folder), file.read())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and number of near copies."""
    return jaccard_join(documents(spark, folder))


def words_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document has."""
    return (remove_repeated_words(documents(spark, folder), 50)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def bytes_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier in the corpus."""
    return (remove_repeated_bytes(documents(spark, folder), 100)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, beside those of its edited text and the next document."""
    return (fingerprints_with_edits(documents(spark, folder))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint", "near_edited", "near_next"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the certified quality rules keep it."""
    return certified_rules(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from two thirds of the labelled documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines, or of 50 words in fewer lines, that an earlier document has."""
    return remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return (score_toxicity(docs, train_toxicity(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
