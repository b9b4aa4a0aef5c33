"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from thematic.execution import stored


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents, in ascending id, into ``shards`` runs of near-equal size.

    Returns ``doc_id, size, text_crc32, shard, slot``: the UTF-8 bytes of the text
    plus one, its CRC-32, the shard from 0 and the place in the shard from 0.

    The order comes from one range partitioning of three narrow columns. Each
    partition's total size, a table with one row per partition, gives the size
    before the partition; a running sum inside it gives every document's
    position in the whole. The document whose middle lies in the i-th equal share
    of all bytes goes to shard i, so a shard misses its share by less than one
    document. Null texts count as empty, null ids come first, rows with equal id
    are ordered by checksum; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    order = ["doc_id", "text_crc32"]
    placed = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-order")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
             .select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_size").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cut = (placed.withColumn("through", F.sum("size").over(inside)).withColumn("row", F.count("*").over(inside))
           .join(F.broadcast(parts), "part")
           .withColumn("row", F.col("row") + F.col("rows_before"))
           .withColumn("shard", F.expr(f"int((2 * (size_before + through) - size) * {int(shards)} div (2 * total))")))
    first = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (cut.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
