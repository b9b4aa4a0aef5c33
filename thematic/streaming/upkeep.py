"""Lasting tables that a run can rewrite in part.

A table is partitioned by a part of its key: a hash bucket of the theme, or a
month. A run recomputes the parts that its new input touches and overwrites
them (dynamic partition overwrite). Each rewritten part also carries one marker
row whose columns are all null, so a part whose last row disappeared is still
replaced; readers drop the marker rows.

What a table was made from is kept beside it as a small table of checksums,
written last. ``differences`` compares it with the present input. A run that
stops halfway therefore finds the same differences again and repeats the same rewrite.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from thematic.execution import stored
from thematic.functions import bucket_of

BUCKET = "bucket"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(key), buckets=buckets))


def overwrite_parts(rows: DataFrame, schema: T.StructType, part: str, kind: str, touched: Iterable, path: str) -> None:
    """Replace the parts ``touched`` of the table at ``path`` with ``rows``, which carry the column ``part``."""
    touched = list(touched)
    markers = rows.sparkSession.createDataFrame([(value,) for value in touched], f"{part} {kind}")
    for f in schema.fields:
        markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = (rows.filter(F.col(part).isin(touched)).select(*schema.fieldNames(), part)
           .unionByName(markers.select(*schema.fieldNames(), part)))
    # Few files per part, while a very large part is still written by several tasks.
    (out.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def overwrite_buckets(rows: DataFrame, schema: T.StructType, touched: Iterable[int], path: str) -> None:
    overwrite_parts(rows, schema, BUCKET, "int", touched, path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, not_null: str, part: str = BUCKET,
               kind: T.DataType = T.IntegerType()) -> DataFrame:
    """The table at ``path`` with its column ``part`` and without marker rows.

    ``not_null`` is a column that is never null in real rows.
    """
    full = T.StructType(schema.fields + [T.StructField(part, kind)])
    return read_if_stored(spark, path, full).filter(F.col(not_null).isNotNull())


def replace_keys(rows: DataFrame, keys: DataFrame, schema: T.StructType, key: str, not_null: str, buckets: int, path: str) -> None:
    """Replace the rows of the ``keys`` (one column) in a bucketed table by ``rows``.

    Only the buckets that hold one of the keys are rewritten; other keys' rows in them are copied.
    """
    keys = keys.toDF("changed_key")
    touched = [r[0] for r in keys.select(bucket_of(F.col("changed_key"), buckets=buckets)).distinct().collect()]
    kept = (read_parts(rows.sparkSession, path, schema, not_null).filter(F.col(BUCKET).isin(touched))
            .join(keys, F.col(key).eqNullSafe(F.col("changed_key")), "left_anti"))
    # Written aside first: the rows that stay are read from the parts that they go back to.
    merged = stored(kept.unionByName(with_bucket(rows.select(*schema.fieldNames()), key, buckets)), "merged-rows")
    overwrite_buckets(merged, schema, touched, path)


def checksum(*cols: Column | str) -> Column:
    """An aggregate that tells apart bags of rows, whatever their order."""
    return F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))


def differences(now: DataFrame, path: str) -> DataFrame:
    """The rows that ``now`` has and the table at ``path`` lacks, or the other way round; nulls are equal."""
    before = read_if_stored(now.sparkSession, path, now.schema)
    sides = now.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    return sides.groupBy(*[f"`{name}`" for name in now.columns]).agg(F.sum("side").alias("side")).where("side <> 0").drop("side")


def land(batch: DataFrame, columns: list[str], path: str, batch_id: int) -> None:
    """Store a batch's rows under its own partition; a replay rewrites the same partition."""
    (batch.select(*columns).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
