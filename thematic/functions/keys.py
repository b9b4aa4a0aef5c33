"""Key expressions."""

from pyspark.sql import Column, functions as F


def bucket_of(*cols: Column, buckets: int) -> Column:
    """Stable hash bucket in ``[0, buckets)`` of the given key columns.

    Used to partition incrementally maintained tables so that a batch rewrites
    only the buckets its keys fall in.
    """
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
