"""Data-quality reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def returns_quality(returns: DataFrame) -> DataFrame:
    """Stock-days whose return rows repeat, conflict or carry no usable value."""
    usable = F.col("PCT_CHG").isNotNull() & ~F.isnan("PCT_CHG")
    # Two aggregation levels (stock-day-value, then stock-day), both with map-side
    # partials, so a stock-day repeated in a third of all rows is never gathered whole.
    per_value = (returns.groupBy(F.col("DATETIME").alias("tradedate"), "wind_code",
                                 F.when(usable, F.col("PCT_CHG")).alias("value"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (per_value.groupBy("tradedate", "wind_code")
            .agg(F.sum("rows").alias("row_count"),
                 F.count("value").alias("distinct_values"),
                 F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("unusable"))
            .filter((F.col("row_count") > 1) | (F.col("unusable") > 0)))
