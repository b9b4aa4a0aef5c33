"""Readers of the landed tables, each with its declared schema.

Parquet readers prune columns and push filters into the scan by themselves, so
the readers return whole tables and the jobs select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from thematic.functions import as_date

from thematic import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed vendor response bodies."""
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def read_returns(spark: SparkSession, path: str) -> DataFrame:
    """Daily stock returns in the vendor's ``dstock`` layout."""
    return spark.read.schema(schemas.RETURNS).parquet(path)


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """The flat theme catalogue stored as Parquet."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The vendor's flat catalogue file: headerless UTF-8 ``name,id`` lines.

    Names are kept exactly as written (no trimming of spaces, no case change).
    """
    return (spark.read.schema(schemas.CATALOG)
            .option("header", "false").option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_news(spark: SparkSession, path: str) -> DataFrame:
    """News items tagged to themes."""
    return spark.read.schema(schemas.NEWS).parquet(path)


def returns_scan(returns: DataFrame, start=None, end=None) -> DataFrame:
    """Return rows with ``start <= DATETIME <= end`` (either bound optional).

    The three columns are unchanged except that a NaN ``PCT_CHG`` becomes null.
    Repeated rows and repeated keys are kept.
    """
    rows = returns
    if start is not None:
        rows = rows.filter(F.col("DATETIME") >= as_date(start))
    if end is not None:
        rows = rows.filter(F.col("DATETIME") <= as_date(end))
    return rows.select(
        "DATETIME", "wind_code",
        F.when(~F.isnan("PCT_CHG"), F.col("PCT_CHG")).alias("PCT_CHG"),
    )


def news_scan(news: DataFrame, concept_id: int | None = None) -> DataFrame:
    """News rows as stored, optionally of one theme id."""
    rows = news if concept_id is None else news.filter(F.col("concept_id") == F.lit(concept_id))
    return rows.select(*schemas.NEWS_COLUMNS)
