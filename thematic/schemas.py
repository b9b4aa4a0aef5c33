"""Declared schemas, status labels and column orders shared by the jobs."""

from pyspark.sql import types as T

# Membership status labels used by the vendor and kept in the log: added, removed.
ADDED = "纳入"
REMOVED = "剔除"

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("concept_id", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RETURNS = T.StructType([
    T.StructField("DATETIME", T.DateType()),
    T.StructField("wind_code", T.StringType()),
    T.StructField("PCT_CHG", T.DoubleType()),
])

CATALOG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.LongType()),
])

NEWS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("concept_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

STATUS_LOG = T.StructType([
    T.StructField("wind_code", T.StringType()),
    T.StructField("sec_name", T.StringType()),
    T.StructField("tradedate", T.DateType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("concept", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updatetime", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])
REJECTED = T.StructType([
    T.StructField("concept_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("records", T.LongType()),
])

HOT_INDEX = T.StructType([
    T.StructField("tradedate", T.DateType()),
    T.StructField("concept", T.StringType()),
    T.StructField("concept_index", T.DoubleType()),
    T.StructField("hot_index", T.DoubleType()),
    T.StructField("signal", T.IntegerType()),
])

CLEAN_HEAT = T.StructType([
    T.StructField("concept_id", T.LongType()),
    T.StructField("tradedate", T.DateType()),
    T.StructField("concept_index", T.DoubleType()),
    T.StructField("hot_index", T.DoubleType()),
])

THEME_RETURNS = T.StructType([
    T.StructField("concept", T.StringType()),
    T.StructField("tradedate", T.DateType()),
    T.StructField("weighted_return", T.DoubleType()),
])

MONTH_END_MAP = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("map_key", T.StringType()),
    T.StructField("members", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("record_date", T.DateType()),
])

THEME_SNAPSHOT = T.StructType([
    T.StructField("concept", T.StringType()),
    T.StructField("stocks", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("updatetime", T.TimestampNTZType()),
    T.StructField("record_date", T.DateType()),
])

STOCK_SNAPSHOT = T.StructType([
    T.StructField("wind_code", T.StringType()),
    T.StructField("concepts", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("updatetime", T.TimestampNTZType()),
    T.StructField("record_date", T.DateType()),
])

MAP_COLUMNS = ["kind", "map_key", "members", "count", "record_date", "updatetime"]
HOT_INDEX_COLUMNS = [f.name for f in HOT_INDEX.fields]
NEWS_COLUMNS = [f.name for f in NEWS.fields]
