"""News items tagged to themes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, functions as F

from thematic.execution import stored
from thematic.schemas import NEWS_COLUMNS

NEWS_KEY = ["news_id", "concept_id"]


def news_dedup(news: DataFrame) -> DataFrame:
    """One row per item and theme: its earliest landed copy, all columns as stored.

    An aggregate rather than a window: copies collapse map-side before the
    shuffle, and the key is fine-grained, so a theme holding a tenth of all
    items still spreads over every task.
    """
    rest = [c for c in NEWS_COLUMNS if c not in NEWS_KEY]
    return (news.groupBy(*NEWS_KEY)
            .agg(F.min_by(F.struct(*rest), "fetched_at").alias("v"))
            .select(*NEWS_KEY, *[F.col("v")[c].alias(c) for c in rest])
            .select(*NEWS_COLUMNS))


def signal_news(signals: DataFrame, news: DataFrame) -> DataFrame:
    """News items published on a theme's breakout days.

    ``signals`` holds ``(concept, concept_id, tradedate)``. News is first cut to
    the signalling theme ids (a semi join against their distinct list),
    then de-duplicated, then matched on theme id and calendar day.
    """
    ids = signals.select("concept_id").distinct()
    wanted = news.select("news_id", "concept_id", "published_at", "title", "fetched_at")
    firsts = (wanted.join(ids, "concept_id", "left_semi")
              .groupBy(*NEWS_KEY)
              .agg(F.min_by(F.struct("published_at", "title"), "fetched_at").alias("v"))
              .select(*NEWS_KEY, "v.published_at", "v.title"))
    return (firsts.withColumn("tradedate", F.to_date("published_at"))
            .join(signals, ["concept_id", "tradedate"])
            .select("concept", "tradedate", "news_id", "published_at", "title"))


def news_attention(news: DataFrame) -> DataFrame:
    """Per theme id and publication day: the number of distinct news items (copies counted once)."""
    return (news.select("concept_id", "news_id", F.to_date("published_at").alias("tradedate"))
            .groupBy("concept_id", "tradedate")
            .agg(F.countDistinct("news_id").alias("items")))


# Names are looked up in groups of this many, so that what every task holds stays bounded.
_NAMES_AT_ONCE = 200_000


def stock_names(log: DataFrame) -> DataFrame:
    """``(sec_name, codes)``: every stock name of the log that is not blank, and the codes that bear it."""
    return (log.filter(F.col("wind_code").isNotNull() & F.col("sec_name").rlike(r"[^\s\p{Z}\x85]"))
            .groupBy("sec_name").agg(F.collect_set("wind_code").alias("codes")))


def stock_mentions(news: DataFrame, names: DataFrame) -> DataFrame:
    """The stocks that each news item names: ``news_id, concept_id, wind_code, in_title``.

    ``news`` has one row per item and theme, ``names`` comes from :func:`stock_names`. A stock is named when the title or
    the content holds one of its names as a run of characters, also inside a longer name.
    Every text is read once for all names, with a search tree that goes on where a
    failed match left off. Null texts name nothing.
    """
    texts = stored(news.select(*NEWS_KEY, "title", "content"), "news-texts")
    kind = "news_id long, concept_id long, wind_code string, in_title boolean"

    def search(group: dict[str, list[str]]) -> DataFrame:
        shared = news.sparkSession.sparkContext.broadcast(group)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = Automaton()
            for name, codes in shared.value.items():
                tree.add_word(name, codes)
            tree.make_automaton()

            def named(text: str | None) -> set[str]:
                return {code for _, codes in tree.iter(text or "") for code in codes}

            for batch in batches:
                rows = []
                for item, theme, title, content in zip(*(column.to_pylist() for column in batch.columns)):
                    in_title = named(title)
                    rows += [(item, theme, code, code in in_title) for code in in_title | named(content)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, t) for column, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.bool_()))],
                        names=["news_id", "concept_id", "wind_code", "in_title"])

        return texts.mapInArrow(find, kind)

    found, group = [], {}
    for row in names.toLocalIterator():
        group[row["sec_name"]] = row["codes"]
        if len(group) == _NAMES_AT_ONCE:
            found.append(search(group))
            group = {}
    if group:
        found.append(search(group))
    if not found:
        return news.sparkSession.createDataFrame([], kind)
    if len(found) == 1:
        return found[0]
    # A stock with names in several groups can be found more than once.
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*NEWS_KEY, "wind_code").agg(F.bool_or("in_title").alias("in_title"))
