"""Heat index job: cleaned heat, filled vendor index and breakout signal per requested theme."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thematic.functions import in_range
from thematic.operators import heat as ht
from thematic.operators.catalog import concept_lookup, theme_names
from thematic.schemas import HOT_INDEX_COLUMNS
from thematic.sources import vendor


def clean_heat_of(responses: DataFrame, catalog_entries: DataFrame | None = None) -> DataFrame:
    """Clean heat of landed responses, labelled with catalogue names."""
    entries = catalog_entries if catalog_entries is not None else vendor.catalog_scan(responses)
    return ht.clean_heat(vendor.heat_scan(responses), theme_names(entries))


def hot_index_rows(responses: DataFrame, names: DataFrame, start=None, end=None,
                   token: str | None = None, anchor=None) -> DataFrame:
    """Heat rows of the requested names with fill and signal, keeping ``concept_id``.

    The rows are those of ``start..end``, or of a vendor range ``token`` (``all``,
    ``Nyear``/``Nmonth``/``Nweek`` before ``anchor``, ``a~b`` or ``real``) when one is given.

    The range is applied first, so filling and the 20-row warm-up restart with
    each range. The fill, band and signal windows run per (id, name) and share
    one shuffle; each holds at most one row per day of the range.
    """
    heat = ht.clean_heat(vendor.heat_scan(responses))
    if token is not None:
        heat = ht.heat_range(heat, token, anchor)
    return heat_signals(heat, named_ids(vendor.catalog_scan(responses), names), start, end)


def named_ids(catalog_entries: DataFrame, names: DataFrame) -> DataFrame:
    """``(concept, concept_id)`` of the requested names that the catalogue lists with an id."""
    return (concept_lookup(catalog_entries, names).filter(F.col("id").isNotNull())
            .select(F.col("name").alias("concept"), F.col("id").alias("concept_id")))


def heat_signals(heat: DataFrame, themes: DataFrame, start=None, end=None) -> DataFrame:
    """Clean heat of ``themes(concept, concept_id)`` from ``start`` to ``end``, with fill, band and signal."""
    heat = heat.filter(in_range("tradedate", start, end))
    key = ["concept_id", "concept"]
    rows = heat.join(themes, "concept_id")
    filled = rows.withColumn("concept_index", ht.forward_fill(rows, key))
    return ht.shift_signal(ht.bollinger_band(filled, key), key)


def build_hot_index(responses: DataFrame, names: DataFrame, start=None, end=None,
                    token: str | None = None, anchor=None) -> DataFrame:
    """Cleaned heat, forward-filled index and signal for each requested name (unknown names give no rows)."""
    return hot_index_rows(responses, names, start, end, token, anchor).select(*HOT_INDEX_COLUMNS)


def all_theme_names(responses: DataFrame) -> DataFrame:
    """Every distinct name of the catalogue responses."""
    return vendor.catalog_scan(responses).select("name").filter(F.col("name").isNotNull()).distinct()


def hot_index_all(responses: DataFrame, start=None, end=None) -> DataFrame:
    """The heat job for every catalogue theme; themes without heat simply have no rows."""
    return build_hot_index(responses, all_theme_names(responses), start, end)


def breakout_signals(responses: DataFrame, start=None, end=None) -> DataFrame:
    """``(concept, concept_id, tradedate)`` of every breakout day of every catalogue theme."""
    return (hot_index_rows(responses, all_theme_names(responses), start, end)
            .filter(F.col("signal") == 1).select("concept", "concept_id", "tradedate"))

