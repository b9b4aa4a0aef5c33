"""Theme catalogue operators: id to name, name to id, and catalogue reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F


def theme_names(catalog_entries: DataFrame) -> DataFrame:
    """``(concept_id, concept)``: the name of each catalogue id, the highest ``pos`` entry winning."""
    return (catalog_entries.filter(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("concept_id"))
            .agg(F.max_by("name", "pos").alias("concept")))


def theme_entries(catalog_entries: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` entries of the catalogue; an id may carry two names and a name two ids."""
    return catalog_entries.filter(F.col("id").isNotNull()).select("id", "name").distinct()


def names_frame(spark: SparkSession, names: Iterable[str] | DataFrame) -> DataFrame:
    """Requested theme names as a one-column ``name`` DataFrame, each name once."""
    if isinstance(names, DataFrame):
        frame = names.select(F.col(names.columns[0]).alias("name"))
    else:
        frame = spark.createDataFrame([(n,) for n in names], "name string")
    return frame.filter(F.col("name").isNotNull()).distinct()


def concept_lookup(catalog_entries: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve each distinct requested name to its catalogue id.

    For a name listed more than once the entry with the highest ``pos`` wins.
    A listed name is found even when its id is not a number. Names match exactly; names the catalogue lacks are reported with a null id
    and ``found = false`` rather than dropped.
    """
    winners = (catalog_entries.filter(F.col("name").isNotNull())
               .groupBy("name").agg(F.max_by("id", "pos").alias("id"), F.lit(True).alias("listed")))
    requested = names.select("name").filter(F.col("name").isNotNull()).distinct()
    return (requested.join(winners, "name", "left")
            .select("name", "id", F.coalesce("listed", F.lit(False)).alias("found")))


def catalog_reconcile(flat_catalog: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Ids whose names differ between the flat catalogue and the catalogue responses.

    ``issue`` is ``missing_in_api`` (flat only), ``missing_in_flat`` (responses
    only) or ``name_differs``; ``names_api`` joins the responses' distinct names
    in code-point order.
    """
    api = (catalog_entries.filter(F.col("id").isNotNull())
           .groupBy("id").agg(F.array_sort(F.collect_set("name")).alias("api_names")))
    flat = flat_catalog.select("id", F.col("name").alias("name_flat"), F.lit(True).alias("in_flat"))
    both = flat.join(api, "id", "full")
    issue = (F.when(F.col("api_names").isNull(), F.lit("missing_in_api"))
             .when(F.col("in_flat").isNull(), F.lit("missing_in_flat"))
             .when(~F.coalesce(F.col("api_names") == F.array(F.col("name_flat")), F.lit(False)),
                   F.lit("name_differs")))
    return (both.withColumn("issue", issue)
            .filter(F.col("issue").isNotNull())
            .select("id", "name_flat", F.array_join("api_names", ",").alias("names_api"), "issue"))
