"""Wide exports round-trip exactly to the long series."""

from thematic import jobs
from thematic.operators.reshape import union_batches, unpivot_wide


def canon(rows):
    return sorted((r.tradedate, r.concept, r.weighted_return) for r in rows)


def test_wide_matrix_round_trip(spark, data_root):
    root = f"{data_root}/sf0.001"
    wide = jobs.wide_matrix_job(spark, root)
    long = jobs.build_price_index(spark, root)
    assert wide.count() == long.select("tradedate").distinct().count()
    assert canon(unpivot_wide(wide).collect()) == canon(long.collect())


def test_stored_wide_table_keeps_exact_theme_names(spark, data_root):
    root = f"{data_root}/sf0.001"
    stored = jobs.price_index_wide_store(spark, root)
    names = sorted(r.concept for r in jobs.distinct_concepts(spark, root).collect())
    assert stored.columns == ["DATETIME"] + names


def test_union_keeps_duplicates_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "s string, n int")
    assert sorted(union_batches([a, b, a]).collect()) == sorted([(1, "x"), (1, "x"), (1, "x"), (2, "y")])
