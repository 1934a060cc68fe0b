"""Dense keys equal a global dense rank, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starweave.operators.keys import dense_keys, next_key


@pytest.mark.parametrize("num_ranges", [1, 16, 5000])
@pytest.mark.parametrize("partitions", [7])
def test_dense_keys_match_rank(spark, num_ranges, partitions):
    # Made-up labels with case, spaces, empty text and non-Latin script.
    labels = [f"t{i:04d}" for i in range(500)] + ["", " a", "A", "a", "Ä", "ニュース", "a b", "a\"q"]
    df = spark.createDataFrame([(x,) for x in labels], "label string").repartition(partitions)
    got = {r.label: r.k for r in dense_keys(df, ["label"], "k", start=3,
                                             num_ranges=num_ranges).collect()}
    ordered = sorted(labels, key=lambda s: s.encode("utf-8"))
    assert got == {x: i + 3 for i, x in enumerate(ordered)}


def test_dense_keys_on_composite_order(spark):
    rows = [(i % 5, f"x{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g int, label string")
    got = {(r.g, r.label): r.k for r in dense_keys(df, ["g", "label"], "k").collect()}
    expected = df.select("g", "label", (F.row_number().over(Window.orderBy("g", "label")) - 1).alias("k"))
    assert got == {(r.g, r.label): r.k for r in expected.collect()}


def test_next_key(spark):
    assert next_key(spark.createDataFrame([], "k bigint"), "k") == 0
    assert next_key(spark.createDataFrame([(4,), (9,)], "k bigint"), "k") == 10
