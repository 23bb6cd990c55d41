"""Forest-based outputs checked against brute-force recomputation and their own laws."""

import math

import pytest
from pyspark.sql import functions as F

from acctflow.operators import forecast as fc


def test_partitions_of_a_fit_stop_growing(spark):
    """Each partition shuffles statistics of all tree nodes, so their number must not follow the rows."""
    rows = spark.range(4_000_000).select(F.col("id").cast("string").alias("client_id"), F.lit("2024-01").alias("ym_month"))
    few, many = (fc.dealt_in_order(rows.where(F.col("id") < n), []).rdd.getNumPartitions() for n in (1_000_000, 4_000_000))
    assert few == many
    assert not fc.forest_pipeline().getStages()[1].getCacheNodeIds()


def test_many_rows_grow_their_trees_in_parts(spark, tmp_path, monkeypatch):
    """What a fit keeps of each row must not follow the number of trees. The rows are made up for the test."""
    monkeypatch.setattr(fc, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(fc, "MOST_PARTITIONS", 2)
    monkeypatch.setattr(fc, "TREES_AT_ONCE", 2)
    predictors = [(F.col("id") % (7 + n)).cast("double").alias(c) for n, c in enumerate(fc.PREDICTOR_COLUMNS)]
    rows = spark.range(240).select(
        F.concat(F.lit("C"), "id").alias("client_id"), F.lit("2024-01").alias("ym_month"), *predictors, (F.crc32(F.col("id").cast("string")) % 1000).cast("double").alias(fc.LABEL_COLUMN))
    model = fc.fit_forest(rows, trees=5, max_depth=3)
    forests = model.stages[1:-1]
    assert [f.getNumTrees for f in forests] == [2, 2, 1]
    assert {r[2] for r in fc.model_summary(model)} == {5} and sum(r[1] for r in fc.model_summary(model)) == pytest.approx(1)
    trees = [tree for f in forests for tree in f.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == 5  # each part draws its own rows
    features = model.stages[0].transform(rows).orderBy("client_id").select("features").collect()
    model.write().save(f"{tmp_path}/model")
    for kept in (model, type(model).load(f"{tmp_path}/model")):
        scored = fc.predict(kept, rows)
        assert scored.columns == [*rows.columns, "prediction"]
        for row, x in zip(scored.orderBy("client_id").limit(20).collect(), features):
            assert row.prediction == pytest.approx(sum(tree.predict(x.features) for tree in trees) / 5)
