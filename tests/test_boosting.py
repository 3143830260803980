"""Boosted trees trained together: one block against many, known splits, and limits on trees."""

import numpy as np
import pandas as pd
import pytest

from swipeworks.operators import boosting
from swipeworks.operators.boosting import Setting, TrainingSet

FEATURES = ["a", "b", "c"]


def table(spark, rows=2000, seed=0, label="squared"):
    random = np.random.default_rng(seed)
    x = random.normal(0, 1, (rows, 3))
    y = np.where(x[:, 0] > 0.3, 5.0, 1.0) + np.where(x[:, 1] > 0, x[:, 2], 0)
    y = y if label == "squared" else (y > 3).astype(float)
    return spark.createDataFrame(pd.DataFrame(np.column_stack([y, x]), columns=["y", *FEATURES])).coalesce(1)


@pytest.mark.parametrize("collected", [0, boosting.COLLECTED_BYTES])
def test_many_blocks_give_the_trees_of_one(spark, monkeypatch, collected):
    settings = [Setting(6, 4, 0.3), Setting(3, 2, 0.5, column_share=0.7)]
    sets = [TrainingSet(table(spark), "y", FEATURES, settings),
            TrainingSet(table(spark, seed=1, label="logistic"), "y", FEATURES, [Setting(4, 3, 0.3, "logistic")])]
    whole = boosting.train_boosted(sets)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 300)
    monkeypatch.setattr(boosting, "COLLECTED_BYTES", collected)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        parts = boosting.train_boosted(sets)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for one, other in zip([m for own in whole for m in own], [m for own in parts for m in own]):
        assert len(one.trees) == len(other.trees) == one.setting.trees
        for a, b in zip(one.trees, other.trees):
            assert a.feature.tolist() == b.feature.tolist() and a.cut.tolist() == b.cut.tolist()
            assert np.allclose(a.value, b.value)


def test_first_split_is_the_best_of_all(spark):
    rows = table(spark, 500)
    model = boosting.train_boosted([TrainingSet(rows, "y", FEATURES, [Setting(1, 1, 1.0, ridge=0.0)])])[0][0]
    data, best = rows.toPandas(), None
    for name, edges in zip(FEATURES, model.edges):
        for edge in edges:
            left = data[name] <= edge
            if 20 <= left.sum() <= len(data) - 20:
                error = sum(((side - side.mean()) ** 2).sum() for side in (data.y[left], data.y[~left]))
                best = min(best or (error, name, edge), (error, name, edge))
    tree = model.trees[0]
    assert (FEATURES[tree.feature[0]], model.edges[tree.feature[0]][tree.cut[0]]) == best[1:]
    assert boosting.losses_by_stage(rows, "y", [model])[0][0] == pytest.approx(best[0] / len(data))


def test_limits_and_losses(spark):
    rows = table(spark, label="logistic")
    settings = [Setting(20, 5, 0.3, "logistic", row_share=0.8), Setting(5, 8, 0.3, "logistic", most_leaves=6)]
    models = boosting.train_boosted([TrainingSet(rows, "y", FEATURES, settings)])[0]
    assert all((t.feature < 0).sum() <= 6 for t in models[1].trees) and any((t.feature < 0).sum() == 6 for t in models[1].trees)
    losses = boosting.losses_by_stage(rows, "y", models)
    assert [len(x) for x in losses] == [20, 5] and losses[0][-1] < losses[0][0] / 3
    found = boosting.predict_boosted(rows, models, ["y"]).toPandas()
    assert ((found["margins"].str[0] > 0) == (found["y"] == 1)).mean() > 0.97
    assert sum(share for _, share in models[0].importances()) == pytest.approx(1)


def test_without_rows_or_differences(spark):
    rows = table(spark)
    flat = rows.selectExpr("2.0D AS y", "a", "1.0D AS b", "c")
    for data, margin in ((rows.where("false"), 0.0), (flat, 2.0)):
        model = boosting.train_boosted([TrainingSet(data, "y", FEATURES, [Setting(2, 3, 0.1)])])[0][0]
        assert {round(r["margins"][0], 9) for r in boosting.predict_boosted(rows, [model], ["y"]).collect()} == {margin}


def test_weights_count_as_copies(spark):
    rows = table(spark, label="logistic").selectExpr("*", "CAST(1 + 2 * y AS DOUBLE) AS w")
    copied = rows.selectExpr("y", *FEATURES, "explode(sequence(1, CAST(w AS INT))) AS copy").coalesce(1)
    size = Setting(1, 1, 0.5, "logistic", least_rows=1, curvature=0.125, first_rate=0.5)
    weighted, whole = (boosting.train_boosted([TrainingSet(data, "y", FEATURES, [size], 64, weight)])[0][0]
                       for data, weight in ((rows, "w"), (copied, None)))
    data = rows.toPandas()
    for model in (weighted, whole):
        tree = model.trees[0]
        left = data[FEATURES[tree.feature[0]]] <= model.edges[tree.feature[0]][tree.cut[0]]
        for side, value in zip((left, ~left), tree.value[1:]):
            slope = ((data.y - 0.5) * data.w)[side].sum() / (data.w[side].sum() * 0.125 + 1)
            assert value == pytest.approx(0.5 * slope)


def test_a_pass_sends_trees_and_not_the_module(spark, monkeypatch):
    sent, dumps = [], boosting.cloudpickle.dumps
    monkeypatch.setattr(boosting, "ALONE_ROWS", 100)
    monkeypatch.setattr(boosting.cloudpickle, "dumps", lambda *a, **k: sent.append(dumps(*a, **k)) or sent[-1])
    import pyspark.serializers
    monkeypatch.setattr(pyspark.serializers.cloudpickle, "dumps", boosting.cloudpickle.dumps)
    boosting.train_boosted([TrainingSet(table(spark), "y", FEATURES, [Setting(6, 3, 0.3)])])
    assert len(sent) > 18 and sorted(map(len, sent))[len(sent) // 2] < 10_000


def test_only_the_smaller_child_is_counted(spark, monkeypatch):
    counted, histograms = [], boosting.histograms

    def watch(block, growing):
        found = histograms(block, growing)
        counted.append([sums[2, :, 0].sum() for _, sums in found])
        return found
    monkeypatch.setattr(boosting, "histograms", watch)
    rows = table(spark).toPandas()
    edges = [np.quantile(rows[name], np.arange(1, 32) / 32) for name in FEATURES]
    bins = np.stack([np.searchsorted(own, rows[name]) for own, name in zip(edges, FEATURES)]).astype(np.uint8)
    model = boosting.BoostedModel(Setting(1, 4, 1.0, ridge=0.0), FEATURES, edges, 0.0, gains=np.zeros(3))
    tree = boosting.boost_in_place((0, bins, rows.y.to_numpy(), None, np.zeros((1, len(rows)))), (0, 0), model, 1).trees[0]
    assert counted[0] == [2000] and len(counted) == 4 and all(n <= 1000 for n, in counted[1:])
    leaf = tree.leaf_of(bins)
    for own in np.unique(leaf):
        assert tree.value[own] == pytest.approx(rows.y[leaf == own].mean())
